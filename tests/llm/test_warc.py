"""WARC reader and writer tests. All pages and corrupt archives defined here are synthetic."""

import base64
import gzip
import hashlib
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.llm import queries
from starsift.llm.warc_reader import list_archives, read_archives
from starsift.llm.warc_writer import write_archives
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    nulls_last,
    generate_text,
    read_table_rows,
)


def record(block: bytes, claimed: int | None = None) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (claimed or len(block), block)
    )


QUOTED_ARCHIVE = (record(b"quoted") * 30).decode()
PAGES = [
    (3, "http://example.com/a", "<p>é</p>"),
    (1, "http://example.com/b\r\nWARC-Type: forged", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "u" * 9000, QUOTED_ARCHIVE),
    (7, "x", generate_text(1, 20_000)),
    (8, "twice", "same"),
    (8, "twice", "same"),
    (9, "later", "same"),
    (None, "alone", "no id"),
    (8, "other", "text"),
]


def make_pages_table(rows):
    columns = zip(
        ("page_id", "url", "html"),
        ("int64", "string", "string"),
        zip(*rows) if rows else [[]] * 3,
    )
    extra_columns = dict.fromkeys(
        [*COLLIDING_COLUMNS, "original", "sha256"],
        pa.array(["extra"] * len(rows), "string"),
    )
    return pa.table(
        {name: pa.array(values, dtype) for name, dtype, values in columns}
        | extra_columns
    )


def reference_records(rows):
    def build_expected_record(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = min(
            (other_id for other_id, _, text in rows if (text or "") == (html or "")),
            key=nulls_last,
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        )

    return Counter(build_expected_record(*row) for row in rows)


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_produce_expected_records(spark, tmp_path, rows):
    pq.write_table(make_pages_table(rows), tmp_path / "pages.parquet")
    assert Counter(
        queries.archived_pages(spark, str(tmp_path)).collect()
    ) == reference_records(rows)


def test_archived_pages_query_round_trips_every_page(spark, sample_dir):
    expected = reference_records(
        read_table_rows(sample_dir, "pages", ["page_id", "url", "html"])
    )
    assert Counter(queries.archived_pages(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("compress", [False, True])
def test_small_splits_preserve_payloads_and_revisit_references(
    spark, no_small_tables, tmp_path, compress
):
    output_dir = tmp_path / "odd name, 100%"
    write_archives(
        spark.createDataFrame(make_pages_table(PAGES)).coalesce(1),
        str(output_dir),
        compress,
        file_bytes=20_000,
    )
    archives = sorted(output_dir.glob("*.warc*"))
    # Simulate an orphan file left by a failed task attempt.
    shutil.copy(archives[0], output_dir / f"orphan-{archives[0].name}")
    records = read_archives(
        list_archives(spark, str(output_dir)), split_bytes=4000
    ).collect()

    responses = {
        row.fields["warc-record-id"]: row.payload
        for row in records
        if row.fields["warc-type"] == "response"
    }
    html = [
        responses[
            row.fields.get("warc-refers-to", row.fields["warc-record-id"])
        ].decode()
        for row in records
    ]
    assert Counter(html) == Counter(text or "" for _, _, text in PAGES)
    assert len(archives) > 1
    decompress = gzip.decompress if compress else bytes
    assert all(
        decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in archives
    )


@pytest.mark.parametrize(
    "wrap",
    [bytes, lambda data: gzip.compress(data, compresslevel=0)],
    ids=["plain", "gzip"],
)
def test_archives_nested_in_payloads_are_not_parsed_as_records(spark, tmp_path, wrap):
    # The second payload ends in a nested record that shares the outer record's terminator, so a real record follows it.
    blocks = [
        wrap(record(b"inner")) * 12,
        b"text " + record(b"tail")[:-4],
        record(b"", claimed=10**15),
        b"",
        b"last",
    ]
    (tmp_path / "nested.warc").write_bytes(
        b"".join(wrap(record(block)) for block in blocks)
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_archives(
        list_archives(spark, str(tmp_path)), split_bytes=100
    ).orderBy("offset")
    assert [row.payload for row in records_df.collect()] == blocks


@pytest.mark.parametrize(
    "content", [record(b"a") + record(b"b")[:-5], record(b"a") + b"junk" + record(b"b")]
)
def test_corrupt_archive_raises_with_byte_offset(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(
        Exception,
        match=f"broken.warc is damaged: no whole WARC record at byte {len(record(b'a'))}",
    ):
        read_archives(list_archives(spark, str(tmp_path)), split_bytes=50).collect()


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(make_pages_table(PAGES)), str(tmp_path))
