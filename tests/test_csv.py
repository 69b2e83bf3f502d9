"""CSV reader and writer tests. All malformed files defined here are synthetic."""

import csv
import io
import random
from collections import Counter
from contextlib import nullcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starsift.jobs.preprocess import export_raw_reviews, preprocess_reviews
from starsift.plans import inputs
from starsift.schemas import RAW_REVIEWS, REQUIRED_RAW_COLUMNS, InputError
from starsift.settings import MISSING_MARKERS
from starsift.sources import csv_folders, landed_files
from starsift.sources.tables import read_table
from tests.builders import (
    csv_text,
    make_landed_file,
    raw_table,
    review,
    read_csv_records,
    table,
)

EDGE_CASE_TEXTS = [
    '"',
    '""',
    '"a"',
    'a"b',
    "\r",
    "\n",
    "\r\n",
    "a\rb",
    "\\",
    '\\"',
    " a ",
    "\t",
    "#a",
    "\ufeffa",
    "\x00",
    ",",
    '"\x00',
]
cell_texts = st.lists(
    st.text('",\r\n\\ #a\t\x00\ufeff\u2028👍', min_size=1, max_size=6), min_size=25
)


def make_reviews_from_texts(texts):
    return [review(review_id=text, review_text=text, source=text) for text in texts]


def make_csv_bytes(rows, line_endings):
    """Serialise rows to CSV bytes, using one entry of ``line_endings`` for the header and one for each record."""
    header = csv_text([], ending="")
    records = [
        header,
        *(csv_text([row], ending="").removeprefix(header) for row in rows),
    ]
    return "".join(
        record + ending for record, ending in zip(records, line_endings, strict=True)
    ).encode()


@settings(max_examples=5)
@given(cell_texts)
@example(EDGE_CASE_TEXTS)
def test_export_round_trip_preserves_text(spark, tmp_path_factory, texts):
    output_dir = tmp_path_factory.mktemp("export")
    rows = make_reviews_from_texts(texts)
    actual = export_raw_reviews(raw_table(spark, rows), str(output_dir)).collect()
    assert Counter(actual) == Counter(tuple(row.values()) for row in rows)
    assert Counter(
        record["review_text"] for record in read_csv_records(output_dir)
    ) == Counter(texts)


@settings(max_examples=6)
@given(cell_texts, st.permutations(RAW_REVIEWS.names), st.sampled_from(["\n", "\r\n"]))
@example(EDGE_CASE_TEXTS, RAW_REVIEWS.names, "\r\n")
def test_landed_file_round_trip_preserves_records(spark, texts, columns, ending):
    rows = make_reviews_from_texts(texts)
    files_df = table(
        spark, "review_files", [make_landed_file(7, csv_text(rows, columns, ending))]
    )
    assert landed_files.records(files_df).collect() == [
        (7, n, *row.values()) for n, row in enumerate(rows, 1)
    ]


def test_landed_file_parsing_matches_python_csv_module(spark, data_dir):
    files_df = inputs.review_files(spark, data_dir)
    expected = {}
    string_columns = [
        name for name in RAW_REVIEWS.names if name not in ("rating", "thumbs_up")
    ]
    for file_id, text in files_df.select("file_id", "csv_text").collect():
        reader = csv.reader(
            io.StringIO((text or "").removeprefix("\ufeff"), newline=""), strict=True
        )
        try:
            header, *records = filter(None, reader)
        except (csv.Error, ValueError):
            continue
        for record_no, record in enumerate(
            records if set(REQUIRED_RAW_COLUMNS) <= set(header) else [], 1
        ):
            fields = {
                name: value
                for name, value in zip(header, record)
                if value not in MISSING_MARKERS
            }
            expected[file_id, record_no] = tuple(map(fields.get, string_columns))
    rows = (
        landed_files.records(files_df)
        .select("file_id", "record_no", *string_columns)
        .collect()
    )
    assert {row[:2]: row[2:] for row in rows} == expected


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a "b",\n' * 100_000
    files_df = table(
        spark,
        "review_files",
        [make_landed_file(1, csv_text([review(review_text=text)]))],
    )
    assert landed_files.records(files_df).first().review_text == text


def test_audit_reports_file_rejection_reasons(spark):
    header = ",".join(REQUIRED_RAW_COLUMNS)
    expected = {
        None: ("unreadable", None, None, None),
        "\ufeff\r\n": ("unreadable", None, None, None),
        f'{header}\n"cut ""off""': ("unreadable", None, None, None),
        f"\ufeff{header}": ("ok", "", "", 0),
        f'z,{header},"a,b"\n\n"two\nlines",5" screen\r\n""\nshort': (
            "ok",
            "",
            "a,b,z",
            3,
        ),
        header.replace("review_text,rating", "Rating"): (
            "missing_columns",
            "rating,review_text",
            "Rating",
            0,
        ),
    }
    files_df = table(
        spark,
        "review_files",
        [make_landed_file(n, text) for n, text in enumerate(expected)],
    )
    assert [
        row[1:]
        for row in landed_files.audit_files(files_df).orderBy("file_id").collect()
    ] == list(expected.values())


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reader_resolves_columns_by_name_and_preserves_line_breaks(
    spark, tmp_path, ending
):
    row = review(review_text="a\r\nb\nc", thumbs_up="3.0", rating="five")
    (tmp_path / "raw.csv").write_bytes(
        csv_text([row], ["extra", *RAW_REVIEWS.names[::-1]], ending).encode("utf-8-sig")
    )
    actual_df = read_table(spark, str(tmp_path / "raw.csv"), RAW_REVIEWS)
    assert actual_df.first().asDict() == row | dict(thumbs_up=3, rating=None)


@settings(max_examples=4)
@given(cell_texts, st.randoms())
@example(EDGE_CASE_TEXTS, random.Random(0))
def test_reader_preserves_fields_with_mixed_line_endings(
    spark, tmp_path_factory, texts, rng
):
    path = tmp_path_factory.mktemp("mixed") / "raw.csv"
    rows = make_reviews_from_texts(texts)
    path.write_bytes(
        make_csv_bytes(
            rows, [rng.choice(["\n", "\r\n", "\r\n\r\n"]) for _ in range(len(rows) + 1)]
        )
    )
    assert [
        row.asDict()
        for row in csv_folders.read_csv(spark, str(path), RAW_REVIEWS).collect()
    ] == rows


@pytest.mark.parametrize(
    "endings",
    [["\r\n"] + ["\n"] * 5, ["\r\n"] * 3 + ["\n"] * 3, ["\n"] + ["\r\n"] * 4 + [""]],
)
def test_cleaning_preserves_all_records_with_mixed_line_endings(
    spark, tmp_path, endings
):
    (tmp_path / "raw.csv").write_bytes(
        make_csv_bytes([review(review_id=f"r{n}") for n in range(5)], endings)
    )
    preprocess_reviews(
        spark, f"{tmp_path}/raw.csv", f"{tmp_path}/out", f"{tmp_path}/report"
    )
    stored_rows = [
        (row["review_id"], row["source"]) for row in read_csv_records(tmp_path / "out")
    ]
    assert stored_rows == [(f"r{n}", "Google Play") for n in range(5)]


@pytest.mark.parametrize(
    ("record", "reason"),
    [
        ('r2,"open', "a quote in record 2"),
        ("," * 10 + '"cut', "a quote in record 2"),
        ("," * 11, "record 2 has 12"),
    ],
)
def test_malformed_file_is_rejected_before_output_is_overwritten(
    spark, tmp_path, record, reason
):
    csv_folders.write_csv(
        raw_table(spark, [review(review_id="earlier")]), f"{tmp_path}/out"
    )
    (tmp_path / "raw.csv").write_text(f"{csv_text([review()])}{record}\nr3,fine\n")
    with pytest.raises(InputError, match=f"raw.csv is unreadable: {reason}"):
        preprocess_reviews(
            spark, f"{tmp_path}/raw.csv", f"{tmp_path}/out", f"{tmp_path}/report"
        )
    assert [row["review_id"] for row in read_csv_records(tmp_path / "out")] == [
        "earlier"
    ]


def test_parse_error_is_reported_without_rescanning_parsed_records(
    spark, tmp_path, cost_of
):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(f'{csv_text([review()] * 8)}r2,"open\n')

    def assert_read_fails():
        with pytest.raises(
            InputError, match="a.csv is unreadable: a quote in record 9"
        ):
            csv_folders.read_csv(spark, str(tmp_path), RAW_REVIEWS)

    assert cost_of(assert_read_fails).rows_read == 1 + 2 * 10


@pytest.mark.parametrize("copies", [0, 100])
def test_control_totals_cover_all_input_rows_without_extra_scan(
    spark, tmp_path, cost_of, copies
):
    rows = [
        review(review_text=" a  b "),
        review(review_id=None),
        review(review_text=None),
        review(rating=9),
    ]
    (tmp_path / "raw.csv").write_text(csv_text(rows * copies))
    paths = [str(tmp_path / name) for name in ("raw.csv", "out", "report")]
    totals = dict(
        records="1", ids="int(review_id IS NOT NULL)", characters="length(review_text)"
    )
    run = cost_of(lambda: preprocess_reviews(spark, *paths, totals=totals))
    assert run.result.totals == dict(
        records=4 * copies, ids=3 * copies, characters=26 * copies
    )
    assert run.rows_read == cost_of(lambda: preprocess_reviews(spark, *paths)).rows_read


def test_file_exceeding_split_size_keeps_multiline_fields_intact(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rows = [review(review_text="line\n\n" * 300)] * 3
    (tmp_path / "raw.csv").write_text(f"{csv_text(rows)}short,record")
    actual = csv_folders.read_csv(spark, f"{tmp_path}/raw.csv", RAW_REVIEWS).collect()
    assert actual == [
        *(tuple(row.values()) for row in rows),
        ("short", "record", *[None] * 9),
    ]


def test_files_are_read_intact_when_split_size_cannot_be_overridden(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    monkeypatch.setattr(
        csv_folders, "session_settings", lambda spark, values: nullcontext()
    )
    rows = [
        review(review_text="".join(f"line {n}\r\n\n" for n in range(200))),
        *make_reviews_from_texts(EDGE_CASE_TEXTS),
    ]
    for name in "ab":
        (tmp_path / f"{name}.csv").write_bytes(csv_text(rows).encode())
    actual = csv_folders.read_csv(spark, str(tmp_path), RAW_REVIEWS).collect()
    assert Counter(actual) == Counter(tuple(row.values()) for row in rows * 2)


def test_reader_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(csv_text([review()]))
    (tmp_path / "b.csv").write_text(csv_text([review()], RAW_REVIEWS.names[::-1]))
    with pytest.raises(Exception, match="header does not conform"):
        csv_folders.read_csv(spark, str(tmp_path), RAW_REVIEWS).collect()


def test_error_identifies_missing_input_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw.csv"):
        read_table(spark, str(tmp_path / "raw.csv"), RAW_REVIEWS)
    (tmp_path / "raw.csv").write_text(csv_text([], RAW_REVIEWS.names[3:]))
    with pytest.raises(InputError, match=": rating, review_text$"):
        read_table(
            spark, str(tmp_path / "raw.csv"), RAW_REVIEWS, optional=["review_id"]
        )


@pytest.mark.parametrize("target", ["", "notes.csv"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.csv").write_text("keep me")
    with pytest.raises(FileExistsError):
        csv_folders.write_csv(raw_table(spark, [review()]), str(tmp_path / target))
    assert (tmp_path / "notes.csv").read_text() == "keep me"
