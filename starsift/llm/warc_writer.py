"""Write pages as WARC archives, deduplicating identical payloads."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from starsift.llm.arrays import split_batches
from starsift.llm.warc_format import encode_record, locate, payload_digest
from starsift.operators.joins import broadcast_if_small
from starsift.sources import filesystem
from starsift.workspace import store

MANIFEST_FILENAME = "manifest.parquet"
MANIFEST_SCHEMA = "name string, length long, records long"

# Extension fields that link a record to its source row and give a revisit's payload size without a second lookup.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"

# Standard WARC profile for a revisit whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NUM_SALTS = 1024
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new, shared ``folder``.

    Among pages with identical payloads, the one with the smallest id is written as a response and the rest
    as revisits. Rows tied for that id are all responses, and null ids rank last. Null html becomes an empty
    payload and a null url becomes ``about:blank``. Other columns are ignored. Empty input produces no archives.

    Files roll over once they reach ``file_bytes``. Each task attempt writes its own files, and only those in
    the manifest, which Spark commits last, are valid. A lost executor thus leaves no partial or duplicate records.
    """
    if filesystem.count_entries(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files,
        folder=folder,
        compress=compress,
        file_bytes=file_bytes,
        date=date,
        run=uuid.uuid4(),
    )
    _with_revisit_targets(pages).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/{MANIFEST_FILENAME}")


def _with_revisit_targets(pages: DataFrame) -> DataFrame:
    """Add ``original`` to pages with a duplicate payload: the id and url of the lowest-id page that shares it."""
    hashed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce(make_valid_utf8(col("url").cast("string")), lit("about:blank")).alias(
            "url"
        ),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumns(
        {
            "sha256": sha2("payload", 256),
            "salt": pmod(xxhash64("page_id", "url"), lit(_NUM_SALTS)),
        }
    )
    payload_groups = hashed_pages.groupBy("sha256").agg(
        F.min(when(col("page_id").isNotNull(), struct("page_id", "url"))).alias(
            "original"
        ),
        collect_set("salt").alias("salts"),
        count("*").alias("pages"),
    )
    salted_duplicates = payload_groups.filter("pages > 1").select(
        "sha256", explode("salts").alias("salt"), "original"
    )
    revisit_targets = store(salted_duplicates, "repeated-payloads")
    return hashed_pages.join(
        broadcast_if_small(revisit_targets), ["sha256", "salt"], "left"
    ).drop("salt")


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    compress: bool,
    file_bytes: int,
    date: str,
    run: uuid.UUID,
) -> Iterator[pa.RecordBatch]:
    arrow_fs, output_dir = locate(folder)
    pages = (
        page
        for batch in split_batches(batches, "payload", _BUFFER_BYTES)
        for page in batch.to_pylist()
    )
    records = (
        encode_record(*_build_record(date, run, **page), compress) for page in pages
    )
    for first_record in records:
        filename = f"{uuid.uuid4()}.warc{'.gz' if compress else ''}"
        record_count = 0
        arrow_fs.create_dir(output_dir)
        with arrow_fs.open_output_stream(
            f"{output_dir}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for record_count, record in enumerate(chain([first_record], records), 1):
                file.write(record)
                if (length := file.tell()) >= file_bytes:
                    break
        yield pa.record_batch(
            {"name": [filename], "length": [length], "records": [record_count]}
        )


def _build_record(
    date: str,
    run: uuid.UUID,
    page_id: int | None,
    url: str,
    payload: bytes,
    sha256: str,
    original: dict | None,
) -> tuple[dict[str, object], bytes]:
    """Build a page's header fields and block. An original's record id is deterministic so revisits can derive it."""

    def make_response_id(page_id: int | None, url: str) -> str:
        return f"<{uuid.uuid5(run, f'{sha256} {page_id} {url}').urn}>"

    is_revisit = original is not None and original["page_id"] != page_id
    is_original = original == {"page_id": page_id, "url": url}
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            make_response_id(page_id, url) if is_original else f"<{uuid.uuid4().urn}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    if not is_revisit:
        return fields, _HTTP_HEADER % len(payload) + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_response_id(**original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
        PAYLOAD_LENGTH: len(payload),
    }
    return fields | revisit_fields, _HTTP_HEADER % len(payload)
