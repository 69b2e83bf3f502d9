"""Builders for small test input tables. All banks, people and reviews are fictional."""

import csv
import io
import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.plans import inputs
from starsift.schemas import RAW_REVIEWS

REGISTRY = [
    dict(bank_code="A", bank_name="Alpha Bank", package_id="com.example.alpha"),
    dict(bank_code="B", bank_name="Beta Bank", package_id="com.example.beta"),
    dict(
        bank_code="Crédit C/D, Ltd.",
        bank_name="Beta Bank",
        package_id="com.example.gamma",
    ),
    dict(
        bank_code="QUORV", bank_name="Quorvane Bank", package_id="com.example.quorvane"
    ),
    dict(bank_code="Z", bank_name="Silent Bank", package_id="com.example.silent"),
]


def review(**overrides):
    defaults = dict(
        review_id="r1",
        review_text="Works well",
        rating=5.0,
        review_date="2024-03-05 10:00:00",
        user_name="Ana",
        thumbs_up=0,
        reply_content=None,
        bank_code="A",
        bank_name="Alpha Bank",
        app_id="5.10",
        source="Google Play",
    )
    return defaults | overrides


def line(number, payload, **overrides):
    """Build a line for the review or listing feed. A dict payload is serialised as JSON."""
    defaults = dict(
        package_id="com.example.alpha",
        lang="en",
        country="et",
        fetched_at=datetime(2024, 7, 1, 12),
    )
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return dict(
        line_id=number, snapshot_id=number, payload=text, **defaults | overrides
    )


def csv_text(reviews, columns=tuple(RAW_REVIEWS.names), ending="\n"):
    def format_row(values):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        return buffer.getvalue().removesuffix("\r\n") + ending

    return format_row(columns) + "".join(
        format_row([row.get(name) for name in columns]) for row in reviews
    )


def make_landed_file(number, text, landed_at=datetime(2024, 5, 1)):
    return dict(file_id=number, landed_at=landed_at, csv_text=text)


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(inputs.TABLES[name]))


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), inputs.TABLES[name])


def raw_table(spark, rows):
    return table(spark, "raw_reviews", rows)


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def write_data_folder(folder: Path, **tables) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are written empty."""
    for name in inputs.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), inputs.path(str(folder), name)
        )
    return str(folder)


def read_latest_version_rows(folder) -> list[dict]:
    """Read only the rows stored in a table's latest version folder."""
    return pq.read_table(max(Path(folder).iterdir())).to_pylist()


def read_csv_records(folder) -> list[dict]:
    """Read a folder's CSV part files in order using Python's ``csv`` module."""
    records = []
    for part_path in sorted(Path(folder).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records
