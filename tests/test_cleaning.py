"""Tests for review cleaning and its data quality report, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from starsift.jobs import preprocess
from starsift.operators import cleaning
from starsift.schemas import PROCESSED_REVIEWS, REQUIRED_RAW_COLUMNS
from starsift.settings import CleaningRules
from tests.builders import csv_text, raw_table, review, read_csv_records

BETA_BANK = dict(bank_code="B", bank_name="Beta Bank")
REVIEWS = [
    review(
        review_id="e03",
        review_text="ጥሩ\u00a0\u3000ነው",
        rating=4,
        review_date="2023-12-31 23:59:59",
        user_name=None,
        thumbs_up=None,
        **BETA_BANK,
    ),
    review(
        review_id="e02",
        review_text='Says "hi", then\ncrashes',
        rating=1,
        review_date="2024-03-05 08:00:00",
    ),
    *[
        review(
            review_id="e01",
            review_text="  Great\t\tapp \n",
            review_date="2024-03-05 23:30:00",
        )
    ]
    * 2,
    review(
        review_id="e04",
        review_text="👍🏽",
        rating=4.5,
        review_date="2024-02-29 12:00:00",
        **BETA_BANK,
    ),
    review(review_id="e05", review_text=None),
    review(review_id="e06", review_text="N/A"),
    review(review_id="e07", rating=float("nan")),
    review(review_id="e08", bank_name=None),
    review(review_id="e09", review_text=" \t\n", rating=0),
    review(review_id="e10", rating=0, review_date="03/05/2024"),
    review(review_id="e11", rating=6),
]


def test_job_writes_sorted_rows_and_reports_all_dropped_rows(spark, tmp_path, caplog):
    (tmp_path / "raw.csv").write_text(csv_text(REVIEWS), encoding="utf-8")
    run = preprocess.preprocess_reviews(
        spark, *(str(tmp_path / name) for name in ("raw.csv", "out", "report"))
    )

    stored_rows = read_csv_records(tmp_path / "out")
    assert list(stored_rows[0]) == PROCESSED_REVIEWS.names
    assert [(row["review_id"], row["review_text"]) for row in stored_rows] == [
        ("e01", "Great app"),
        ("e01", "Great app"),
        ("e02", 'Says "hi", then crashes'),
        ("e04", "👍🏽"),
        ("e03", "ጥሩ ነው"),
    ]
    assert (stored_rows[-1]["user_name"], stored_rows[-1]["thumbs_up"]) == (
        "Anonymous",
        "0",
    )

    summary = run.report.summary.first()
    assert summary[:7] == (12, 4, 8, 1, 7, 2, 5)
    assert summary[7:10] == (
        pytest.approx(500 / 12),
        pytest.approx(700 / 12),
        "NEEDS ATTENTION",
    )
    assert summary[10:] == (0, date(2023, 12, 31), date(2024, 3, 5), 9.6, 9, 2, 23)

    def read_report(name, *columns):
        return [
            tuple(row[column] for column in columns)
            for row in read_csv_records(tmp_path / "report" / name)
        ]

    assert read_report("summary", "final_count") == [("5",)]
    assert read_report("reviews_per_bank", "bank_name", "reviews") == [
        ("Alpha Bank", "3"),
        ("Beta Bank", "2"),
    ]
    assert read_report("rating_distribution", "rating", "pct_shown") == [
        ("5.0", "40.0"),
        ("4.5", "20.0"),
        ("4.0", "20.0"),
        ("1.0", "20.0"),
    ]
    assert ("reply_content", "12") in read_report(
        "missing_cells", "column_name", "missing"
    )
    assert "Critical column review_text has 2 missing cells" in caplog.messages


def test_rejection_reason_is_first_failed_check(spark):
    reasons = dict(
        cleaning.rejected(raw_table(spark, REVIEWS))
        .select("review_id", "reason")
        .collect()
    )
    missing = dict.fromkeys(["e05", "e06", "e07", "e08"], "missing")
    assert reasons == missing | {"e09": "empty", "e10": "invalid", "e11": "invalid"}


def test_chained_transforms_match_clean(spark):
    raw_df = transformed_df = raw_table(spark, REVIEWS)
    for step in (
        cleaning.null_missing_cells,
        cleaning.drop_missing_critical,
        cleaning.fill_defaults,
        cleaning.parse_dates,
        cleaning.normalise_text,
        cleaning.drop_blank_text,
        cleaning.keep_valid_ratings,
    ):
        transformed_df = transformed_df.transform(step)
    assert transformed_df.collect() == cleaning.clean(raw_df).collect()


def test_clean_applies_custom_rules(spark):
    rules = CleaningRules(
        ("rating",), min_rating=0, missing_markers=(), extra_date_formats=("M/d/yyyy",)
    )
    cleaned_by_id = {
        row.review_id: row
        for row in cleaning.clean(raw_table(spark, REVIEWS), rules).collect()
    }
    assert sorted(cleaned_by_id) == ["e01", "e02", "e03", "e04", "e06", "e08", "e10"]
    assert cleaned_by_id["e10"].review_date == date(2024, 3, 5)


def test_missing_optional_columns_are_allowed(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(csv_text([review()], REQUIRED_RAW_COLUMNS))
    preprocess.preprocess_reviews(
        spark, *(str(tmp_path / name) for name in ("raw.csv", "out", "report"))
    )
    assert list(read_csv_records(tmp_path / "out")[0]) == PROCESSED_REVIEWS.names[1:-1]


def test_empty_result_overwrites_existing_output(spark, tmp_path):
    for rows in ([review()], [review(rating=9)]):
        preprocess.store_processed(
            cleaning.clean(raw_table(spark, rows)), str(tmp_path)
        )
    assert [part.read_text() for part in tmp_path.glob("*.csv")] == [
        ",".join(PROCESSED_REVIEWS.names) + "\n"
    ]


def test_report_is_not_published_when_write_fails(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(Exception, match="file"):
        preprocess.clean_and_store(
            raw_table(spark, REVIEWS),
            str(tmp_path / "file/out"),
            str(tmp_path / "report"),
        )
    assert not (tmp_path / "report").exists()


def test_input_is_never_overwritten(spark, tmp_path):
    preprocess.export_raw_reviews(raw_table(spark, [review()]), str(tmp_path / "raw"))
    with pytest.raises(FileExistsError):
        preprocess.preprocess_reviews(
            spark, f"{tmp_path}/raw", f"file://{tmp_path}/raw/", f"{tmp_path}/report"
        )
    assert len(read_csv_records(tmp_path / "raw")) == 1
