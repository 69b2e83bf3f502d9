"""Check batch job outputs, including empty inputs, interrupted runs and reruns."""

import random
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from starsift.jobs import collect, explore, merge, preprocess
from starsift.jobs.review_tables import IntegrityError, ReviewTables
from starsift.operators import cleaning
from starsift.schemas import InputError
from starsift.settings import Market
from starsift.sources.registry import create_registry
from starsift.sources.versioned import VersionedTable
from tests.builders import (
    REGISTRY,
    make_arrow_table,
    csv_text,
    make_landed_file,
    read_latest_version_rows,
    line,
    raw_table,
    review,
    read_csv_records,
    table,
)


@pytest.fixture
def registry(spark):
    return table(spark, "bank_registry", REGISTRY[:2])


def make_review_line(line_id, review_id, **overrides):
    return line(
        line_id,
        dict(
            reviewId=review_id,
            content=f"text {line_id}",
            score=4,
            at=f"2024-06-0{line_id}",
        ),
        **overrides,
    )


def test_ingest_keeps_latest_reviews_for_market_and_warns_on_banks_without_reviews(
    spark, registry, tmp_path, caplog
):
    payloads_df = table(
        spark,
        "review_payloads",
        [make_review_line(n, f"r{n}", country="us") for n in (1, 2, 3)]
        + [make_review_line(4, "r4")],
    )
    collect.ingest_reviews(
        payloads_df, registry, str(tmp_path), Market("en", "us"), reviews_per_bank=2
    )
    assert [row["review_id"] for row in read_csv_records(tmp_path)] == ["r3", "r2"]
    assert caplog.messages == ["No reviews collected for Beta Bank (B)"]


def test_empty_run_preserves_existing_raw_files_without_reprocessing_them(
    spark, registry, tmp_path
):
    def run(review_lines, app_lines):
        feeds = table(spark, "review_payloads", review_lines), table(
            spark, "app_payloads", app_lines
        )
        return explore.explore_reviews(*feeds, registry, str(tmp_path))

    run([make_review_line(1, "r1")], [line(1, {"title": "Alpha"})])
    for output in (
        "raw",
        "app_info",
        "processed",
        "report/first_rows",
        "report/samples",
        "report/summary",
    ):
        assert len(read_csv_records(tmp_path / output)) == 1

    assert run([line(2, "request timed out")], [line(2, None)]).charts.isEmpty()
    assert [
        len(read_csv_records(tmp_path / output))
        for output in ("raw", "app_info", "processed")
    ] == [1, 1, 0]


def test_empty_export_preserves_previous_export(spark, tmp_path):
    preprocess.export_raw_reviews(raw_table(spark, [review()]), str(tmp_path))
    assert preprocess.export_raw_reviews(raw_table(spark, []), str(tmp_path)).isEmpty()
    assert len(read_csv_records(tmp_path)) == 1


def test_rejected_files_are_reported_without_affecting_valid_files(
    spark, tmp_path, caplog
):
    files_df = table(
        spark,
        "review_files",
        [make_landed_file(1, csv_text([review()])), make_landed_file(2, None)],
    )
    assert preprocess.load_review_files(files_df, str(tmp_path)).select(
        "file_id"
    ).collect() == [(1,)]
    assert read_csv_records(tmp_path / "refused_files") == [
        dict(file_id="2", status="unreadable", absent_columns="")
    ]
    assert "refused" in caplog.text


def test_repeated_backfill_stores_each_line_once(spark, registry, tmp_path):
    for line_ids in ([1, 2], [1, 2], [2, 3]):
        payloads_df = table(
            spark, "review_payloads", [make_review_line(n, "same") for n in line_ids]
        )
        history_df = collect.backfill_reviews(payloads_df, registry, str(tmp_path))
    assert sorted(row.line_id for row in history_df.collect()) == [1, 2, 3]


def test_upsert_is_idempotent(spark, registry, tmp_path):
    existing_df = raw_table(
        spark,
        [
            review(review_id=review_id)
            for review_id in ("edited", "edited", "old", "old", None)
        ],
    )
    payloads = [
        make_review_line(1, "edited", fetched_at=datetime(2025, 1, 1)),
        make_review_line(2, "edited"),
        make_review_line(3, "new"),
        make_review_line(4, ""),
    ]

    def run():
        merged_df = merge.upsert_raw_reviews(
            existing_df,
            table(spark, "review_payloads", payloads),
            registry,
            str(tmp_path),
        )
        return (
            merged_df.orderBy("review_id")
            .select("action", "review_id", "review_text")
            .collect()
        )

    first, second = run(), run()
    assert first == [
        ("kept", None, "Works well"),
        ("updated", "edited", "text 1"),
        ("inserted", "new", "text 3"),
        *[("kept", "old", "Works well")] * 2,
    ]
    assert [row[1:] for row in second] == [row[1:] for row in first]


def test_monthly_summary_counts_each_file_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    def make_files_df(*file_ids):
        return table(
            spark,
            "review_files",
            [make_landed_file(n, csv_text([review(rating=n)])) for n in file_ids],
        )

    def open_summary():
        summary = merge.MonthlySummary(spark, str(tmp_path))
        summary.start_from(raw_table(spark, [review(rating=4)]))
        return summary

    def raise_interrupted(df):
        raise InterruptedError

    open_summary().merge(make_files_df(1))
    failing_summary = open_summary()
    monkeypatch.setattr(failing_summary.totals, "replace", raise_interrupted)
    with pytest.raises(InterruptedError):
        failing_summary.merge(make_files_df(1, 2))
    with pytest.raises(ValueError, match="pass its files again"):
        open_summary().merge(make_files_df(3))
    open_summary().merge(make_files_df(1, 2, 3))
    assert open_summary().read().collect() == [("A", date(2024, 3, 1), 4, 3, 2.5, 10.0)]
    assert sorted(open_summary().ledger.read().select("file_id").collect()) == [
        (1,),
        (2,),
        (3,),
    ]


def get_bytes_read(spark):
    return sum(
        fs_stats.getBytesRead()
        for fs_stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def make_incompressible_file():
    """Return about 2 MB of CSV text, randomized to resist compression."""
    return csv_text(
        [review(review_text=random.Random(n).randbytes(500).hex()) for n in range(2000)]
    )


def test_incremental_load_reads_only_new_and_modified_files(spark, tmp_path):
    landing_dir = tmp_path / "landed [1], 100%"
    landing_dir.mkdir()
    (landing_dir / "history.csv").write_text(make_incompressible_file())
    (landing_dir / "daily *.csv").write_text(csv_text([review()]))
    summary = merge.MonthlySummary(spark, f"{tmp_path}/summary")
    summary.start_from(raw_table(spark, []))
    summary.merge_folder(f"{tmp_path}/landed*")

    (landing_dir / "daily *.csv").write_text(csv_text([review()] * 2))
    bytes_before = get_bytes_read(spark)
    summary.merge_folder(f"{tmp_path}/landed*")
    summary.merge_folder(f"{tmp_path}/landed*")
    assert get_bytes_read(spark) - bytes_before < 200_000
    assert summary.read().first().added == 2003


def test_incremental_load_skips_merged_part_files_and_includes_late_arrivals(
    spark, tmp_path
):
    (tmp_path / "files").mkdir()
    summary = merge.MonthlySummary(spark, f"{tmp_path}/summary")
    summary.start_from(raw_table(spark, []))
    for file in (
        make_landed_file(9, make_incompressible_file()),
        make_landed_file(3, csv_text([review()]), landed_at=datetime(2020, 1, 1)),
    ):
        pq.write_table(
            make_arrow_table("review_files", [file]),
            tmp_path / f"files/{file['file_id']}.parquet",
        )
        bytes_before = get_bytes_read(spark)
        summary.merge(
            spark.read.option("parquet.hadoop.vectored.io.enabled", False).parquet(
                f"{tmp_path}/files"
            )
        )
        assert (get_bytes_read(spark) - bytes_before > 500_000) == (
            file["file_id"] == 9
        )
    assert summary.read().first().added == 2001


def test_upserting_one_review_writes_one_row(spark, registry, tmp_path):
    existing_df = raw_table(spark, [review(review_id=f"r{n % 50}") for n in range(100)])
    for line_id in (1, 2):
        payloads_df = table(
            spark, "review_payloads", [make_review_line(line_id, f"r{line_id}")]
        )
        merged_df = merge.upsert_raw_reviews(
            existing_df, payloads_df, registry, str(tmp_path)
        )
    assert [row["review_id"] for row in read_latest_version_rows(tmp_path)] == ["r2"]
    assert dict(merged_df.groupBy("action").count().collect()) == {
        "kept": 97,
        "updated": 1,
    }


def test_upsert_scans_existing_ids_once_and_shuffles_payloads_once(
    spark, registry, tmp_path, configure, cost_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_df = raw_table(
        spark, [review(review_id=None if n % 4 else f"r{n}") for n in range(2000)]
    )
    payloads_df = table(
        spark,
        "review_payloads",
        [make_review_line(n, f"r{n}") for n in range(1600, 2400, 4)],
    )
    run = cost_of(
        lambda: merge.upsert_raw_reviews(
            existing_df, payloads_df, registry, str(tmp_path)
        ).collect()
    )
    assert Counter(row.action for row in run.result) == dict(
        kept=1900, updated=100, inserted=100
    )
    # Each side is scanned twice: once for full rows and once for IDs only.
    assert run.rows_read == 2 * (2000 + 200)
    assert run.rows_shuffled < 2000 + 500 + 2 * 200 + 50


def test_upsert_salts_hot_keys_with_or_without_matching_updates(
    spark, registry, tmp_path, capsys
):
    existing_df = raw_table(
        spark,
        [review(review_id=review_id) for review_id in ("refetched", "untouched", None)]
        * 1100,
    )

    def run(*payloads):
        merged_df = merge.upsert_raw_reviews(
            existing_df,
            table(spark, "review_payloads", payloads),
            registry,
            str(tmp_path),
        )
        merged_df.explain()
        assert "untouched" in capsys.readouterr().out
        assert len(read_latest_version_rows(tmp_path)) == len(payloads)
        return Counter((row.action, row.review_id) for row in merged_df.collect())

    unchanged_counts = {("kept", "untouched"): 1100, ("kept", None): 1100}
    assert run() == unchanged_counts | {("kept", "refetched"): 1100}
    assert run(
        make_review_line(1, "refetched"), make_review_line(2, "new")
    ) == unchanged_counts | {("updated", "refetched"): 1, ("inserted", "new"): 1}


def test_refresh_outputs_only_changes_and_resumes_interrupted_run(
    spark, registry, tmp_path
):
    existing_df = raw_table(
        spark,
        [
            review(review_id=review_id)
            for review_id in ("edited", "edited", "spoiled", "same", None)
        ],
    )
    first_batch_df = table(
        spark,
        "review_payloads",
        [make_review_line(1, "edited"), line(2, dict(reviewId="spoiled", score=9))],
    )
    second_batch_df = table(spark, "review_payloads", [make_review_line(3, "new")])
    merge.upsert_raw_reviews(existing_df, first_batch_df, registry, f"{tmp_path}/raw")

    changes_df = merge.refresh_processed_reviews(
        existing_df, second_batch_df, registry, str(tmp_path)
    )
    assert sorted(changes_df.select("review_id", "delta", "action").collect()) == [
        ("edited", -2, "updated"),
        ("edited", 1, "updated"),
        ("new", 1, "inserted"),
        ("spoiled", -1, "deleted"),
    ]
    assert len(read_latest_version_rows(tmp_path / "processed")) == 3
    assert merge.refresh_processed_reviews(
        existing_df, second_batch_df, registry, str(tmp_path)
    ).isEmpty()
    processed_df = (
        VersionedTable(spark, f"{tmp_path}/processed").read().orderBy("review_id")
    )
    assert [row.review_id for row in processed_df.collect()] == [
        None,
        "edited",
        "new",
        "same",
    ]


def test_refresh_finds_changed_reviews_without_scanning_history(
    spark, registry, tmp_path, cost_of
):
    existing_df = raw_table(spark, [review(review_id=f"r{n}") for n in range(1000)])

    def refresh(line_id):
        payloads_df = table(
            spark, "review_payloads", [make_review_line(line_id, f"r{line_id}")]
        )
        return cost_of(
            lambda: merge.refresh_processed_reviews(
                existing_df, payloads_df, registry, str(tmp_path)
            ).collect()
        )

    runs = [refresh(1), refresh(2)]
    assert [sorted(row.delta for row in run.result) for run in runs] == [
        [-1, 1],
        [-1, 1],
    ]
    # Each run scans the raw IDs and the processed rows. Once the processed table has a delta
    # layer, its IDs are also scanned to find hot keys for salting.
    assert [run.rows_read // 1000 for run in runs] == [2, 3]


def test_refresh_handles_null_ids_null_text_duplicates_and_empty_batches(
    spark, registry, tmp_path
):
    invalid_review = review(review_id="mended", review_text=None)
    existing_df = raw_table(
        spark,
        [
            review(),
            review(),
            review(review_id=None),
            review(review_id="N/A"),
            invalid_review,
        ],
    )

    def refresh(*payloads):
        payloads_df = table(spark, "review_payloads", payloads)
        changes_df = merge.refresh_processed_reviews(
            existing_df, payloads_df, registry, str(tmp_path)
        )
        return sorted(changes_df.select("review_id", "delta", "action").collect())

    assert refresh(
        line(1, dict(reviewId="r1", content=None, score=3)), make_review_line(2, None)
    ) == [("r1", -2, "deleted")]
    [tombstone] = read_latest_version_rows(tmp_path / "processed")
    assert {name for name, value in tombstone.items() if value is not None} == {
        "review_id",
        "merged_in",
        "_deleted",
    }
    assert refresh() == []
    assert refresh(make_review_line(3, "r1"), make_review_line(4, "mended")) == [
        ("mended", 1, "inserted"),
        ("r1", 1, "inserted"),
    ]
    processed_df = (
        VersionedTable(spark, f"{tmp_path}/processed").read().orderBy("review_id")
    )
    assert [row.review_id for row in processed_df.collect()] == [
        None,
        None,
        "mended",
        "r1",
    ]


def test_review_tables_keep_latest_duplicate_and_detect_key_violations(
    spark, registry, tmp_path
):
    duplicates = [review(review_date="2024-03-05 11:00:00")] * 2 + [
        review(thumbs_up=9),
        review(review_date="junk"),
    ]
    invalid_reviews = [
        review(review_id=None),
        review(review_date="2025-01-01", bank_code="a"),
    ]
    tables = ReviewTables(spark, str(tmp_path))
    for _ in range(2):
        tables.load(
            cleaning.clean(raw_table(spark, duplicates + invalid_reviews)), registry
        )
    status_counts = dict(tables.read().groupBy("status").count().collect())
    assert status_counts == dict(loaded=1, duplicate=3, no_id=1, unknown_bank=1)
    assert tables.reviews.read().select("review_date", "thumbs_up").collect() == [
        (date(2024, 3, 5), 0)
    ]
    tables.reviews.add(tables.reviews.read())
    with pytest.raises(
        IntegrityError, match="a review id is null or repeated; rows were lost or added"
    ):
        tables.verify(6)


def test_run_logs_per_bank_counts_warnings_and_date_ranges(
    spark, registry, tmp_path, caplog
):
    caplog.set_level("INFO", "starsift")
    payloads_df = table(
        spark,
        "review_payloads",
        [make_review_line(2, "r2"), line(1, dict(content="unrated", at="2024-06-01"))],
    )
    explore.explore_reviews(
        payloads_df, table(spark, "app_payloads", []), registry, str(tmp_path)
    )
    log_rows = {
        tuple(row.values()) for row in read_csv_records(tmp_path / "report/run_log")
    }
    assert len(log_rows) == 10 and log_rows >= {
        ("collected", "A", "2", "false", "", ""),
        ("collected", "B", "0", "true", "", ""),
        ("invalid_ratings", "all", "1", "true", "", ""),
        ("after_missing", "all", "2", "false", "2024-06-01", "2024-06-02"),
        ("final", "all", "1", "false", "2024-06-02", "2024-06-02"),
    }
    assert {
        "1 reviews were dropped for an invalid rating",
        "Collected 2 reviews in all",
    } <= set(caplog.messages)
    assert (
        caplog.text.count("Date range") == 2
        and "No listing was read for B" in caplog.messages
    )


def test_registry_allows_duplicate_names_but_not_codes_or_packages(spark):
    assert (
        create_registry(
            spark,
            [("A", "Same Bank", "com.example.a"), ("B", "Same Bank", "com.example.b")],
        ).count()
        == 2
    )
    with pytest.raises(InputError, match=": bank_name, package_id$"):
        create_registry(
            spark, [("A", "N/A", "com.example.a"), ("B", "Beta Bank", "com.example.a")]
        )
