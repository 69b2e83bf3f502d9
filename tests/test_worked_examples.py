"""Edge-case tests for queries, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from starsift.operators import feed_health, ingest
from starsift.plans import catalog, inputs
from starsift.streaming import feeds, jobs
from tests.builders import (
    REGISTRY,
    make_arrow_table,
    read_latest_version_rows,
    line,
    review,
    table,
    write_data_folder,
)


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def make_review_on_day(offset, **overrides):
    return review(review_date=day(offset).isoformat(), **overrides)


def make_fetched_line(line_id, review_id, fetched_at="2024-07-01 12:00", **fields):
    payload = (
        dict(reviewId=review_id, content="ok", score=1, at="2024-07-01 06:00:00")
        | fields
    )
    return line(line_id, payload, fetched_at=datetime.fromisoformat(fetched_at))


def listing(line_id, fetched_at, **fields):
    return line(line_id, fields, fetched_at=datetime.fromisoformat(fetched_at))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        result_df = catalog.get_queries_by_name()[name](
            spark, write_data_folder(tmp_path, bank_registry=REGISTRY, **tables)
        )
        return result_df.orderBy(result_df.columns).collect()

    return run_query


@pytest.fixture
def land(spark, tmp_path, configure):
    """Provide a helper that writes one input batch, runs a streaming job, and returns its table's sorted rows."""
    configure({"spark.sql.shuffle.partitions": "2"})
    (landing_dir := tmp_path / "landing").mkdir()

    def process_batch(job, *records, feed="review_payloads"):
        pq.write_table(
            make_arrow_table(feed, records),
            landing_dir / f"{records[0]['line_id']}.parquet",
        )
        stream_df = feeds.read_feed(spark, str(landing_dir), inputs.TABLES[feed])
        return sorted(
            job(stream_df, table(spark, "bank_registry", REGISTRY), str(tmp_path))
            .catch_up()
            .collect()
        )

    return process_batch


def test_rolling_window_includes_day_29_and_excludes_day_30(run):
    reviews = [
        make_review_on_day(0, rating=1),
        make_review_on_day(0, rating=1),
        make_review_on_day(29, rating=4),
        make_review_on_day(30, rating=5),
    ]
    assert run("rolling_rating", raw_reviews=reviews) == [
        ("A", day(0), 2, 2, 1.0),
        ("A", day(29), 1, 3, 2.0),
        ("A", day(30), 1, 2, 4.5),
    ]


def test_versions_are_ordered_numerically(run):
    rating_by_version = {
        "5.10": 5,
        "5.9": 2,
        "5.1": 4,
        "5.1.0": 3,
        "v6": 1,
        "5..1": 1,
        "1234567890": 1,
    }
    reviews = [
        make_review_on_day(0, app_id=version, rating=rating)
        for version, rating in rating_by_version.items()
    ]
    assert run("version_ratings", raw_reviews=reviews) == [
        ("A", "5.1", 1, 4.0, day(0), None, None),
        ("A", "5.1.0", 1, 3.0, day(0), "5.1", -1.0),
        ("A", "5.10", 1, 5.0, day(0), "5.9", 3.0),
        ("A", "5.9", 1, 2.0, day(0), "5.1.0", -1.0),
    ]


def test_spike_requires_history_five_complaints_and_three_times_the_mean(run):
    complaints_by_day = {27: 52, 28: 4, 29: 6, 55: 6, 56: 5, 99: 4}
    reviews = [
        make_review_on_day(n, rating=2)
        for n, count in complaints_by_day.items()
        for _ in range(count)
    ]
    reviews += [make_review_on_day(0), make_review_on_day(99, rating=2.5)]
    assert [row[1:] for row in run("complaint_spikes", raw_reviews=reviews)] == [
        (day(28), 4, 52, False),
        (day(29), 6, 56, True),
        (day(55), 6, 62, False),
        (day(56), 5, 16, True),
        (day(99), 4, 0, False),
    ]


def test_scorecard_weights_ratings_by_votes_and_ranks_ties_equally(run):
    reviews = [
        review(rating=2, thumbs_up=2),
        review(rating=4, thumbs_up=-7),
        review(bank_code=None),
        review(bank_code="B", rating=2.5),
        review(bank_code="B", rating=3.5),
        review(bank_code="C", rating=1),
    ]
    assert run("bank_scorecard", raw_reviews=reviews) == [
        ("A", 2, 3.0, 50.0, 50.0, 2.5, 1),
        ("B", 2, 3.0, 0.0, 0.0, 3.0, 1),
        ("C", 1, 1.0, 100.0, 0.0, 1.0, 3),
    ]


def test_rollup_distinguishes_null_dates_from_subtotals(run):
    reviews = [
        make_review_on_day(0, rating=2, thumbs_up=1),
        review(review_date="yesterday", review_text="ok", thumbs_up=2),
    ]
    assert run("rating_rollup", raw_reviews=reviews) == [
        ("all", None, None, None, 2, 3.5, 6.0, 3),
        ("bank", "Alpha Bank", None, None, 2, 3.5, 6.0, 3),
        ("month", "Alpha Bank", None, None, 1, 5.0, 2.0, 2),
        ("month", "Alpha Bank", 2024, 1, 1, 2.0, 10.0, 1),
        ("year", "Alpha Bank", None, None, 1, 5.0, 2.0, 2),
        ("year", "Alpha Bank", 2024, None, 1, 2.0, 10.0, 1),
    ]


def test_helpful_reviews_are_deduplicated_per_side_and_ties_sort_null_dates_last(run):
    reviews = [
        review(review_id="a", thumbs_up=5, review_date=None),
        make_review_on_day(1, review_id="b", thumbs_up=5),
        make_review_on_day(2, review_id="c", thumbs_up=5, rating=4),
        make_review_on_day(3, review_id="c", thumbs_up=4),
        review(review_id="c", thumbs_up=1, rating=2),
        review(review_id="d", thumbs_up=9, rating=3),
        review(),
    ]
    result = run("most_helpful_reviews", raw_reviews=reviews)
    assert [
        (row.side, row.position, row.review_id, row.thumbs_up) for row in result
    ] == [
        ("complaint", 1, "c", 1),
        ("praise", 1, "c", 5),
        ("praise", 2, "b", 5),
        ("praise", 3, "a", 5),
    ]


def test_phrase_counts_once_per_review_and_requires_two_complaints(run):
    rating_by_text = {
        "Too slow, too slow": 1,
        "TOO 2 slow; no login": 2,
        "no login": 1,
        "never too slow": 4,
        "no login!": 3,
    }
    reviews = [
        review(review_text=text, rating=rating)
        for text, rating in rating_by_text.items()
    ]
    assert run("complaint_phrases", raw_reviews=reviews) == [
        ("A", 1, "no login", 2, 0, 3.0),
        ("A", 2, "too slow", 2, 1, 1.5),
    ]


def test_growth_compares_latest_monthly_snapshots_across_missing_month(run):
    records = [
        listing(1, "2024-07-31", ratings=1, reviews=1),
        listing(2, "2024-07-31", ratings="100", reviews=50),
        listing(3, "2024-07-31 12:00", ratings=999),
        listing(0, "2024-09-01 12:00", ratings=165, reviews=40),
    ]
    assert [row[1:] for row in run("app_monthly_growth", app_payloads=records)] == [
        (date(2024, 7, 1), datetime(2024, 7, 31), 100, 50, None, None, None),
        (date(2024, 9, 1), datetime(2024, 9, 1, 12), 165, 40, 65, -10, 2.0),
    ]


def test_review_counts_as_new_only_in_month_of_first_fetch(run):
    records = [
        make_fetched_line(1, "a", "2024-08-01"),
        make_fetched_line(2, "a", "2024-07-31 23:59"),
        make_fetched_line(3, "a"),
        make_fetched_line(4, "N/A"),
    ]
    assert run("fetch_yield", review_payloads=records) == [
        ("A", date(2024, 7, 1), 2, 1, 50.0),
        ("A", date(2024, 8, 1), 1, 0, 0.0),
    ]


def test_per_bank_cap_applies_before_cleaning(spark):
    records = [
        make_fetched_line(n, f"r{n}", score=score, at=f"2024-06-0{n}")
        for n, score in enumerate([1, 3, 5, 9], 1)
    ]
    parsed_df = ingest.parse_landed_reviews(
        table(spark, "review_payloads", records),
        table(spark, "bank_registry", REGISTRY),
    )
    assert feed_health.compute_cap_bias(parsed_df, per_bank=2).collect() == [
        ("A", 3, 3.0, 1, 5.0, 2.0)
    ]


def test_unanswered_review_is_censored_at_last_fetch(run):
    records = [
        make_fetched_line(
            1, "a", replyContent="Thanks", repliedAt="2024-07-01 07:00:00"
        ),
        make_fetched_line(
            2,
            "b",
            "2024-07-01 08:00",
            replyContent=" ",
            repliedAt="2024-07-01 06:30:00",
        ),
        make_fetched_line(3, "c"),
        make_fetched_line(
            4, "c", replyContent="Sorry", repliedAt="2024-07-01 08:00:00.000001"
        ),
        make_fetched_line(5, "d"),
        make_fetched_line(6, "e", replyContent="Undated"),
        make_fetched_line(7, "f", "2024-06-30"),
    ]
    assert [row[1:] for row in run("reply_times", review_payloads=records)] == [
        (1, 4, 1, 25.0),
        (2, 3, 0, 25.0),
        (3, 2, 1, 62.5),
        (6, 1, 0, 62.5),
    ]


def test_length_density_matches_gaussian_kde(run):
    lengths = np.array([3, 3, 4, 9, 30])
    reviews = [
        *(review(review_text="x" * n) for n in lengths),
        review(bank_code="B", review_text="x" * 202),
    ]
    grid = np.linspace(3, 202, 200)
    bandwidth = lengths.std(ddof=1) * 5**-0.2
    density = np.exp(-(((grid[:, None] - lengths) / bandwidth) ** 2) / 2).sum(
        axis=1
    ) / (5 * bandwidth * np.sqrt(2 * np.pi))
    density[density < 1e-12] = 0
    result = np.array([row[1:] for row in run("length_density", raw_reviews=reviews)])
    expected = np.column_stack([range(200), grid, density, density * 5 * 199 / 50])
    assert result == pytest.approx(expected, rel=1e-9, abs=0)


def test_daily_ratings_deduplicate_refetched_reviews_and_write_only_changed_days(
    land, tmp_path
):
    land(
        jobs.daily_ratings,
        make_fetched_line(1, "a"),
        make_fetched_line(2, "a"),
        make_fetched_line(3, "b", at="2024-01-01", score=2),
    )
    assert land(
        jobs.daily_ratings,
        make_fetched_line(4, "b", at="2024-01-01 09:00:00", score=2),
        make_fetched_line(5, "a", score=4),
    ) == [
        ("A", date(2024, 1, 1), 1, 1, 2.0),
        ("A", date(2024, 7, 1), 2, 1, 2.5),
    ]
    assert [
        row["review_date"] for row in read_latest_version_rows(tmp_path / "table")
    ] == [date(2024, 7, 1)]


@pytest.mark.parametrize("job", [jobs.daily_ratings, jobs.complaint_alerts])
def test_deduplication_does_not_depend_on_processing_time(spark, tmp_path, capsys, job):
    stream_df = feeds.read_feed(spark, str(tmp_path), inputs.TABLES["review_payloads"])
    job(
        stream_df, table(spark, "bank_registry", REGISTRY), str(tmp_path)
    ).changes.explain(extended=True)
    assert "current_timestamp" not in capsys.readouterr().out


def test_review_with_exactly_96_hour_lag_is_fresh_and_can_trigger_alert(land, tmp_path):
    window_starts = [
        datetime(2024, 6, 30, 12) + timedelta(hours=6 * n) for n in range(4)
    ]
    positive = make_fetched_line(9, "elsewhere", "2024-08-01", at="2024-08-01", score=5)
    stale = make_fetched_line(5, "stale", "2024-07-05 06:00:01")
    future_dated = make_fetched_line(6, "early", "2024-07-01 05:59")
    initial_rows = land(
        jobs.complaint_alerts,
        *(make_fetched_line(n, f"r{n}") for n in range(4)),
        stale,
        future_dated,
        positive,
    )
    assert initial_rows == [("A", start, 4, 4, False) for start in window_starts]
    updated_rows = land(
        jobs.complaint_alerts, make_fetched_line(7, "r7", "2024-07-05 06:00")
    )
    assert updated_rows == [("A", start, 5, 5, True) for start in window_starts]
    assert len(read_latest_version_rows(tmp_path / "table")) == 4


def test_late_record_retracts_score_drop_and_rewrites_two_days(land, tmp_path):
    daily_snapshots = [
        listing(n, f"2024-07-0{n}", score=score)
        for n, score in [(1, 4.5), (3, 4.42), (4, 4.42), (5, 4.5)]
    ]
    score_drops = land(jobs.score_drops, *daily_snapshots, feed="app_payloads")
    assert score_drops == [("A", date(2024, 7, 3), 4.42, date(2024, 7, 1), 4.5)]
    assert (
        land(
            jobs.score_drops, listing(9, "2024-07-02", score=4.46), feed="app_payloads"
        )
        == []
    )
    assert sorted(
        row["fetch_day"].day for row in read_latest_version_rows(tmp_path / "table")
    ) == [2, 3]


def test_older_or_invalid_record_does_not_overwrite_current_review(land):
    land(
        jobs.current_reviews,
        make_fetched_line(1, "a", "2024-08-01", content="edited", score=4),
    )
    assert land(
        jobs.current_reviews,
        make_fetched_line(2, "a", "2024-07-02"),
        make_fetched_line(3, "a", "2024-09-01", score=0),
    ) == [
        (
            "A",
            "a",
            "edited",
            4.0,
            date(2024, 7, 1),
            0,
            datetime(2024, 7, 2),
            datetime(2024, 8, 1),
            2,
        )
    ]


def test_late_record_updates_newest_reviews_ranking(land):
    land(
        jobs.newest_reviews,
        make_fetched_line(1, "b"),
        make_fetched_line(2, "a", at="yesterday"),
    )
    ranked_rows = land(
        jobs.newest_reviews, make_fetched_line(3, "a"), make_fetched_line(4, "b")
    )
    assert [(row.position, row.line_id) for row in ranked_rows] == [
        (1, 3),
        (2, 1),
        (3, 4),
        (4, 2),
    ]


def test_daily_rejection_rate_of_exactly_five_percent_is_rated_good(land):
    land(jobs.quality_report, *(make_fetched_line(n, "a") for n in range(76)))
    invalid_records = [
        line(90, "timed out"),
        make_fetched_line(91, "a", score=None),
        make_fetched_line(92, "a", content=" "),
        make_fetched_line(93, "a", score=6),
    ]
    assert land(jobs.quality_report, *invalid_records) == [
        (date(2024, 7, 1), 80, 1, 1, 1, 1, 76, 5.0, "GOOD")
    ]
