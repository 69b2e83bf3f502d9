"""Live tables end up the same after late lines, a crash and a restart."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.plans import catalog, inputs
from starsift.plans.streams import queries
from starsift.sources.versioned import VersionedTable
from starsift.streaming import feeds, jobs
from tests.builders import REGISTRY, make_arrow_table, line, table
from tests.comparison import assert_same_table, run_sql

STREAMS = [
    (jobs.clean_reviews, queries.stream_clean_reviews, "review_payloads"),
    (jobs.quality_report, queries.stream_quality_report, "review_payloads"),
    (jobs.newest_reviews, queries.stream_newest_per_app, "review_payloads"),
    (jobs.current_reviews, queries.stream_current_reviews, "review_payloads"),
    (jobs.daily_ratings, queries.stream_daily_ratings, "review_payloads"),
    (jobs.complaint_alerts, queries.stream_complaint_alerts, "review_payloads"),
    (jobs.score_drops, queries.stream_score_drops, "app_payloads"),
]


def crash_before_checkpoint_commit(live):
    """The worst moment: the main table has the batch, and the checkpoint does not know."""

    def write_and_crash(batch):
        live.writers[live.table](batch)
        raise InterruptedError("made-up crash")

    return replace(live, writers={**live.writers, live.table: write_and_crash})


@pytest.mark.parametrize(
    ("job", "query", "feed"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_late_lines_and_a_crash_do_not_change_the_result(
    spark, configure, awkward_dir, tmp_path, job, query, feed
):
    configure({"spark.sql.shuffle.partitions": "2"})
    newest_first = pq.read_table(inputs.path(awkward_dir, feed)).sort_by(
        [("fetched_at", "descending")]
    )
    landing = tmp_path / "landing"
    landing.mkdir()

    def restart():
        lines = feeds.read_feed(
            spark, str(landing), inputs.TABLES[feed], files_per_batch=1
        )
        return job(lines, inputs.registry(spark, awkward_dir), str(tmp_path))

    pq.write_table(newest_first[:150], landing / "1.parquet")
    restart().catch_up()
    pq.write_table(newest_first[300:], landing / "2.parquet")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        crash_before_checkpoint_commit(restart()).catch_up()
    pq.write_table(newest_first[150:300], landing / "3.parquet")
    assert_same_table(
        restart().catch_up().toArrow(),
        run_sql(catalog.load_query_sql(query), awkward_dir),
    )


def test_dropped_lines_are_quarantined_with_reason_and_payload(spark, tmp_path):
    payloads = {
        "unreadable": "request timed out",
        "missing": '{"content": "ok", "score": null}',
        "empty": '{"content": " ", "score": 4}',
        "invalid": '{"content": "ok"}',
        None: '{"content": "ok", "score": 4}',
    }
    archive = tmp_path / "archive"
    archive.mkdir()
    for number, payload in enumerate(payloads.values()):
        pq.write_table(
            make_arrow_table("review_payloads", [line(number, payload)]),
            archive / f"{number}.parquet",
        )

    lines = feeds.replay_as_stream(
        spark, str(archive), inputs.TABLES["review_payloads"], str(tmp_path / "landing")
    )
    live = jobs.clean_reviews(
        lines, table(spark, "bank_registry", REGISTRY), str(tmp_path)
    )
    assert [row.line_id for row in live.catch_up().collect()] == [4]
    assert live.table.version() == 4 and not (tmp_path / "landing").exists()
    quarantined = (
        VersionedTable(spark, str(tmp_path / "quarantine"))
        .read()
        .select("reason", "payload")
        .collect()
    )
    assert sorted(quarantined) == sorted(item for item in payloads.items() if item[0])
