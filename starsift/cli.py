"""The command line: one subcommand per job, and ``query`` for the named queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.jobs import classify, collect, explore, merge, preprocess
from starsift.jobs.reporting import show, write_reports
from starsift.operators import ingest
from starsift.plans import catalog
from starsift.session import build_session
from starsift.settings import (
    DEFAULT_RULES,
    HOME_MARKET,
    REVIEWS_PER_BANK,
    CleaningRules,
    Market,
)
from starsift.sources import filesystem, landed_files
from starsift.sources.registry import read_registry
from starsift.sources.tables import read_table, repartition_if_needed
from starsift.streaming import feeds
from starsift.streaming import jobs as live

log = logging.getLogger(__name__)

_STREAMING_JOBS = {
    "clean-reviews": (live.clean_reviews, schemas.REVIEW_PAYLOADS),
    "quality-report": (live.quality_report, schemas.REVIEW_PAYLOADS),
    "newest-reviews": (live.newest_reviews, schemas.REVIEW_PAYLOADS),
    "current-reviews": (live.current_reviews, schemas.REVIEW_PAYLOADS),
    "daily-ratings": (live.daily_ratings, schemas.REVIEW_PAYLOADS),
    "complaint-alerts": (live.complaint_alerts, schemas.REVIEW_PAYLOADS),
    "score-drops": (live.score_drops, schemas.APP_PAYLOADS),
}

_OPTIONS = {
    "--review-lines": dict(
        required=True, help="landed review payloads (.parquet or .jsonl)"
    ),
    "--app-lines": dict(
        required=True, help="landed listing payloads (.parquet or .jsonl)"
    ),
    "--registry": dict(
        required=True, help="the tracked apps (.parquet, .jsonl or CSV)"
    ),
    "--raw": dict(
        required=True,
        help="raw reviews (.parquet, .jsonl, CSV or a table stored by another job)",
    ),
    "--app-info": dict(
        required=True, help="saved app information (.parquet, .jsonl or CSV)"
    ),
    "--files": dict(
        required=True,
        help="a folder of raw review CSV files, or a .parquet table of them",
    ),
    "--labels": dict(
        required=True, help="people's labels of reviews (.parquet, .jsonl or CSV)"
    ),
    "--feed": dict(
        required=True, help="the folder in which Parquet files of payload lines land"
    ),
    "--output": dict(required=True, help="the folder to write"),
    "--report": dict(required=True, help="the folder for the report tables"),
    "--lang": dict(
        default=HOME_MARKET.lang, help="store language (default: %(default)s)"
    ),
    "--country": dict(
        default=HOME_MARKET.country, help="store country (default: %(default)s)"
    ),
    "--per-bank": dict(
        type=int,
        default=REVIEWS_PER_BANK,
        help="reviews to keep per bank (default: %(default)s)",
    ),
    "--min-rating": dict(
        type=float, default=DEFAULT_RULES.min_rating, help="default: %(default)s"
    ),
    "--max-rating": dict(
        type=float, default=DEFAULT_RULES.max_rating, help="default: %(default)s"
    ),
    "--date-format": dict(
        action="append",
        default=[],
        help="a further date pattern such as M/d/yyyy; repeatable",
    ),
    "--test-from": dict(
        required=True, type=date.fromisoformat, help="hold out reviews from this day on"
    ),
    "--every": dict(
        help="keep running and look for files at this interval, such as '1 minute'"
    ),
}
_MARKET_OPTIONS = ("--lang", "--country")
_CLEANING_RULE_OPTIONS = ("--min-rating", "--max-rating", "--date-format")


class _Run:
    """The subcommands, with the inputs that their options name."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    def ingest_reviews(self) -> None:
        """Store each registered bank's newest reviews as raw CSV, and log counts and samples."""
        lines = self._review_lines()
        registry = self._registry()
        options = self.options
        collected = collect.ingest_reviews(
            lines, registry, options.output, self._market(), options.per_bank
        )
        show(
            "Collected",
            ingest.summarise_collection(collected, registry, options.per_bank),
        )
        show("Sample", ingest.samples(collected))

    def ingest_app_info(self) -> None:
        """Store each registered app's current listing as CSV."""
        collect.ingest_app_info(
            self._app_lines(), self._registry(), self.options.output, self._market()
        )

    def backfill(self) -> None:
        """Add all landed reviews to the history table."""
        collect.backfill_reviews(
            self._review_lines(), self._registry(), self.options.output
        )

    def preprocess(self) -> None:
        """Clean raw reviews into sorted CSV and report on their quality."""
        options = self.options
        preprocess.preprocess_reviews(
            self.spark, options.raw, options.output, options.report, self._rules()
        )

    def preprocess_files(self) -> None:
        """Clean CSV files with differing headers, and report those that cannot be loaded."""
        filesystem.require_input_outside_output(
            self.spark, self.options.files, self.options.output
        )
        preprocess.preprocess_review_files(
            self._files(), self.options.output, self.options.report, self._rules()
        )

    def explore(self) -> None:
        """Collect, clean and store the data behind the overview charts."""
        sources = (self._review_lines(), self._app_lines(), self._registry())
        options = self.options
        run = explore.explore_reviews(
            *sources, options.output, self._market(), options.per_bank, self._rules()
        )
        write_reports({"charts": run.charts}, options.output)

    def upsert_reviews(self) -> None:
        """Merge fetched reviews into the stored raw table."""
        merge.upsert_raw_reviews(
            self._raw(), self._review_lines(), self._registry(), self.options.output
        )

    def upsert_app_info(self) -> None:
        """Merge fetched listings into the stored app information."""
        saved = read_table(self.spark, self.options.app_info, schemas.APP_INFO)
        merge.upsert_app_info(
            saved,
            self._app_lines(),
            self._registry(),
            self.options.output,
            self._market(),
        )

    def monthly_summary(self) -> None:
        """Merge newly landed CSV files into the monthly totals per bank."""
        summary = merge.MonthlySummary(self.spark, self.options.output)
        summary.start_from(self._raw())
        if self._files_are_a_table():
            summary.merge(
                read_table(self.spark, self.options.files, schemas.REVIEW_FILES)
            )
        else:
            summary.merge_folder(self.options.files)

    def classify(self) -> None:
        """Store every processed review with its sentiment and theme."""
        labels = read_table(self.spark, self.options.labels, schemas.REVIEW_LABELS)
        classify.build_final_results(
            repartition_if_needed(self._raw()),
            labels,
            self.options.test_from,
            self.options.output,
        )

    def stream(self) -> None:
        """Keep a table current from a feed, going on from where the last run stopped."""
        job, schema = _STREAMING_JOBS[self.options.name]
        lines = feeds.read_feed(self.spark, self.options.feed, schema)
        job(lines, self._registry(), self.options.output, self._market()).start(
            self.options.every
        ).awaitTermination()

    def query(self) -> None:
        """Run a named query over a data folder."""
        result = catalog.get_queries_by_name()[self.options.name](
            self.spark, self.options.data
        )
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=60)

    def _registry(self) -> DataFrame:
        return read_registry(self.spark, self.options.registry)

    def _review_lines(self) -> DataFrame:
        return repartition_if_needed(
            read_table(self.spark, self.options.review_lines, schemas.REVIEW_PAYLOADS),
            "line_id",
        )

    def _app_lines(self) -> DataFrame:
        return repartition_if_needed(
            read_table(self.spark, self.options.app_lines, schemas.APP_PAYLOADS),
            "snapshot_id",
        )

    def _raw(self) -> DataFrame:
        return read_table(self.spark, self.options.raw, schemas.RAW_REVIEWS)

    def _files_are_a_table(self) -> bool:
        return self.options.files.rstrip("/").endswith(".parquet")

    def _files(self) -> DataFrame:
        if self._files_are_a_table():
            return repartition_if_needed(
                read_table(self.spark, self.options.files, schemas.REVIEW_FILES),
                "file_id",
            )
        return landed_files.load_folder(self.spark, self.options.files)

    def _market(self) -> Market:
        return Market(self.options.lang, self.options.country)

    def _rules(self) -> CleaningRules:
        return CleaningRules(
            min_rating=self.options.min_rating,
            max_rating=self.options.max_rating,
            extra_date_formats=tuple(self.options.date_format),
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Collect, clean and analyse app-store reviews."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(action: Callable[[_Run], None], *options: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    add(
        _Run.ingest_reviews,
        "--review-lines",
        "--registry",
        "--output",
        *_MARKET_OPTIONS,
        "--per-bank",
    )
    add(_Run.ingest_app_info, "--app-lines", "--registry", "--output", *_MARKET_OPTIONS)
    add(_Run.backfill, "--review-lines", "--registry", "--output")
    add(_Run.preprocess, "--raw", "--output", "--report", *_CLEANING_RULE_OPTIONS)
    add(
        _Run.preprocess_files,
        "--files",
        "--output",
        "--report",
        *_CLEANING_RULE_OPTIONS,
    )
    add(
        _Run.explore,
        "--review-lines",
        "--app-lines",
        "--registry",
        "--output",
        *_MARKET_OPTIONS,
        "--per-bank",
        *_CLEANING_RULE_OPTIONS,
    )
    add(_Run.upsert_reviews, "--raw", "--review-lines", "--registry", "--output")
    add(
        _Run.upsert_app_info,
        "--app-info",
        "--app-lines",
        "--registry",
        "--output",
        *_MARKET_OPTIONS,
    )
    add(_Run.monthly_summary, "--raw", "--files", "--output")
    add(_Run.classify, "--raw", "--labels", "--test-from", "--output")
    add(
        _Run.stream, "--feed", "--registry", "--output", *_MARKET_OPTIONS, "--every"
    ).add_argument("name", choices=_STREAMING_JOBS)

    commands.add_parser("list", help="List the named queries.").set_defaults(
        action=None
    )
    query = add(_Run.query)
    query.add_argument(
        "name",
        choices=catalog.get_queries_by_name(),
        metavar="NAME",
        help="see the list command",
    )
    query.add_argument(
        "--data",
        required=True,
        help="the folder that holds the tables as <name>.parquet",
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows show",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if an input is absent or unusable, or an output path is taken."""
    options = _build_parser().parse_args(arguments)
    if options.action is None:
        for name, query in catalog.get_queries_by_name().items():
            print(f"{name:28}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(_Run(build_session(), options))
    except (FileNotFoundError, FileExistsError, schemas.InputError) as problem:
        log.error("%s", problem)
        return 1
    return 0
