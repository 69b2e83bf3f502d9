"""Check the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from starsift.jobs import classify, preprocess
from starsift.operators import cleaning, ingest, merging, quality, wording
from starsift.plans import catalog, inputs
from starsift.sources import landed_files
from starsift.sources.tables import repartition_if_needed
from tests.builders import raw_table, review, table

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def landed(spark, sample_dir):
    return ingest.parse_landed_reviews(
        inputs.table(spark, sample_dir, "review_payloads"),
        inputs.registry(spark, sample_dir),
    )


def test_cleaning_runs_in_one_stage_with_predicate_pushdown(spark, sample_dir, explain):
    plan = explain(inputs.load_cleaned_reviews(spark, sample_dir), "formatted")
    assert "Exchange" not in plan and "Python" not in plan
    assert "GreaterThanOrEqual(rating,1.0)" in plan
    assert plan.count("regexp_replace") == 1


def test_rating_report_prunes_columns_and_skips_text_normalization(
    spark, sample_dir, explain
):
    plan = explain(
        catalog.get_queries_by_name()["rating_distribution"](spark, sample_dir),
        "formatted",
    )
    assert (
        "ReadSchema: struct<review_text:string,rating:double,bank_name:string>" in plan
    )
    assert "regexp_replace" not in plan


def test_payloads_are_parsed_once_after_filtering(landed, explain):
    plan = explain(
        cleaning.clean(ingest.select_market(landed)).filter("review_id IS NOT NULL"),
        "formatted",
    )
    assert plan.count("from_json") == 1
    assert "EqualTo(lang,en)" in plan
    assert plan.rindex("BroadcastHashJoin") < plan.index("from_json")


@pytest.mark.parametrize(("apps", "broadcast"), [(100_000, True), (100_001, False)])
def test_registry_is_broadcast_only_within_row_limit(
    spark, sample_dir, configure, explain, apps, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    registry_df = spark.range(apps).selectExpr(
        "string(id) AS package_id", "'A' AS bank_code", "'Alpha' AS bank_name"
    )
    plan = explain(
        ingest.join_bank_registry(
            inputs.table(spark, sample_dir, "app_payloads"), registry_df
        )
    )
    assert ("BroadcastHashJoin" in plan) == broadcast


def test_latest_per_bank_applies_group_limit_before_each_shuffle(landed, explain):
    plan = explain(ingest.get_latest_per_bank(landed))
    assert (
        len(re.findall(r"WindowGroupLimit.*400, Partial", plan))
        == plan.count("Exchange hashpartitioning")
        == 2
    )


@pytest.mark.parametrize("name", ["length_histogram", "length_density"])
def test_length_charts_scan_reviews_once(spark, sample_dir, explain, name):
    chart_df = catalog.get_queries_by_name()[name](spark, sample_dir)
    chart_df.collect()
    assert "ReusedExchange" in explain(chart_df)


@pytest.fixture
def counted_reviews(spark):
    """Return a DataFrame with one raw review and an accumulator that counts how often it is scanned."""
    scan_count = spark.sparkContext.accumulator(0)
    raw_df = raw_table(spark, [review()])

    def count_rows(batches):
        for batch in batches:
            scan_count.add(len(batch))
            yield batch

    return raw_df.mapInArrow(count_rows, raw_df.schema), scan_count


def test_cleaning_job_scans_input_once(counted_reviews, tmp_path):
    raw_df, scan_count = counted_reviews
    preprocess.clean_and_store(
        raw_df, f"{tmp_path}/out", f"{tmp_path}/report"
    ).processed.collect()
    assert scan_count.value == 1


def test_classification_job_scans_input_twice(spark, counted_reviews, tmp_path):
    raw_df, scan_count = counted_reviews
    labels_df = table(
        spark, "review_labels", [dict(label_id=1, review_id="r1", sentiment="positive")]
    )
    classify.classify_reviews(
        raw_df, labels_df, "sentiment", date(2024, 4, 1), str(tmp_path)
    ).collect()
    assert scan_count.value == 2


def test_keyword_extraction_scans_and_tokenizes_each_text_once(
    counted_reviews, explain, monkeypatch
):
    raw_df, scan_count = counted_reviews
    plans = []
    original_materialize = wording.materialize
    monkeypatch.setattr(
        wording,
        "materialize",
        lambda df: plans.append(explain(df)) or original_materialize(df),
    )
    assert len(wording.extract_keywords(cleaning.clean(raw_df)).collect()) == 2
    assert scan_count.value == "".join(plans).count("regexp_extract_all") == 1


def test_table_with_enough_partitions_is_not_shuffled(spark, explain):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in explain(
        repartition_if_needed(spark.range(0, 1000, numPartitions=2 * cores))
    )


def test_single_large_row_group_is_repartitioned_across_all_cores(
    spark, sample_dir, configure
):
    cores = spark.sparkContext.defaultParallelism
    if cores < 3:
        pytest.skip("one task already keeps half of the cores busy")
    configure({"spark.sql.files.openCostInBytes": "1000"})
    repartitioned_df = repartition_if_needed(inputs.raw_reviews(spark, sample_dir))
    assert (
        repartitioned_df.selectExpr("spark_partition_id()").distinct().count() == cores
    )


def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, landed, configure, explain
):
    configure({"spark.sql.adaptive.enabled": "false"})
    records_df = landed_files.records(inputs.table(spark, sample_dir, "review_files"))
    pipelines = [
        cleaning.clean(landed),
        merging.compute_monthly_totals(cleaning.clean(records_df), from_files=True),
        quality.count_outcomes(inputs.raw_reviews(spark, sample_dir), ["text_length"]),
    ]
    for pipeline in pipelines:
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", explain(pipeline, "codegen")
                    ),
                )
            )
            < JIT_METHOD_SIZE_LIMIT
        )
