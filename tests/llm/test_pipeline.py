"""Corpus pipeline tests. The toxic word used here is made up."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starsift.workspace import store
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    add_colliding_columns,
)

CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(100, 400)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} grox {generate_text(-n, 30)}") for n in range(400, 460)
]
BENCHMARK_ITEM = generate_text(999, 20)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    ids = [*range(1, 12), *range(100, 300), *range(400, 450)]
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": [int(n >= 400) for n in ids]}),
        path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}), path / "benchmark.parquet"
    )
    return path


def test_each_filter_stage_drops_only_expected_documents(
    spark, folder, no_small_tables
):
    long_text = generate_text(500, 3000)
    injected_docs = [
        (500, long_text),
        (501, CLEAN_DOCS[0][1]),
        (502, f"{long_text} again"),
        (503, f"{generate_text(503, 900)} {BENCHMARK_ITEM}"),
    ]
    docs_df = add_colliding_columns(
        corpus(spark, CLEAN_DOCS + TOXIC_DOCS + injected_docs)
    )
    *filters, (_, pack) = corpus_pipeline.STAGES

    dropped_ids = []
    for name, stage in filters:
        filtered_df = store(stage(spark, docs_df, str(folder)), name)
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            sorted(row.doc_id for row in docs_df.exceptAll(filtered_df).collect())
        )
        docs_df = filtered_df
    assert dropped_ids == [list(range(400, 460)), [100], [502], [503]]
    assert {row.doc_id for row in pack(spark, docs_df, str(folder)).collect()} == {
        *range(101, 400),
        500,
        501,
    }


@pytest.mark.parametrize(
    ("rows", "survivors"), [(make_edge_case_rows(), 12), ([], 0)], ids=["odd", "empty"]
)
def test_pipeline_handles_edge_case_rows(spark, folder, rows, survivors):
    pq.write_table(
        add_colliding_columns(corpus(spark, rows)).toArrow(),
        folder / "documents.parquet",
    )
    assert (
        corpus_pipeline.run(spark, str(folder)).filter("piece = 0").count() == survivors
    )
