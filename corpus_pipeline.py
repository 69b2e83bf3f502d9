"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last are filters that leave
rows and schema unchanged; see :mod:`starsift.llm.documents` for how nulls and duplicate rows are handled.
Every result is written to the shared folder, so losing an executor never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import decontamination, exact_dedup, queries, simhash, toxicity
from starsift.session import build_session
from starsift.workspace import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using per-language thresholds and a classifier trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, queries.load_training_labels(spark, sf_dir, queries.TOXICITY_TEST_FOLD)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any benchmark item in ``sf_dir``."""
    benchmark = queries.table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, threshold=0.8, shingle_words=5
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 1,024 tokens."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the documents in ``sf_dir`` and return the output of the final stage."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data",
        help="the folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the layout of the sequences, as Parquet"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
