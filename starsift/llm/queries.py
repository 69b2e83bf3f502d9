"""Named queries that run the corpus operators on a data directory with each table stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    substring,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from starsift.llm import (
    decontamination,
    exact_dedup,
    packing,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    toxicity,
    warc_reader,
    warc_writer,
)
from starsift.llm.training import Fold
from starsift.sources.tables import repartition_if_needed
from starsift.workspace import make_scratch_path

# Labels in these folds are held out from training so they can be used to evaluate the models.
QUALITY_TEST_FOLD = Fold(modulus=4, remainder=2)
TOXICITY_TEST_FOLD = Fold(modulus=5, remainder=0)

GOOD_QUALITY_SCORE = 0.7

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning if needed so that even a single small file uses all cores."""
    return repartition_if_needed(table(spark, data_dir, "documents"), "doc_id")


def load_training_labels(
    spark: SparkSession, data_dir: str, test_fold: Fold
) -> DataFrame:
    """Load the labels, excluding those in ``test_fold``."""
    return table(spark, data_dir, "labels").filter(~test_fold.holds())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that also starts earlier in the corpus and return per-document statistics."""
    return substring_dedup.remove_duplicate_substrings(
        documents(spark, data_dir), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with a count per base rule and a digest of those rules' spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good quality, training on the labels outside the test fold."""
    corpus = documents(spark, data_dir)
    model = quality.fit_quality(
        corpus, load_training_labels(spark, data_dir, QUALITY_TEST_FOLD)
    )
    return quality.score_quality(corpus, model).select(
        *_prediction_columns(QUALITY_TEST_FOLD, GOOD_QUALITY_SCORE)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 3."""
    groups = simhash.group_near_duplicates(
        documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept."""
    groups = exact_dedup.group_exact_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag those rejected by their language's threshold."""
    labels = load_training_labels(spark, data_dir, TOXICITY_TEST_FOLD)
    scored = toxicity.flag_toxic(documents(spark, data_dir), labels)
    return scored.select(
        *_prediction_columns(TOXICITY_TEST_FOLD, toxicity.DEFAULT_THRESHOLD),
        "threshold",
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of the five-word shingles of any benchmark item."""
    return decontamination.flag_contaminated(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives in the shared scratch directory and return each page's record.

    Size and digest are computed from the payload for responses and read from the header for revisits.
    """
    archive_dir = make_scratch_path(spark, "archives")
    warc_writer.write_archives(table(spark, data_dir, "pages"), archive_dir)
    records = warc_reader.read_archives(warc_reader.list_archives(spark, archive_dir))

    def header(name: str) -> Column:
        return try_element_at("fields", lit(name.lower()))

    is_revisit = header("WARC-Type") == "revisit"
    size = when(is_revisit, header(warc_writer.PAYLOAD_LENGTH).cast("long")).otherwise(
        length("payload")
    )
    digest = when(
        is_revisit, substring_index(header("WARC-Payload-Digest"), ":", -1)
    ).otherwise(_hex_to_base32(col("sha1")))
    return records.withColumn("sha1", F.sha1("payload")).select(
        header(warc_writer.PAGE_ID).cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        header(warc_writer.REFERS_TO_PAGE_ID).cast("long").alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_sequence_layout` on the whole corpus."""
    return build_sequence_layout(documents(spark, data_dir))


def build_sequence_layout(corpus: DataFrame) -> DataFrame:
    """Pack a corpus into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = (
        packing.token_pieces(corpus, capacity=1024, end_id=2)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    packed = packing.pack_pieces(pieces, capacity=1024)
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def _prediction_columns(test_fold: Fold, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        test_fold.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hexadecimal SHA-1 digest to RFC 4648 base32."""
    chunks = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
