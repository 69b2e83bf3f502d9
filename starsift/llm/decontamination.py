"""Finding benchmark items inside documents by size-partitioned MinHash containment search, in built-ins only.

An item of ten shingles has almost no Jaccard similarity to the book that quotes it, so signatures of
one fixed length would miss it. Here signatures are bottom-k MinHash sketches whose length follows size:

- Items fall into size partitions that double. A partition's upper bound sets its sketch length, a
  little above the number of shingles that a contained item can lack.
- A document searches only the partitions whose items could fit into it. Its sketch is its hashes up
  to the largest one in those partitions' sketches, so it grows with the document.
- A pair is a candidate unless its sketches already show too many missing shingles. So no contained
  item is lost, and one stock phrase in common does not make a candidate.

Candidates are then verified on the shingles themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from starsift.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    text_or_empty,
    exclude_documents,
)
from starsift.operators.joins import broadcast_if_small, salted_join
from starsift.workspace import store

_WORD = r"[\p{L}\p{M}\p{N}]+"
_EXTRA_SKETCH_HASHES = 2
_EPSILON = 1e-9


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Every document and item (``item_id``, ``text``) with at least ``threshold`` of the item's shingles in it.

    Columns: the document's identity, ``item_id`` and ``containment``. Words are lower-cased runs of
    letters and digits, and shingles count once. A text with fewer words than a shingle is one shingle,
    so it matches only a text of just those words. A null, empty or wordless text matches nothing.
    Repeated rows on either side give one pair, and a null ``item_id`` is carried through.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    items = store(
        _sketch_benchmark_items(benchmark, threshold, shingle_words), "benchmark-items"
    )
    rows = select_with_doc_key(documents)
    candidates = store(
        _find_candidate_pairs(rows, items, shingle_words), "leak-candidates"
    )
    return store(
        _verify_candidate_pairs(rows, items, candidates, shingle_words), "leaks"
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """One row per input row: ``doc_id``, ``contaminated``, the ``item_ids`` found and their best ``containment``.

    A clean document has no ids and a containment of 0. ``options`` go to :func:`find_leaks`.
    """
    per_document = (
        find_contamination(documents, benchmark, **options)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        select_with_doc_key(documents)
        .join(per_document, DOC_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            col("containment").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("containment", lit(0.0)).alias("containment"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """The rows of ``documents`` in which :func:`find_leaks` finds no item."""
    return exclude_documents(
        documents, find_contamination(documents, benchmark, **options)
    )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0)


def _shingle_starts(width: int) -> Column:
    last = greatest(F.size("words") - width, lit(0))
    return when(F.size("words") > 0, sequence(lit(0), last)).otherwise(array())


def _shingle_words(start: Column, width: int) -> list[Column]:
    return [get("words", start + step) for step in range(width)]


def _build_shingles(width: int) -> Column:
    return transform(
        _shingle_starts(width),
        lambda start: concat_ws(" ", *_shingle_words(start, width)),
    )


def _sketch_benchmark_items(
    benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Each distinct item with its shingles, its sketch, and how many of either a document must hold."""

    def needed(size: Column) -> Column:
        return greatest(ceil(size * threshold - _EPSILON), lit(1)).cast("int")

    size = F.size("shingles")
    upper_bound = F.pow(lit(2), "size_partition").cast("int")
    hashes = transform(
        _shingle_starts(width), lambda start: xxhash64(*_shingle_words(start, width))
    )
    sketch = F.slice(
        sort_array(array_distinct(hashes)),
        1,
        upper_bound - needed(upper_bound) + _EXTRA_SKETCH_HASHES,
    )
    return (
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumns(
            {
                "item_key": xxhash64("item_id", "words"),
                "shingles": array_distinct(_build_shingles(width)),
            }
        )
        .withColumns(
            {"size_partition": ceil(log2(size)), "needed_shingles": needed(size)}
        )
        .withColumn("sketch", sketch)
        .withColumn("needed_hashes", F.size("sketch") - (size - col("needed_shingles")))
        .drop("words")
    )


def _find_candidate_pairs(rows: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """The pairs of ``doc_hash`` and ``item_key`` that the sketches cannot rule out."""
    # Sizes double from one partition to the next, so there are at most 32 of them.
    partitions = (
        items.groupBy("size_partition")
        .agg(F.min("needed_shingles"), F.max(array_max("sketch")))
        .collect()
    )
    cutoffs = [
        when(F.size("words") >= least_size, lit(cutoff))
        for _, least_size, cutoff in sorted(
            partitions, key=lambda partition: -partition[2]
        )
    ]
    sketches = (
        rows.select("doc_hash", _words().alias("words"))
        .withColumn("cutoff", coalesce(*cutoffs, lit(None).cast("long")))
        .withColumn("start", explode_outer(_shingle_starts(width)))
        .withColumn("hash", xxhash64(*_shingle_words(col("start"), width)))
        .filter(coalesce(col("hash") <= col("cutoff"), lit(False)))
        .select("doc_hash", "hash", F.size("words").alias("size"))
    )
    postings = items.select(
        "item_key", "needed_shingles", "needed_hashes", explode("sketch").alias("hash")
    )
    return (
        sketches.join(broadcast_if_small(postings), "hash")
        .filter("size >= needed_shingles")
        .groupBy("doc_hash", "item_key", "needed_hashes")
        .agg(F.size(collect_set("hash")).alias("shared_hashes"))
        .filter("shared_hashes >= needed_hashes")
        .select("doc_hash", "item_key")
    )


def _verify_candidate_pairs(
    rows: DataFrame, items: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """The candidates that pass on their shingles. Items travel to the documents, so a much-quoted one is spread."""
    suspects = rows.join(
        broadcast_if_small(candidates.select("doc_hash")), "doc_hash", "left_semi"
    )
    contents = items.select("item_key", "item_id", "shingles", "needed_shingles")
    wanted = salted_join(candidates, contents, "item_key", "inner")
    shared = F.size(array_intersect("shingles", _build_shingles(width)))
    return (
        suspects.join(wanted.hint("merge"), "doc_hash")
        .withColumn("words", _words())
        .groupBy(
            *DOC_KEY_COLUMNS,
            "item_key",
            "item_id",
            "needed_shingles",
            F.size("shingles").alias("size")
        )
        .agg(F.max(shared).alias("shared"))
        .filter("shared >= needed_shingles")
        .select(
            *DOC_KEY_COLUMNS,
            "item_id",
            (col("shared") / col("size")).alias("containment")
        )
    )
