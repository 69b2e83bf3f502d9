"""Finding secrets through a trigram inverted index, in built-in expressions only.

Each rule's regular expression yields a Boolean query over trigrams. Intersecting and uniting posting
lists gives its candidates, and the expression runs on those alone. A rule without mandatory trigrams
runs on every text.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from starsift.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key
from starsift.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from starsift.operators.joins import broadcast_if_small
from starsift.workspace import store


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the leftmost non-overlapping matches of a Java ``pattern`` that cannot match empty text.

    A match whose ``group`` has under ``min_length`` characters uses up its text but is not reported.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published shapes of some widely used credentials.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"gh[ps]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]+"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def build_index(
    documents: DataFrame,
    trigrams: Collection[str] | None = None,
    block_size: int = 1024,
) -> DataFrame:
    """The inverted index: ``block``, lower-case ``trigram`` and ``postings`` (the ``doc_hash`` of its texts).

    Documents are hashed into blocks of about ``block_size``, so even a trigram of every text has short
    lists. Without ``trigrams`` all are indexed, and the stored index can serve any later rules.
    """
    blocks = documents.count() // block_size + 1
    folded = select_with_doc_key(documents).select(
        "doc_hash", lower("text").alias("text")
    )
    if trigrams is None:
        present = array_distinct(regexp_extract_all("text", lit("(?s)(?=(...))"), 1))
    else:
        present = array(
            *(
                when(col("text").contains(trigram), trigram)
                for trigram in sorted(trigrams)
            )
        )
    return (
        folded.select("doc_hash", explode(present).alias("trigram"))
        .filter("trigram IS NOT NULL")
        .groupBy(pmod("doc_hash", lit(blocks)).alias("block"), "trigram")
        .agg(collect_set("doc_hash").alias("postings"))
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """The ``doc_hash`` of each text that satisfies some of the named queries, and their names as ``suspected``."""
    lists = (
        index.filter(col("trigram").isin(sorted(_get_query_trigrams(queries))))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "postings"))).alias("lists")
        )
    )
    answers = [
        struct(lit(name).alias("name"), _build_postings_expr(query).alias("found"))
        for name, query in queries.items()
    ]
    return (
        lists.select("block", inline(array(*answers)))
        .select("block", "name", explode("found").alias("doc_hash"))
        .groupBy("block", "doc_hash")
        .agg(collect_set("name").alias("suspected"))
        .drop("block")
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """One row per input row: ``doc_id`` and its ``secrets``, a list of ``(kind, start, end)``.

    A span covers the whole match, in code points, end excluded. Spans are sorted by start and then by
    the order of the rules; those of different kinds may overlap. A null or empty text has an empty
    list. ``index`` is an earlier :func:`build_index` of the same documents; by default one is built
    for the trigrams that the rules need. See :mod:`starsift.llm.documents` for the other odd cases.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and only one of each kind")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    rows = select_with_doc_key(documents)
    if queries:
        index = (
            build_index(documents, _get_query_trigrams(queries))
            if index is None
            else index
        )
        candidates = store(search_index(index, queries), "secret-candidates")
        rows = rows.join(broadcast_if_small(candidates), "doc_hash", "left")

    verified = {
        f"matches_{number}": _match_rule(rule, rule.kind in queries)
        for number, rule in enumerate(rules)
    }
    steps = concat(
        *(
            _steps(rule, number, col(f"matches_{number}"))
            for number, rule in enumerate(rules)
        )
    )
    found = rows.withColumns(verified).select(
        "doc_id", *DOC_KEY_COLUMNS, posexplode_outer(steps).alias("place", "step")
    )
    found = store(found, "secret-matches")
    clean = found.filter("place IS NULL").select("doc_id", array().alias("secrets"))
    return _collect_spans_per_row(found.filter("place IS NOT NULL"), rules).union(clean)


def _get_query_trigrams(queries: Mapping[str, Query]) -> set[str]:
    return trigrams_in(AllOf(tuple(queries.values())))


def _build_postings_expr(query: Query) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at("lists", lit(query)), array())
    return reduce(
        array_intersect if isinstance(query, AllOf) else array_union,
        map(_build_postings_expr, query.terms),
    )


def _match_rule(rule: SecretRule, indexed: bool) -> Column:
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    return (
        when(array_contains("suspected", rule.kind), matches).otherwise(array())
        if indexed
        else matches
    )


def _steps(rule: SecretRule, number: int, matches: Column) -> Column:
    """For each match, its length and how far its end lies after the end of the match before."""
    parts = arrays_zip(
        matches.alias("match"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("value"),
        F.slice(split("text", rule.pattern), 1, size(matches)).alias("gap"),
    )

    def step(part: Column) -> Column:
        return struct(
            lit(number).alias("rule"),
            length(part["match"]).alias("length"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            (length(part["value"]) >= rule.min_length).alias("passes"),
        )

    return when(size(matches) > 0, transform(parts, step)).otherwise(array())


def _collect_spans_per_row(found: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Add steps up to offsets. Repeated rows are merged for that, and repeated again at the end."""
    earlier = Window.partitionBy(*DOC_KEY_COLUMNS, "step.rule").orderBy("place")
    located = (
        found.groupBy("doc_id", *DOC_KEY_COLUMNS, "place", "step")
        .agg(count("*").alias("copies"))
        .repartition(*DOC_KEY_COLUMNS)
        .withColumn("end", F.sum("step.advance").over(earlier))
    )
    span = struct((col("end") - col("step.length")).alias("start"), "step.rule", "end")
    spans = sort_array(collect_list(when(col("step.passes"), span)))
    kinds = lit([rule.kind for rule in rules])

    def named(span: Column) -> Column:
        return struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return (
        located.groupBy("doc_id", *DOC_KEY_COLUMNS, "copies")
        .agg(transform(spans, named).alias("secrets"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "secrets")
    )
