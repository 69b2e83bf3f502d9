import random
import re
from collections import Counter

import pytest

from starsift.llm import decontamination, queries
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    add_colliding_columns,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_flags(rows, items, threshold=0.8):
    benchmark_shingles = [
        (item_id, shingles(text)) for item_id, text in items if shingles(text)
    ]

    def flag_document(doc_id, text):
        doc_shingles = shingles(text)
        matches = [
            (item_id, containment)
            for item_id, item_shingles in benchmark_shingles
            if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
            >= threshold
        ]
        item_ids = tuple(sorted({item_id for item_id, _ in matches} - {None}))
        return (
            doc_id,
            bool(matches),
            item_ids,
            max((containment for _, containment in matches), default=0),
        )

    return Counter(flag_document(*row) for row in rows)


def count_flags(flags_df):
    return Counter(
        (row.doc_id, row.contaminated, tuple(row.item_ids), row.containment)
        for row in flags_df.collect()
    )


def benchmark(spark, items):
    return add_colliding_columns(
        corpus(spark, items).withColumnRenamed("doc_id", "item_id")
    )


def test_flags_80_percent_containment_even_in_long_document(spark):
    item_words = [f"w{n}" for n in range(14)]
    long_text = generate_text(1, 60_000)
    rows = [
        (1, f"{long_text} {' '.join(item_words[:12])}"),
        (2, " ".join(item_words[:11])),
        (3, ",\n".join(item_words).upper()),
    ]
    flags_df = decontamination.flag_contaminated(
        corpus(spark, rows), benchmark(spark, [(9, " ".join(item_words))])
    )
    assert sorted(flags_df.collect()) == [
        (1, True, [9], 0.8),
        (2, False, [], 0.0),
        (3, True, [9], 1.0),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_detects_partially_quoted_items_of_any_length(spark, threshold):
    rng = random.Random(1)
    items = [
        (n, generate_text(1000 + n, num_words))
        for n, num_words in enumerate([*range(1, 40), 68, 69, 132, 133, 500])
    ]

    def sample_excerpt(text):
        words = text.split()
        return " ".join(
            words[
                rng.randint(0, len(words) // 4) : len(words)
                - rng.randint(0, len(words) // 4)
            ]
        )

    rows = [
        (
            n,
            f"{generate_text(n, rng.choice([0, 200]))} {sample_excerpt(rng.choice(items)[1])}",
        )
        for n in range(500)
    ]
    flags_df = decontamination.flag_contaminated(
        corpus(spark, rows), benchmark(spark, items), threshold=threshold
    )
    assert count_flags(flags_df) == reference_flags(rows, items, threshold)


EDGE_CASE_ITEMS = [
    (1, generate_text(1, 20)),
    (1, generate_text(1, 20)),
    (1, generate_text(4, 30)),
    (None, generate_text(7, 9)),
    (2, None),
    (3, "?!"),
    (4, "two words"),
]


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (make_edge_case_rows(), EDGE_CASE_ITEMS),
        ([], EDGE_CASE_ITEMS),
        (make_edge_case_rows(), []),
    ],
)
def test_handles_edge_case_rows_and_empty_tables(spark, rows, items):
    flags_df = decontamination.flag_contaminated(
        add_colliding_columns(corpus(spark, rows)), benchmark(spark, items)
    )
    assert count_flags(flags_df) == reference_flags(rows, items)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [
        (8, generate_text(3, 80)),
        (8, generate_text(3, 80)),
        (8, generate_text(4, 80)),
        (None, generate_text(4, 80)),
        (None, None),
    ]
    clean_df = decontamination.drop_contaminated(
        corpus(spark, rows), benchmark(spark, EDGE_CASE_ITEMS)
    )
    assert Counter(clean_df.collect()) == Counter([*rows[:2], rows[-1]])


def test_query_matches_brute_force_reference(spark, sample_dir):
    expected = reference_flags(
        read_table_rows(sample_dir),
        read_table_rows(sample_dir, "benchmark", ["item_id", "text"]),
    )
    assert count_flags(queries.benchmark_contamination(spark, sample_dir)) == expected
