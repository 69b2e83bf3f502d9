"""Small corpora for tests. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "doc_rank",
    "doc_hash",
    "digest",
    "salt",
    "count",
    "score",
    "kept",
    "fingerprint",
    "root",
    "words",
    "hash",
    "block",
    "shard",
    "size",
    "part",
    "length",
    "offset",
    "row",
    "label",
    "item_id",
    "anchors",
    "payload",
    "odd name.with dot",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu va ze".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls; empty, blank and very long texts; and duplicate texts, rows and ids."""
    shared_text = generate_text(1, 60)
    return [
        (1, shared_text),
        (2, shared_text),
        (2, shared_text),
        (None, shared_text),
        (-5, f"{generate_text(2, 30)} {shared_text}"),
        (3, None),
        (4, ""),
        (None, None),
        (None, None),
        (5, " \t\n"),
        (6, "one"),
        (7, "Two Words"),
        (8, generate_text(3, 80)),
        (8, generate_text(4, 80)),
        (None, generate_text(5, 80)),
        (9, generate_text(6, 70_000)),
        (10, "Größe 👍 İstanbul ΟΔΟΣ \x00 " * 30),
        (2**62, "a" * 300),
        (11, generate_text(7, 40)),
        (11, generate_text(7, 40)),
    ]


def corpus(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {"doc_id": pa.array(ids, "int64"), "text": pa.array(texts, "string")}
    return spark.createDataFrame(pa.table(columns))


def add_colliding_columns(df):
    """Add a placeholder column for each name in ``COLLIDING_COLUMNS`` that ``df`` does not already have."""
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in COLLIDING_COLUMNS
            if name not in df.columns
        ),
    )


def read_table_rows(data_dir, table="documents", columns=("doc_id", "text")):
    """Read a table from ``data_dir`` as a list of tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def nulls_last(doc_id):
    return (doc_id is None, doc_id)
