"""Pairwise bank aggregations over shared reviewers, without a self-join.

The values form a reviewer-by-bank matrix. Each task takes a block of rows, compares its columns
with NumPy and emits only partial sums, which avoids creating a row per reviewer and bank pair. A
reviewer has at most one cell per bank, regardless of their review count.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.functions.expressions import alias_expressions

Measure = Callable[..., Mapping[str, np.ndarray]]

_CELLS_PER_BLOCK = 1 << 22


def sum_over_shared_reviewers(
    cells: DataFrame, measure: Measure, columns: str, min_banks: int = 1
) -> DataFrame:
    """Return one row per ordered pair (``bank_a``, ``bank_b``) with a non-zero total, including self-pairs.

    Args:
        cells: one row per ``user_name`` and ``bank_code``; all other columns must be numeric.
        measure: called with the index of ``bank_a`` and, by keyword, one matrix per numeric
            column. Matrix rows are that bank's reviewers, and NaN marks a missing cell. Returns
            a mapping from output column name to a vector with one total per ``bank_b``.
        columns: the DDL schema of the aggregate columns.
        min_banks: reviewers with cells for fewer banks than this are skipped.
    """
    cells_by_reviewer = (
        cells.groupBy("user_name")
        .agg(*alias_expressions(cells="collect_list(struct(* EXCEPT (user_name)))"))
        .filter(f"size(cells) >= {min_banks:d}")
        .select("cells")
    )

    def aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reviewer_cells = batch.column("cells")
            num_banks = len(reviewer_cells.flatten().field("bank_code").unique())
            rows_per_block = max(1, _CELLS_PER_BLOCK // max(num_banks, 1))
            for start in range(0, len(reviewer_cells), rows_per_block):
                yield _measure_block(
                    reviewer_cells.slice(start, rows_per_block), measure
                )

    partial_sums = cells_by_reviewer.mapInArrow(
        aggregate_blocks, f"bank_a string, bank_b string, {columns}"
    )
    return partial_sums.groupBy("bank_a", "bank_b").agg(
        *alias_expressions(
            **{name: f"sum({name})" for name in partial_sums.columns[2:]}
        )
    )


def _measure_block(names: pa.ListArray, measure: Measure) -> pa.RecordBatch:
    cells = pa.RecordBatch.from_struct_array(names.flatten())
    banks = cells.column("bank_code").dictionary_encode()
    row_indices = names.value_parent_indices().to_numpy()
    column_indices = banks.indices.to_numpy()

    matrices = {}
    for value_column in cells.drop_columns("bank_code").column_names:
        matrices[value_column] = np.full((len(names), len(banks.dictionary)), np.nan)
        matrices[value_column][row_indices, column_indices] = cells.column(
            value_column
        ).to_numpy()

    bank_results = []
    for bank_index in range(len(banks.dictionary)):
        reviewer_indices = row_indices[column_indices == bank_index]
        totals = measure(
            bank_index,
            **{
                value_column: matrix[reviewer_indices]
                for value_column, matrix in matrices.items()
            },
        )
        nonzero_banks = np.flatnonzero(np.any(list(totals.values()), axis=0))
        bank_results.append(
            dict(
                bank_a=np.full(len(nonzero_banks), bank_index),
                bank_b=nonzero_banks,
                **{k: v[nonzero_banks] for k, v in totals.items()},
            )
        )

    combined = {
        name: np.concatenate([result[name] for result in bank_results])
        for name in bank_results[0]
    }
    return pa.record_batch(
        combined
        | {key: banks.dictionary.take(combined[key]) for key in ("bank_a", "bank_b")}
    )
