"""Fit one small model per bank, in parallel."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FitFunction = Callable[..., Mapping[str, ArrayLike]]


def fit_per_bank(
    summary: DataFrame, sort_col: str, fit_fn: FitFunction, result_schema: str
) -> DataFrame:
    """Call ``fit_fn`` on each bank's rows of an aggregated table.

    ``fit_fn`` receives every column except ``bank_code`` as a keyword argument, a NumPy array sorted by
    ``sort_col``. It returns a mapping of column names to values that matches ``result_schema`` (a DDL string).
    Each bank's rows are loaded into a single task, so ``summary`` must have a bounded number of rows per bank.
    """
    schema = StructType.fromDDL(f"bank_code string, {result_schema}")
    arrow_schema = to_arrow_schema(schema)

    def fit_bank(group: pa.Table) -> pa.Table:
        inputs = group.drop_columns("bank_code").sort_by(sort_col)
        result = pa.table(
            dict(
                fit_fn(
                    **{name: inputs[name].to_numpy() for name in inputs.column_names}
                )
            )
        )
        bank_codes = group["bank_code"].take(np.zeros(len(result), dtype=int))
        return (
            result.append_column("bank_code", bank_codes)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    return summary.groupBy("bank_code").applyInArrow(fit_bank, schema)
