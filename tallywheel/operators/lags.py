"""Row-based and time-based lags for hourly series.

The two differ when hours are missing or duplicated: a lag of 168 rows is then not the same hour of the previous week.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywheel.functions.clock import hour_number
from tallywheel.schemas import TIME

BLOCK_LENGTH = 2048
STEP = "_step"


def with_row_lags(
    df: DataFrame,
    value_col: str,
    lags: Mapping[str, int],
    order_cols: str | Sequence[str],
    series_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a lag of ``value_col`` for each column name and row offset in ``lags``.

    If ``series_cols`` is empty, ``order_cols`` must be a single column of consecutive row numbers.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else order_cols
    if not series_cols:
        [position_col] = order_cols
        return _compute_lags_by_block(
            df.withColumn(STEP, F.col(position_col)), value_col, lags
        )
    window = Window.partitionBy(*series_cols).orderBy(*order_cols)
    return df.withColumns(
        {name: F.lag(value_col, offset).over(window) for name, offset in lags.items()}
    )


def with_clock_lags(
    hourly: DataFrame,
    value_col: str,
    lags: Mapping[str, int],
    series_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a lag column for each hour offset in ``lags``, null where that hour is missing. Hours must be unique."""
    indexed_df = hourly.withColumn(STEP, hour_number(F.col(TIME)))
    if not series_cols:
        return _compute_lags_by_block(indexed_df, value_col, lags)
    return indexed_df.withColumns(
        _build_lag_columns(value_col, lags, Window.partitionBy(*series_cols))
    ).drop(STEP)


def _build_lag_columns(
    value_col: str, lags: Mapping[str, int], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: F.max(value_col).over(window.orderBy(STEP).rangeBetween(-n, -n))
        for name, n in lags.items()
    }


def _compute_lags_by_block(
    indexed_df: DataFrame, value_col: str, lags: Mapping[str, int]
) -> DataFrame:
    """Compute lags for one long series in parallel, partitioning it into blocks that overlap the previous block."""
    max_lag = max(lags.values())
    block_length = max(BLOCK_LENGTH, max_lag)
    primary_block = F.floor(F.col(STEP) / block_length)
    last_block = F.floor((F.col(STEP) + max_lag) / block_length)
    return (
        indexed_df.withColumn(
            "_block", F.explode(F.sequence(primary_block, last_block))
        )
        .withColumns(_build_lag_columns(value_col, lags, Window.partitionBy("_block")))
        .filter(F.col("_block") == primary_block)
        .drop("_block", STEP)
    )
