"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywheel.functions.numeric import finite_or_null, is_finite, quoted

COPIES_PER_TASK = 100_000


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids the Python tasks that a list would launch."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that explodes each input row into the given rows."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column that identifies each row's source DataFrame."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_conditions).drop(
        *right_aliases.values()
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {name: finite_or_null(F.col(quoted(name))) for name in float_cols}
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``column_name`` and ``value``, keeping finite values and normalizing -0.0 to 0.0."""
    numeric_df = df.selectExpr(
        *map(quoted, keep),
        *(f"double({quoted(c)}) + 0D AS {quoted(c)}" for c in columns),
    )
    return numeric_df.unpivot(list(keep), None, "column_name", "value").where(
        is_finite(F.col("value"))
    )


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Large counts are split into chunks and repartitioned before exploding, to avoid task skew.
    """
    num_copies = F.col(count_col)
    chunk_start = F.col("_chunk_start")
    chunks = df.where(num_copies > 0).withColumn(
        "_chunk_start",
        F.explode(
            F.sequence(F.lit(1).cast("long"), num_copies, F.lit(per_task).cast("long"))
        ),
    )
    # Chunks are tiny until they are exploded, so set the partition count to stop AQE from coalescing them.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = chunks.repartition(num_partitions, *chunks.columns)
    copy_numbers = F.sequence(
        chunk_start, F.least(chunk_start + (per_task - 1), num_copies)
    )
    return repartitioned_df.withColumn(index_col, F.explode(copy_numbers)).drop(
        count_col, "_chunk_start"
    )
