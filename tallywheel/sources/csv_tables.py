"""CSV tables with headers, configured so that all values except empty strings round-trip unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.numeric import quoted

DIALECT = {
    "header": "true",
    "escape": '"',
    # If unset, this defaults to NUL, which causes NUL characters to be dropped from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
READ_OPTIONS = {**DIALECT, "multiLine": "true", "mode": "FAILFAST"}

# Columns with these names are read as timestamps without a time zone.
TIME_HEADERS = ("datetime", "date")

# Candidate types for schema inference, narrowest first, with the regex their values must match.
TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "bigint": "-?[0-9]{1,18}",
    "double": "-?(?:[0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?|Infinity)|NaN",
}


def read_untyped_csv(
    spark: SparkSession, path: str, if_blank: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files, inferring timestamp columns from their names and other types from their values.

    The type of an all-null column cannot be inferred. It falls back to the type given in ``if_blank``,
    or to string.
    """
    raw_df = spark.read.options(**READ_OPTIONS).csv(path)
    unpivoted_df = raw_df.unpivot([], None, "name", "value")
    inferred_types = dict(
        unpivoted_df.groupBy("name").agg(_infer_type(F.col("value"))).collect()
    )

    def resolve_type(name: str) -> str:
        return (
            "timestamp_ntz"
            if name in TIME_HEADERS
            else inferred_types.get(name) or (if_blank or {}).get(name, "string")
        )

    return raw_df.select(
        *(F.col(quoted(name)).cast(resolve_type(name)) for name in raw_df.columns)
    )


def with_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add a sort key of file name and position within the file. ``df`` must come directly from a file scan."""
    sort_key = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return df.withColumn(output_col, sort_key)


def _infer_type(column: Column) -> Column:
    """Build an aggregate that infers the narrowest type fitting a string column, or null if it has no values."""
    inferred_type = F.when(F.count(column) == 0, None)
    for data_type, pattern in TYPE_PATTERNS.items():
        inferred_type = inferred_type.when(
            F.bool_and(column.rlike(rf"\A(?:{pattern})\z")), data_type
        )
    return inferred_type.otherwise("string")
