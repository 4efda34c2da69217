"""Parsing of raw tables delivered as plain CSV files. Columns are matched by position, ignoring header names.

Fields are read as strings and cast afterwards, so that ``NA`` becomes null and an invalid line affects no other rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallywheel.schemas import to_ddl
from tallywheel.sources.csv_exports import NULL_TOKENS
from tallywheel.sources.csv_tables import DIALECT

# Spark stores lines with too few or too many fields in this column.
CORRUPT_RECORD = "_corrupt_record"


def scan(
    reader: DataFrameReader | DataStreamReader, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read CSV files with every field as a string."""
    return reader.load(
        path,
        "csv",
        to_ddl(dict.fromkeys([*schema, CORRUPT_RECORD], "string")),
        **DIALECT,
    )


def select_valid_rows(
    raw_df: DataFrame, schema: Mapping[str, str], fail_on_bad: bool = False
) -> DataFrame:
    """Return the valid rows, cast to the types in ``schema``."""
    is_valid = _rejection_reason(schema).isNull()
    if fail_on_bad:
        error_message = F.format_string(
            "Bad CSV line (%s): %s", _rejection_reason(schema), _raw_line(schema)
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return raw_df.filter(is_valid).select(
        *(
            _cast_field(name, data_type).alias(name)
            for name, data_type in schema.items()
        )
    )


def select_rejected_lines(raw_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Return the invalid lines with their file path and rejection reason."""
    annotated_df = raw_df.select(
        "_metadata.file_path",
        _raw_line(schema).alias("line"),
        _rejection_reason(schema).alias("reason"),
    )
    return annotated_df.filter(F.col("reason").isNotNull())


def _cast_field(name: str, data_type: str) -> Column:
    return F.when(~F.col(name).isin(*NULL_TOKENS), F.col(name).try_cast(data_type))


def _rejection_reason(schema: Mapping[str, str]) -> Column:
    reason = F.when(F.col(CORRUPT_RECORD).isNotNull(), "malformed line")
    for name, data_type in schema.items():
        reason = reason.when(
            _cast_field(name, data_type).isNull() & ~F.col(name).isin(*NULL_TOKENS),
            f"impossible {name}",
        )
    return reason


def _raw_line(schema: Mapping[str, str]) -> Column:
    return F.coalesce(CORRUPT_RECORD, F.array_join(F.array(*schema), ",", ""))
