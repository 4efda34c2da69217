"""Strict parsing of untrusted CSV exports: each line becomes a typed row or is rejected with a reason.

Spark's CSV reader trims numbers, accepts many timestamp formats and reads past unclosed quotes. This parser requires
each line to match a regex built from the declared schema, and each field to cast to its declared type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel import schemas
from tallywheel.sources.csv_tables import with_file_order

# Tokens parsed as null.
NULL_TOKENS = ("", "NA", "NaN")

# The only accepted format for each data type.
INTEGER_PATTERN = "-?[0-9]++"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": INTEGER_PATTERN + r"(?:\.[0-9]++)?",
    "date": DATE_PATTERN,
    "timestamp_ntz": DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


@dataclass(frozen=True)
class ExportLayout:
    """The schema of an export type, and whether its fields may be double-quoted."""

    kind: str
    columns: dict[str, str]
    quoting: bool = False

    def line_pattern(self) -> str:
        """Return a regex matching a well-formed line, with one capture group per field."""
        return (
            r"\A"
            + ",".join(
                f"({self._field_pattern(data_type)})"
                for data_type in self.columns.values()
            )
            + r"\z"
        )

    def fields(self, line: Column) -> Column:
        """Split a well-formed line into an array of string fields."""
        if not self.quoting:
            return F.split(line, ",")
        groups = (
            F.regexp_extract(line, self.line_pattern(), n)
            for n in range(1, len(self.columns) + 1)
        )
        return F.array(*map(_unquote, groups))

    def _field_pattern(self, data_type: str) -> str:
        if data_type == "string":
            return '"(?:[^"]++|"")*+"|[^,"]*+' if self.quoting else "[^,]*+"
        value_pattern = "|".join([TYPE_PATTERNS[data_type], *NULL_TOKENS])
        return (
            f'{value_pattern}|"(?:{value_pattern})"' if self.quoting else value_pattern
        )


TRIP_EXPORT = ExportLayout("trips", schemas.TRIPS)
WEATHER_EXPORT = ExportLayout("weather", schemas.WEATHER)
HOLIDAY_EXPORT = ExportLayout("holidays", schemas.HOLIDAYS, quoting=True)
PASSENGER_EXPORT = ExportLayout("passengers", schemas.PASSENGERS)


def extract_export_lines(files_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Explode the ``raw_files`` rows of one export type into lines, skipping headers and empty lines.

    ``place`` is a sort key that orders lines by file, then by position within the file.
    """
    return (
        files_df.filter(F.col("file_kind") == layout.kind)
        .select(
            "file_id",
            F.posexplode(F.split("csv_text", r"\r?\n")).alias("position", "line"),
        )
        .filter((F.col("position") > 0) & (F.col("line") != ""))
        .selectExpr(
            "file_id",
            "position + 1 AS line_no",
            "line",
            "struct(file_id, position) AS place",
        )
    )


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``extract_export_lines``, but read from storage. Files sort by name, and ``file_id`` is a path hash.

    ``line_no`` is null because large files are split across tasks.
    """
    # With an unused delimiter and quoting disabled, the CSV reader drops headers but leaves lines intact.
    lines_df = with_file_order(
        spark.read.csv(path, "line string", sep="\uffff", quote="", header=True),
        "place",
    )
    file_path = F.col("_metadata.file_path")
    return lines_df.select(
        F.xxhash64(file_path).alias("file_id"),
        F.expr("int(NULL) AS line_no"),
        "*",
        file_path,
    )


def parse_lines(lines_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse each line into typed columns. Invalid lines get a ``reason`` and retain their raw text."""
    is_well_formed = F.col("line").rlike(layout.line_pattern())
    lines_df = lines_df.withColumn(
        "fields", F.when(is_well_formed, layout.fields(F.col("line")))
    )
    typed_cols = []
    reason = F.when(F.col("fields").isNull(), "malformed line")
    for index, (name, data_type) in enumerate(layout.columns.items()):
        field = F.get("fields", index)
        has_value = ~field.isin(*NULL_TOKENS)
        typed_cols.append(F.when(has_value, field.try_cast(data_type)).alias(name))
        reason = reason.when(F.col(name).isNull() & has_value, f"impossible {name}")

    parsed_df = lines_df.select("*", *typed_cols).withColumn("reason", reason)
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    return parsed_df.withColumn("line", rejected_line).drop("fields")


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, with their ``file_id`` and ``place``."""
    return parsed_df.filter(F.col("reason").isNull()).drop(
        "line_no", "line", "reason", "file_path"
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, with their source file, line number, raw text and rejection reason."""
    path_cols = {"file_path"}.intersection(parsed_df.columns)
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "line", "reason", *path_cols
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
