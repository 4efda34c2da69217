"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywheel.operators.frames import alias_columns

# Words are delimited by ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

INPUT_ROW_COL = "input_row"


def sanitize_text(text_col: str) -> Column:
    """Replace null text with an empty string and malformed UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit("")))


def split_words(text: Column) -> Column:
    """Split a text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key(text_col: str) -> Column:
    """Build a join key that identifies a document even when ``doc_id`` is null or shared by different texts."""
    # Keep the hash nullable to match the stored schema. Otherwise joining to the stored key adds a cast and a shuffle.
    return F.struct(
        "doc_id",
        F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col)).alias("text_hash"),
    )


def deduplicate_by_identity(df: DataFrame) -> DataFrame:
    """Keep one row per ``identity``. Spark partially deduplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return df.withColumn("copy", row_number).filter(F.col("copy") == 1).drop("copy")


def pack_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a struct and add working columns alongside it, avoiding name collisions."""
    return df.select(F.struct("*").alias(INPUT_ROW_COL), *alias_columns(working_cols))


def unpack_input_columns(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by ``pack_input_columns`` and append ``result_cols``, replacing same-named inputs."""
    passthrough_cols = [
        name
        for name in packed_df.schema[INPUT_ROW_COL].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *(F.col(INPUT_ROW_COL)[name].alias(name) for name in passthrough_cols),
        *result_cols,
    )
