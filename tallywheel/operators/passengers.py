"""Data cleaning for the survival study's passenger table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywheel.functions.numeric import finite_or_null
from tallywheel.operators.frames import nullify_non_finite

LABEL = "survived"
FEATURES = ("sex", "age", "first_class", "second_class", "family_size_lt4")
CLEAN_COLUMNS = ("sex", "age", "first_class", "second_class", LABEL, "family_size_lt4")
LARGE_FAMILY_MIN_SIZE = 4


def clean(passengers: DataFrame) -> DataFrame:
    """Deduplicate rows, floor ages, flag small families and drop redundant columns.

    Fare is correlated with ticket class, and third class is implied by the other two. An age that overflows an
    integer becomes null.
    """
    return with_features(nullify_non_finite(passengers).distinct()).select(
        *CLEAN_COLUMNS
    )


def with_features(passengers: DataFrame) -> DataFrame:
    """Floor ages and flag small families, the same way for training and for scoring."""
    is_small_family = F.when(F.col("family_size") < LARGE_FAMILY_MIN_SIZE, 1).otherwise(
        0
    )
    age = F.floor(finite_or_null(F.col("age"))).try_cast("int")
    return passengers.withColumns({"age": age, "family_size_lt4": is_small_family})


def filter_labelled(passengers: DataFrame) -> DataFrame:
    """Return rows with a valid label (0 or 1)."""
    return passengers.filter(F.col(LABEL).isin(0, 1))


def filter_trainable(cleaned: DataFrame) -> DataFrame:
    """Return cleaned rows with a valid label and no missing features."""
    return filter_labelled(cleaned).select(*FEATURES, LABEL).dropna()
