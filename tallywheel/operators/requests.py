"""Validation of prediction requests and conversion to model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywheel.functions.clock import hour_number, hour_start
from tallywheel.functions.demand import CONDITIONS, context_features
from tallywheel.functions.numeric import finite_or_null, is_finite
from tallywheel.operators.features import CATEGORY_COL, LAGS, MODEL_FEATURES
from tallywheel.operators.frames import alias_columns
from tallywheel.schemas import DEMAND, TIME
from tallywheel.session import materialize

REQUEST_LAGS = ("lag_1h", "lag_168h")


def _validation_errors() -> dict[str, Column]:
    """Map each validated field to an expression giving its rejection reason, or null if it is valid."""

    def check_missing(name: str) -> Column:
        return F.when(F.col(name).isNull(), "missing")

    return {
        "target_time": check_missing("target_time"),
        CATEGORY_COL: check_missing(CATEGORY_COL).when(
            ~F.col(CATEGORY_COL).isin(*CONDITIONS), "unknown_condition"
        ),
        **{
            lag: check_missing(lag)
            .when(~is_finite(F.col(lag)), "not_finite")
            .when(F.col(lag) < 0, "negative")
            for lag in REQUEST_LAGS
        },
    }


def _is_valid() -> Column:
    return F.coalesce(*_validation_errors().values()).isNull()


def rejection_reasons(requests: DataFrame) -> DataFrame:
    """Return one row per invalid request and failing field."""
    errors = requests.filter(~_is_valid()).select(
        "request_id", *alias_columns(_validation_errors())
    )
    reasons = errors.unpivot("request_id", None, "field_name", "reason")
    return reasons.filter(F.col("reason").isNotNull()).distinct()


def build_model_inputs(
    requests: DataFrame, passthrough_cols: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Build the demand model's input features for every valid request."""
    features = context_features(
        F.col("target_time"), F.col("is_holiday"), F.col(CATEGORY_COL)
    )
    return (
        requests.filter(_is_valid())
        .withColumns(features)
        .select(*passthrough_cols, *MODEL_FEATURES, CATEGORY_COL)
    )


def compare_observed_lags(requests: DataFrame, hourly_demand: DataFrame) -> DataFrame:
    """Return the observed demand and error (supplied - observed) at each lag, for requests with a target time.

    An hour without trips counts as 0 within the recorded history, and is null outside it.
    """
    history = materialize(
        hourly_demand.select(hour_number(F.col(TIME)).alias("hour_no"), DEMAND)
    )
    first_hour, last_hour = history.agg(F.min("hour_no"), F.max("hour_no")).first()
    lag_hours = [LAGS[lag] for lag in REQUEST_LAGS]

    # Key each observation by its target hours (hour + lag), so the requests need only one join.
    lookup = (
        history.withColumn("distance", F.explode(F.lit(lag_hours)))
        .groupBy((F.col("hour_no") + F.col("distance")).alias("hour_no"))
        .agg(
            *(
                F.max(F.when(F.col("distance") == n, F.col(DEMAND))).alias(f"seen_{n}")
                for n in lag_hours
            )
        )
    )
    request_lags = (
        requests.filter(F.col("target_time").isNotNull())
        .select(
            "request_id",
            hour_number(F.col("target_time")).alias("hour_no"),
            *REQUEST_LAGS,
        )
        .distinct()
    )
    observed = {
        n: F.when(
            (F.col("hour_no") - n).between(first_hour, last_hour),
            F.coalesce(f"seen_{n}", F.lit(0)),
        )
        for n in lag_hours
    }
    return request_lags.join(lookup, "hour_no", "left").select(
        "request_id",
        hour_start(F.col("hour_no")).alias("target_hour"),
        *(observed[n].alias(f"observed_{n}h") for n in lag_hours),
        *(
            (finite_or_null(F.col(f"lag_{n}h")) - observed[n]).alias(f"error_{n}h")
            for n in lag_hours
        ),
    )
