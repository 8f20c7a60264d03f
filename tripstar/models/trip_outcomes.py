"""Trip duration and tip propensity models, trained on earlier months.

Both are linear models on hashed features, so unseen boroughs or codes need no special handling.
Trips with identical features are pre-aggregated into weighted examples. Training therefore scans
the fact table once, and the solver iterates over a table that stays small as the data grows.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat_ws,
    count,
    exp,
    floor,
    hour,
    isnotnull,
    lit,
    log,
    log1p,
    rint,
    when,
)

from tripstar.functions.clock import is_weekend, time_of_day
from tripstar.functions.numbers import clamp
from tripstar.functions.rules import DURATION_LIMITS
from tripstar.months import Month, before_month
from tripstar.plans.star import read_enriched_facts
from tripstar.sources.scratch import materialize, new_scratch_path
from tripstar.sources.tables import Tables

_CONTEXT_ATTRIBUTES = ("pickup_datetime", "pickup_borough", "dropoff_borough")
_NUM_HASHED_FEATURES = 512

# Fallback predictions for an empty training set.
_DEFAULT_DURATION_MINUTES = 15.0
_DEFAULT_PROBABILITY = 0.5


def predict_duration(tables: Tables, first_scored_month: Month) -> DataFrame:
    """Predict the duration in minutes of trips loaded in or after ``first_scored_month``.

    Log duration is regressed on distance, time and location features by least squares. This makes
    their effects multiplicative, and the prediction is a typical duration rather than a mean
    inflated by outliers such as meters left running.
    """
    pickup, origin, destination = map(F.col, _CONTEXT_ATTRIBUTES)
    miles = F.col("trip_distance").cast("double")
    log_miles = when(miles > 0, rint(10 * log(miles + 0.25)) / 10)
    features = {
        "log_miles": log_miles,
        "log_miles_squared": log_miles**2,
        "unmeasured_within_borough": when(
            log_miles.isNull(), origin.eqNullSafe(destination)
        ),
        "hour": _to_category(is_weekend(pickup), hour(pickup)),
        "flow": _to_category(origin, destination),
        "rate": _to_category(F.col("ratecode_id")),
    }
    train_df, score_df = _split_train_and_score(tables, first_scored_month, features)
    min_minutes, max_minutes = (limit.total_seconds() / 60 for limit in DURATION_LIMITS)
    minutes = F.col("trip_duration_minutes")
    label = avg(log(clamp(minutes, min_minutes, max_minutes))).alias("label")
    grouped = train_df.where(minutes.isNotNull()).groupBy(*features)
    examples = materialize(grouped.agg(label, count("*").alias("count")))

    prediction = lit(_DEFAULT_DURATION_MINUTES)
    if not examples.isEmpty():
        regression = LinearRegression(weightCol="count", solver="normal", regParam=1e-3)
        score_df = regression.fit(_hash_features(examples, features)).transform(
            _hash_features(score_df, features)
        )
        prediction = clamp(exp("prediction"), min_minutes, max_minutes)
    return score_df.select(
        "trip_id",
        minutes.alias("actual_minutes"),
        prediction.alias("predicted_minutes"),
    )


def predict_tipping(tables: Tables, first_scored_month: Month) -> DataFrame:
    """Predict tip probability by logistic regression, for loads from ``first_scored_month`` on."""
    pickup, origin, _ = map(F.col, _CONTEXT_ATTRIBUTES)
    features = {
        "payment": _to_category(F.col("payment_type_id")),
        "rate": _to_category(F.col("ratecode_id")),
        "vendor": _to_category(F.col("vendor_id")),
        "borough": _to_category(origin),
        "occasion": _to_category(is_weekend(pickup), time_of_day(pickup)),
        "fare_band": _to_category(floor(2 * log1p("fare_amount"))),
    }
    train_df, score_df = _split_train_and_score(tables, first_scored_month, features)
    label = F.col("is_tipped").cast("double").alias("label")
    grouped = train_df.where(isnotnull("is_tipped")).groupBy(*features, label)
    examples = materialize(grouped.count())

    probability = lit(_DEFAULT_PROBABILITY)
    if not examples.isEmpty():
        regression = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=50, tol=1e-4
        )
        # A fitted model references its SparkSession, which cannot always be serialized to
        # executors. Saving and reloading the model drops that reference.
        path = new_scratch_path(score_df.sparkSession, "tipping_model")
        regression.fit(_hash_features(examples, features)).save(path)
        score_df = LogisticRegressionModel.load(path).transform(
            _hash_features(score_df, features)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return score_df.select("trip_id", "is_tipped", probability.alias("tip_probability"))


def _split_train_and_score(
    tables: Tables, first_scored_month: Month, features: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Add the feature columns and split the facts into training and scoring sets by load month."""
    facts = read_enriched_facts(tables, *_CONTEXT_ATTRIBUTES).withColumns(
        dict(features)
    )
    return facts.where(before_month(first_scored_month)), facts.where(
        ~before_month(first_scored_month)
    )


def _to_category(*cols: Column) -> Column:
    """Concatenate columns into one categorical feature, treating null as its own category."""
    return concat_ws("|", *(coalesce(col.cast("string"), lit("?")) for col in cols))


def _hash_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    hasher = FeatureHasher(numFeatures=_NUM_HASHED_FEATURES, outputCol="features")
    return hasher.setInputCols(list(features)).transform(df)
