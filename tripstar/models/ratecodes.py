"""Imputation of missing or invalid rate codes."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, log1p, rint, when

from tripstar.codes import RATE_CODES
from tripstar.functions.numbers import finite_or_null
from tripstar.functions.rules import has_known_ratecode
from tripstar.months import in_months, count_rows_by_month
from tripstar.plans.cleaning import filter_accepted_trips
from tripstar.schemas import LONG
from tripstar.sources.scratch import materialize

_STANDARD_RATE = 1
_MISSING = -1.0


def impute_ratecodes(trips: DataFrame) -> DataFrame:
    """Predict a rate code for accepted trips that lack a valid one or are in the latest month.

    The latest month is held out of training, so its known codes can be used for evaluation.
    A decision tree suits the problem because tariffs are thresholds on fare and distance. It is
    trained on one weighted example per distinct combination of features and label, not per trip.
    """
    features = _feature_columns()
    known_ratecode = when(has_known_ratecode(), col("ratecodeid"))
    df = filter_accepted_trips(trips).withColumns(
        {**features, "known_ratecode": known_ratecode}
    )
    is_training_row = isnotnull("known_ratecode") & in_months(
        list(count_rows_by_month(trips))[:-1]
    )
    examples = materialize(
        df.where(is_training_row).groupBy(*features, "known_ratecode").count()
    )

    score_df = df.where(~is_training_row)
    prediction = lit(_STANDARD_RATE)
    if not examples.isEmpty():
        # Declaring the number of classes avoids an extra pass to infer it.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(RATE_CODES) + 1}
        }
        label = (
            col("known_ratecode").cast("double").alias("label", metadata=label_metadata)
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        tree = DecisionTreeClassifier(
            weightCol="count", maxDepth=8, maxBins=128, seed=0
        )
        model = tree.fit(
            assembler.transform(examples).select("features", "count", label)
        )
        score_df = model.transform(assembler.transform(score_df))
        prediction = col("prediction")
    return score_df.select(
        "src_row", "known_ratecode", prediction.cast(LONG).alias("predicted_ratecode")
    )


def _feature_columns() -> dict[str, Column]:
    """Build the feature expressions.

    Passenger count, the flag and two fees are excluded because they are missing when the code is.
    """
    fare = col("fare_amount")
    miles = col("trip_distance")
    features = {
        "fare": rint(10 * fare),
        "length": rint(10 * log1p(miles)),
        "fare_per_mile": rint(20 * log1p(fare / (miles + 1))),
        "tax": rint(10 * col("mta_tax")),
        "tolls": rint("tolls_amount"),
    }
    return {
        name: coalesce(finite_or_null(expr), lit(_MISSING))
        for name, expr in features.items()
    }
