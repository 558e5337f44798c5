"""Linear models fitted with MLlib and returned as column expressions, so scoring is a plain projection."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from rankmill.runtime.scratch import materialize_with_metrics

# Rows whose id is divisible by this are held out of training for evaluation.
HOLDOUT_DIVISOR = 5


def is_held_out(row_id: Column) -> Column:
    """Return a boolean ``held_out`` column that flags rows in the holdout set."""
    return (row_id % HOLDOUT_DIVISOR == 0).alias("held_out")


def fit_regression(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a ridge regression and return its prediction column, or a constant if ``label`` is constant or has no values."""
    training_data, label_range = _prepare_training_data(df, features, label, lit(1))
    if label_range["lowest"] == label_range["highest"]:
        return lit(label_range["lowest"] or 0.0)
    return _to_prediction_column(
        LinearRegression(solver="normal", regParam=1e-4).fit(training_data), features
    )


def fit_log_odds(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a logistic regression and return the log-odds of a boolean ``label``, or 0 if either class is missing."""
    training_data, label_range = _prepare_training_data(
        df, features, label, lit(1) if weight is None else weight
    )
    if label_range["lowest"] == label_range["highest"]:
        return lit(0.0)
    model = LogisticRegression(
        regParam=1e-3, maxIter=25, tol=1e-4, weightCol="weight"
    ).fit(training_data)
    return _to_prediction_column(model, features)


def _prepare_training_data(
    df: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> tuple[DataFrame, dict]:
    feature_array = array(*(feature.cast("double") for feature in features))
    training_data, label_range = materialize_with_metrics(
        df.select(feature_array, label.cast("double"), weight.cast("double")).toDF(
            "features", "label", "weight"
        ),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    return (
        training_data.withColumn("features", array_to_vector(col("features"))),
        label_range,
    )


def _to_prediction_column(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    if not all(map(math.isfinite, [model.intercept, *weights])):
        raise ArithmeticError(f"the fit gave weights that are not finite: {weights}")
    return sum(
        (weight * feature.cast("double") for weight, feature in zip(weights, features)),
        lit(model.intercept),
    )
