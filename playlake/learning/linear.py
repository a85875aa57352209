"""Linear models that are fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.workspace import materialize_with_metrics

# L2 regularization strength, as a number of examples. It stabilizes small training sets and weakens as they grow.
_PRIOR_EXAMPLES = 5.0


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on a boolean label and return the predicted probability as a column expression.

    Features must be finite numbers.
    """
    training_set, label_stats = _build_training_set(examples, features, label)
    if label_stats["least"] == label_stats["greatest"]:
        return F.lit(((label_stats["total"] or 0) + 0.5) / (label_stats["count"] + 1))
    model = LogisticRegression(
        regParam=_PRIOR_EXAMPLES / label_stats["count"], tol=1e-4
    ).fit(training_set)
    return 1 / (1 + F.exp(-_margin(model, features)))


def fit_ridge_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, default: float
) -> Column:
    """Fit a ridge regression in one pass and return the prediction as a column expression.

    The prediction is `default` if the training set is empty.
    """
    training_set, label_stats = _build_training_set(examples, features, label)
    if label_stats["least"] == label_stats["greatest"]:
        return F.lit(label_stats["least"] if label_stats["count"] else default)
    return _margin(
        LinearRegression(regParam=1 / label_stats["count"], solver="normal").fit(
            training_set
        ),
        features,
    )


def _build_training_set(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> tuple[DataFrame, dict]:
    feature_array = F.array(*features).cast("array<double>")
    training_set, label_stats = materialize_with_metrics(
        examples.select(
            feature_array.alias("features"), label.cast("double").alias("label")
        ),
        count=F.count("*"),
        total=F.sum("label"),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    return (
        training_set.withColumn("features", array_to_vector(F.col("features"))),
        label_stats,
    )


def _margin(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features)
    )
    return sum(terms, F.lit(model.intercept))
