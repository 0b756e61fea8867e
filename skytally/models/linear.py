"""Linear models, fitted with MLlib and handed back as column expressions.

A fitted model is plain arithmetic on the features, so scoring stays in generated code.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, greatest, lit

from skytally.runtime import cached


def fit_median(
    training: DataFrame,
    features: Sequence[Column],
    label: str,
    noise: float,
    passes: int = 3,
) -> Column:
    """A linear estimate of `label` that wild labels do not drag; null without training rows.

    Each pass is a least-squares fit that weighs rows down by their error in the pass before, which
    approaches the least absolute error. Errors up to `noise` all count alike.
    """
    if training.isEmpty():
        return lit(None).cast("double")
    regression = LinearRegression(weightCol="weight", solver="normal", regParam=1e-6)
    weight = lit(1.0)
    for _ in range(passes):
        model = regression.fit(_to_training_examples(training, features, label, weight))
        estimate = _weighted_sum(features, model.coefficients, model.intercept)
        weight = noise / greatest(F.abs(col(label) - estimate), lit(noise))
    return estimate


def fit_probability(
    training: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """The probability that the boolean `label` is true, by logistic regression."""
    with cached(_to_training_examples(training, features, label, lit(1.0))) as examples:
        rows, positives = examples.agg(count("*"), count_if(col("label") == 1)).first()
        if positives in (0, rows):
            return lit((positives + 1) / (rows + 2))
        model = LogisticRegression(regParam=1e-4, tol=1e-4, family="binomial").fit(
            examples
        )
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def _to_training_examples(
    rows: DataFrame, features: Sequence[Column], label: str, weight: Column
) -> DataFrame:
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return rows.select(
        vector.alias("features"),
        col(label).cast("double").alias("label"),
        weight.alias("weight"),
    )


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        float(weight) * feature.cast("double")
        for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(intercept))
