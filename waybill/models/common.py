"""Feature and training helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.sources.scratch import snapshot


def log_order_size() -> Column:
    """Return the log of ``qty``, clipped to a plausible range so a mistyped quantity cannot distort a fit."""
    return F.expr("ln(least(greatest(nvl(qty, 50), 1), 10000))")


def log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def fit_logistic(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the feature columns.

    Falls back to the smoothed base rate if the training set is empty or contains only one class.
    """
    examples = snapshot(
        examples.select(*features, F.col(label).cast("double").alias("label"))
    )
    n_examples, n_positives = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if n_positives in (0, n_examples):
        return F.lit((n_positives + 1) / (n_examples + 2))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(vectors)
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
