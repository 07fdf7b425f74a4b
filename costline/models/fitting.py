"""Shared helpers for supervised models: train/test split, feature assembly, fitting and scoring."""

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.errors import ConvergenceWarning
from costline.functions.numeric import finite, zero_if_null
from costline.workspace import materialize

# Light regularization keeps the fit stable on small or perfectly separable training sets.
_REG_PARAM = 1e-3
_TOLERANCE = 1e-4

# Fits normally stop on tolerance. This cap only guards against those that never converge.
SAFETY_ITERATIONS = 1000


def warn_if_not_converged(iterations: int, max_iter: int) -> None:
    """Emit a ``ConvergenceWarning`` if a fit reached its iteration limit."""
    if iterations >= max_iter:
        message = f"the fit had not converged after {iterations} iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)


def held_out(date_col: str) -> Column:
    """Flag dates in the test set, a deterministic split of about 20% based on day of month."""
    return F.dayofmonth(date_col) % 5 == 0


def _assemble_features(
    rows: DataFrame, keep: Sequence[str], features: Sequence[Column], label: Column
) -> DataFrame:
    """Materialize the rows and add feature vectors, imputing zero for null or non-finite values."""
    values = F.array(
        *[zero_if_null(finite(feature.cast("double"))) for feature in features]
    )
    examples = rows.select(
        *keep, values.alias("values"), label.cast("double").alias("label")
    )
    return materialize(examples).withColumn("features", array_to_vector("values"))


def _fit_linear_score(
    estimator: LinearRegression | LogisticRegression, training: DataFrame
) -> Column:
    """Fit a model and return its linear predictor as a column expression.

    ``transform`` would serialize the model with its summary and session, and a session cannot be
    serialized once it has observed a query, as the publishing jobs do.
    """
    model = estimator.fit(training)
    warn_if_not_converged(model.summary.totalIterations, estimator.getMaxIter())
    terms = [
        F.col("values")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))


def fit_predict_logistic(
    rows: DataFrame,
    keep: Sequence[str],
    features: Sequence[Column],
    label: Column,
    name: str,
) -> DataFrame:
    """Fit a logistic regression on the labelled rows and score all rows into column ``name``.

    Falls back to the Laplace-smoothed positive rate if either class has no training examples.
    """
    examples = _assemble_features(rows, keep, features, label)
    training = examples.where(F.col("label").isNotNull())
    num_examples, num_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_positives in (0, num_examples):
        return examples.select(
            *keep, F.lit((num_positives + 1) / (num_examples + 2)).alias(name)
        )
    estimator = LogisticRegression(
        regParam=_REG_PARAM, maxIter=SAFETY_ITERATIONS, tol=_TOLERANCE
    )
    return examples.select(
        *keep, (1 / (1 + F.exp(-_fit_linear_score(estimator, training)))).alias(name)
    )


def fit_predict_ridge(
    rows: DataFrame,
    keep: Sequence[str],
    features: Sequence[Column],
    label: Column,
    name: str,
) -> DataFrame:
    """Fit a ridge regression on the labelled rows and predict all rows into column ``name``.

    The L2 penalty is roughly equivalent to one example per feature, so it stabilizes small
    training sets and has little effect on large ones. With fewer than two distinct labels,
    the prediction falls back to the constant label, or zero if there are no labels.
    """
    examples = _assemble_features(rows, keep, features, label)
    training = examples.where(F.col("label").isNotNull())
    num_examples, mean, stddev = training.agg(
        F.count("*"), F.avg("label"), F.stddev("label")
    ).first()
    if not stddev:
        return examples.select(*keep, F.lit(mean or 0.0).alias(name))
    penalty = (_REG_PARAM + len(features) / num_examples) * stddev
    estimator = LinearRegression(
        regParam=penalty, solver="normal", maxIter=SAFETY_ITERATIONS
    )
    return examples.select(*keep, _fit_linear_score(estimator, training).alias(name))
