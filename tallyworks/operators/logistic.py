"""L2-regularized logistic regression, trained with MLlib and scored with a native column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.errors import InvalidInputError

_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model, where ``weights`` maps each feature to its coefficient in the log odds of class 1."""

    weights: Mapping[str, float]
    intercept: float
    iterations: int
    converged: bool

    def predict(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the ``probability`` of class 1 and the ``predicted`` class. Both are null if any feature is null."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        scored = df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
        return scored.withColumn(
            "predicted", (F.col("probability") > threshold).cast("int")
        )


def class_sizes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts of class 0 and class 1."""
    return tuple(
        df.agg(
            F.count_if(F.col(label_col) == 0), F.count_if(F.col(label_col) == 1)
        ).first()
    )


def fit_logistic(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    c: float = 1.0,
    max_iterations: int = 1000,
    sizes: tuple[int, int] | None = None,
) -> LogisticModel:
    """Fit a model that minimizes ``c`` times the total log loss plus half the sum of squared weights.

    The intercept is not regularized. Pass precomputed :func:`class_sizes` as ``sizes`` to save a pass over the data.
    """
    sizes = sizes or class_sizes(df, label_col)
    if not all(sizes):
        raise InvalidInputError(
            f"Training needs both classes, but class 0 has {sizes[0]} rows and class 1 has {sizes[1]}"
        )

    feature_vector = array_to_vector(F.array(*feature_cols).cast("array<double>"))
    train_df = df.select(
        feature_vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    # MLlib averages the loss whereas this objective sums it, so divide the penalty by the row count.
    model = LogisticRegression(
        family="binomial",
        regParam=1 / (c * sum(sizes)),
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
    ).fit(train_df)
    iterations = model.summary.totalIterations
    weights = dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    return LogisticModel(
        weights, model.intercept, iterations, converged=iterations < max_iterations
    )
