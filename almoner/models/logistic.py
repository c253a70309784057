"""MLlib logistic regression, with a base-rate fallback for empty or single-class training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, zeroifnull

# Round probabilities for reproducibility, as floating-point sums vary slightly between runs.
_DECIMALS = 6


@dataclass(frozen=True)
class Scorer:
    """A fitted model, or only the base rate if the training data did not contain both classes."""

    base_rate: float
    model: LogisticRegressionModel | None = None

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability, predicted from ``features``, as ``output_col``."""
        if self.model is None:
            return df.withColumn(output_col, lit(self.base_rate))
        probability = F.round(vector_to_array(col("probability"))[1], _DECIMALS)
        return self.model.transform(df).select(
            *df.columns, probability.alias(output_col)
        )


def build_feature_vector(columns: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a feature vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(zeroifnull(column.cast("double")) for column in columns))
    )


def fit_scorer(
    train_df: DataFrame,
    label_col: str,
    penalty: float = 0.001,
    standardize: bool = True,
) -> Scorer:
    """Fit a logistic regression of the boolean ``label_col`` on ``features`` with an L2 ``penalty``.

    ``train_df`` is scanned more than once, so it should be materialized. Do not standardize binary
    word features, as that would leave rare words under-regularized.
    """
    labelled = train_df.select("features", col(label_col).cast("double").alias("label"))
    n_rows, n_positives = labelled.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    base_rate = (n_positives + 1) / (n_rows + 2)
    if n_positives in (0, n_rows):
        return Scorer(base_rate)
    estimator = LogisticRegression(
        regParam=penalty, standardization=standardize, maxIter=40, tol=1e-4
    )
    model = estimator.fit(labelled)
    # Clear the training summary: it references the session, which cannot be serialized to executors.
    model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return Scorer(base_rate, model)
