"""Regularised linear models over hashed features, shared by the scoring jobs.

Feature hashing needs no vocabulary, so unseen and null values can still be scored. The L2 penalty
acts as a fixed prior on each weight: a merchant with little history is shrunk towards the average,
and the prior's influence decreases as the training set grows.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.storage.fitted import load_model, publish_model
from tillbook.storage.workspace import materialize

_NUM_HASH_FEATURES = 2**15
_PRIOR_STRENGTH = 3.0


def fit_and_publish(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    path: str,
) -> PipelineModel:
    """Fit the estimator, publish the model at `path`, and return the reloaded model.

    String and boolean features are categorical; numeric ones should have roughly unit scale.
    """
    train_df = materialize(
        examples.select(*features, label.cast("double").alias("label"))
    )
    row_count = train_df.count()
    if not row_count:
        raise ValueError("there are no cases to learn from")
    estimator.setParams(
        regParam=_PRIOR_STRENGTH / row_count,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    publish_model(
        examples.sparkSession, Pipeline(stages=[hasher, estimator]).fit(train_df), path
    )
    return load_model(examples.sparkSession, path)


def probability() -> Column:
    """Extract the positive-class probability from a logistic regression model's output."""
    return vector_to_array(F.col("probability"))[1].alias("probability")
