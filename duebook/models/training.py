"""Helpers for fitting, saving and reloading models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.session import cached
from duebook.sources.sinks import next_version_path
from duebook.workspace import new_scratch_path

_L2_REG_PARAM = 1e-5


def next_model_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for the next version of a model; earlier versions are retained."""
    return next_version_path(
        spark, f"{output_dir or new_scratch_path(spark, 'models')}/{name}"
    )


def fit_and_save(
    stages: Sequence[Estimator | Transformer], training_df: DataFrame, path: str
) -> PipelineModel:
    """Fit a pipeline of ``stages``, save it to ``path`` and return the reloaded model."""
    with cached(training_df):
        return save_and_reload(Pipeline(stages=list(stages)).fit(training_df), path)


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to ``path``, which must not already exist, and return the reloaded model."""
    model.save(path)
    return PipelineModel.load(path)


def fit_linear_model(
    training_df: DataFrame, feature_columns: Sequence[str], family: str, path: str
) -> PipelineModel:
    """Fit a ``binomial`` or ``gaussian`` GLM whose ``prediction`` is the expected ``label``.

    Each solver iteration is one aggregation over the training data, and only a few are needed. Two
    pseudo-examples with all-zero features, labelled 0 and 1, act as a weak prior, so fitting
    succeeds even if the training data is empty or has only one label value.
    """
    zero_features = [F.lit(0.0).alias(name) for name in feature_columns]
    pseudo_examples = training_df.sparkSession.range(0, 2, 1, 1).select(
        *zero_features, F.col("id").alias("label")
    )
    labelled = training_df.select(
        *feature_columns, F.col("label").cast("double")
    ).dropna(subset=["label"])
    stages = [
        VectorAssembler(inputCols=list(feature_columns), outputCol="features"),
        GeneralizedLinearRegression(family=family, regParam=_L2_REG_PARAM, tol=1e-3),
    ]
    return fit_and_save(stages, labelled.unionByName(pseudo_examples), path)
