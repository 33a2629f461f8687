"""Classify payments as auto-debit or other using only their narration text."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.text import is_auto_debit, wording
from duebook.models.training import fit_and_save, next_model_path
from duebook.operators.runs import filter_by_run_dates
from duebook.policy import DEFAULT_RUN_DATE
from duebook.sources.tables import read_table

_NUM_HASH_FEATURES = 2**14


def fit_mode_classifier(payments: DataFrame, path: str) -> PipelineModel:
    """Fit and save a naive Bayes auto-debit classifier using payments with a known mode.

    Most narrations follow a few templates and differ only by a number, so each template becomes
    one weighted example. An empty example per class ensures the model always has both classes.
    """
    training_df = (
        payments.dropna(subset=["payment_mode", "narration"])
        .groupBy(
            wording("narration").alias("wording"),
            is_auto_debit("payment_mode").cast("bigint").alias("label"),
        )
        .count()
    )
    pseudo_examples = payments.sparkSession.range(0, 2, 1, 1).select(
        F.lit(""), "id", F.lit(1)
    )
    stages = [
        RegexTokenizer(
            inputCol="wording", outputCol="words", pattern=r"[^\p{L}\p{M}]+"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(weightCol="count", smoothing=0.01),
    ]
    return fit_and_save(stages, training_df.union(pseudo_examples), path)


def payment_mode_from_narration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Predict the auto-debit probability of each distinct narration in a run.

    Payments with no mode bypass the auto-debit exclusion; the scores show which of them should
    probably be excluded. The model is trained only on runs before the month of ``run_date``.
    """
    payments = read_table(spark, data_dir, "payments")
    training_df = payments.filter(F.col("run_date") < run_date.replace(day=1))
    model = fit_mode_classifier(
        training_df, next_model_path(spark, output_dir, "payment-mode")
    )
    narrations = (
        filter_by_run_dates(payments, [run_date])
        .dropna(subset=["narration"])
        .groupBy("narration")
        .agg(
            F.count("*").alias("payment_rows"),
            F.count_if(F.isnull("payment_mode")).alias("unlabelled_rows"),
        )
    )
    scored = model.transform(narrations.withColumn("wording", wording("narration")))
    probability = vector_to_array("probability")[1]
    return scored.select(*narrations.columns, probability.alias("auto_debit_chance"))
