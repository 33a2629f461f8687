"""Cluster loans into segments by size and repayment behaviour."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import (
    BisectingKMeans,
    BisectingKMeansModel,
    KMeans,
    KMeansModel,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import holds
from duebook.models.features import deduplicate_loans_by_run, log_scale, with_bounces
from duebook.models.training import next_model_path, save_and_reload
from duebook.session import cached, run_concurrently
from duebook.sources.tables import read_tables
from duebook.workspace import materialize

PROFILE_FEATURES = ("log_emi", "log_peak_dpd", "late_share", "bounce_share")

_NUM_INITIALIZATIONS = 3
# A fit has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def repayment_profiles(prior: DataFrame, bounces: DataFrame) -> DataFrame:
    """Compute each contract's log EMI, log peak DPD, delinquency rate and bounce rate."""
    return (
        with_bounces(deduplicate_loans_by_run(prior), bounces)
        .groupBy("contract_id")
        .agg(
            F.max("emi").alias("emi"),
            F.max("opn_dpd").alias("peak_dpd"),
            F.avg(holds(F.col("opn_dpd") > 0).cast("int")).alias("late_share"),
            F.avg(F.col("bounced_now").cast("int")).alias("bounce_share"),
        )
        .filter((F.col("emi") > 0) & F.col("peak_dpd").isNotNull())
        .withColumns(
            {"log_emi": log_scale("emi"), "log_peak_dpd": log_scale("peak_dpd")}
        )
        .select("contract_id", *PROFILE_FEATURES)
    )


def fit_segments(profiles: DataFrame, num_segments: int) -> PipelineModel:
    """Scale the profiles to unit variance and cluster them.

    Duplicate profiles become one weighted point so they cannot supply all the initial centroids.
    """
    scaler_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="profile"),
            StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        ]
    ).fit(profiles)
    distinct_profiles = materialize(
        profiles.groupBy(*PROFILE_FEATURES).count(), "profile-kinds"
    )
    kmeans = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", tol=_TOLERANCE
    )
    num_distinct = distinct_profiles.count()
    with cached(
        scaler_model.transform(distinct_profiles).select("features", "count")
    ) as points:
        cluster_model = (
            _fit_best_kmeans(kmeans, points)
            if num_distinct > 1
            else _fit_single_cluster(points)
        )
        if len(cluster_model.clusterCenters()) < min(num_segments, num_distinct):
            # An extreme outlier can consume a whole initialization step, so allow one per centroid.
            cluster_model = _fit_best_kmeans(kmeans.setInitSteps(num_segments), points)
    return PipelineModel([*scaler_model.stages, cluster_model])


def repayment_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_segments: int = 5,
) -> DataFrame:
    """Segment loans by size and repayment behaviour, for planning collection strategies.

    The scaler and centroids are saved so that new loans can be assigned to the same segments.
    """
    prior, bounces = read_tables(spark, data_dir, "prior_report", "bounces")
    profiles = materialize(repayment_profiles(prior, bounces), "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    path = next_model_path(spark, output_dir, "repayment-segments")
    model = save_and_reload(fit_segments(profiles, num_segments), path)
    return model.transform(profiles).select(*profiles.columns, "segment")


def _fit_single_cluster(points: DataFrame) -> BisectingKMeansModel:
    """Fit one distinct point with bisecting k-means, as plain k-means cannot yield one cluster."""
    return BisectingKMeans(k=2, weightCol="count", predictionCol="segment").fit(points)


def _fit_best_kmeans(kmeans: KMeans, points: DataFrame) -> KMeansModel:
    """Return the lowest-cost model across several seeds, to guard against poor local optima."""
    fit_tasks = [
        partial(kmeans.copy().setSeed(seed).fit, points)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    return min(
        run_concurrently(points.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
