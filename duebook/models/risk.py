"""Next-month forecasts per loan: bucket roll-forward risk, bounce risk and recovery amount."""

from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.buckets import WORST_BUCKET, bucket_or_current
from duebook.functions.conditions import fill_null
from duebook.functions.numbers import clamp, ratio
from duebook.functions.text import is_auto_debit
from duebook.models.features import (
    deduplicate_loans_by_run,
    log_scale,
    cumulative_mean,
    previous_run_value,
    read_history,
    with_arrears,
    with_bounces,
    with_features,
)
from duebook.models.training import fit_linear_model, next_model_path
from duebook.operators.months import attach_next_bucket
from duebook.operators.payments import payment_worth
from duebook.operators.runs import (
    LOAN_KEY,
    build_calendar_table,
    filter_by_run_dates,
    get_run_dates,
)
from duebook.policy import DEFAULT_RUN_DATE, STANDARD_POLICY, Policy
from duebook.workspace import materialize

# Default as-of run date for one-month-ahead forecasts.
DEFAULT_FORECAST_RUN = date(2024, 5, 24)

# Cap a month's payments at this many instalments so that loan payoffs do not dominate.
MAX_INSTALMENTS = 3


def flow_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Predict each loan's probability of opening next month in a worse delinquency bucket.

    The score complements the rule-based status and is trained on months with a known outcome.
    Loans in the worst bucket cannot roll forward and are excluded.
    """
    prior, par_lines, bounces = read_history(
        spark, data_dir, run_date, "prior_report", "par_lines", "bounces"
    )
    features = {**_arrears_features(), **_bounce_features()}
    loans = (
        with_features(
            with_bounces(
                with_arrears(deduplicate_loans_by_run(prior), par_lines), bounces
            ),
            features,
        )
        .withColumn("opening_bucket", bucket_or_current("opn_dpd"))
        .filter(F.col("opening_bucket") < WORST_BUCKET)
        .transform(attach_next_bucket, prior)
        .withColumn("label", F.col("next_bucket") > F.col("opening_bucket"))
    )
    path = next_model_path(spark, output_dir, "flow-risk")
    scored = _train_and_score(loans, list(features), "binomial", run_date, path)
    return scored.select(
        "contract_id", "opening_bucket", F.col("prediction").alias("flow_chance")
    )


def bounce_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_FORECAST_RUN,
) -> DataFrame:
    """Predict each loan's probability of bouncing one month later, for scheduling reminders."""
    prior, par_lines, bounces = read_history(
        spark, data_dir, run_date, "prior_report", "par_lines", "bounces"
    )
    features = {**_arrears_features(), **_bounce_features()}
    loans = with_features(
        with_bounces(with_arrears(deduplicate_loans_by_run(prior), par_lines), bounces),
        features,
    )
    outcomes = bounces.select(*LOAN_KEY, F.lit(1).alias("label")).distinct()
    labelled = _label_from_next_month(loans, outcomes, get_run_dates(prior))
    path = next_model_path(spark, output_dir, "bounce-risk")
    scored = _train_and_score(labelled, list(features), "binomial", run_date, path)
    return scored.select(
        "contract_id", "bounced_now", F.col("prediction").alias("bounce_chance")
    )


def recovery_amount_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_FORECAST_RUN,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Predict how much each own-pool loan will pay in the coming month, for a cash forecast.

    The target is measured in instalments, so one model applies to loans of any size.
    """
    prior, par_lines, payments = read_history(
        spark, data_dir, run_date, "prior_report", "par_lines", "payments"
    )
    payment_totals = materialize(
        payments.distinct()
        .groupBy(*LOAN_KEY)
        .agg(
            F.sum(payment_worth()).alias("paid"),
            F.bool_or(is_auto_debit("payment_mode")).alias("pays_by_debit"),
        ),
        "paid",
    )

    def to_instalments(amount_column: str) -> Column:
        return clamp(ratio(amount_column, "emi"), 0, MAX_INSTALMENTS)

    features = {
        **_arrears_features(),
        "instalments_paid": to_instalments("paid"),
        "instalments_paid_so_far": cumulative_mean(to_instalments("paid")),
        "instalments_left": to_instalments("current_pos"),
        "debit_share": cumulative_mean(fill_null("pays_by_debit", False)),
    }
    own_pool = prior.filter(
        (F.col("colend_ratio") == policy.own_pool) & (F.col("emi") > 0)
    )
    loans = with_arrears(deduplicate_loans_by_run(own_pool), par_lines).join(
        payment_totals, list(LOAN_KEY), "left"
    )
    outcomes = payment_totals.select(*LOAN_KEY, F.col("paid").alias("label"))
    labelled = _label_from_next_month(
        with_features(loans, features), outcomes, get_run_dates(payments)
    ).withColumn("label", F.when(F.col("label").isNotNull(), to_instalments("label")))

    path = next_model_path(spark, output_dir, "recovery-amount")
    scored = _train_and_score(labelled, list(features), "gaussian", run_date, path)
    amount = clamp("prediction", 0, MAX_INSTALMENTS) * F.col("emi")
    capped_amount = F.least(amount, (F.col("emi") * MAX_INSTALMENTS).cast("double"))
    return scored.select("contract_id", "emi", capped_amount.alias("predicted_amount"))


def _arrears_features() -> dict[str, Column]:
    is_overdue = F.col("current_dpd") > 0
    opened_overdue = F.col("opn_dpd") > 0
    rolls_forward = is_overdue & (
        bucket_or_current("new_opening") > bucket_or_current("opn_dpd")
    )
    return {
        "late": is_overdue,
        "opened_late": opened_overdue,
        "log_dpd": log_scale("current_dpd"),
        "log_opening_dpd": log_scale("opn_dpd"),
        "late_bucket": bucket_or_current("current_dpd"),
        "slipping": rolls_forward,
        "slipping_further": rolls_forward & opened_overdue,
        "log_dpd_if_slipping": F.when(rolls_forward, log_scale("current_dpd")),
        "cash_in_hand": is_overdue & F.col("has_cash"),
        "repaid_principal": F.col("current_pos") < F.col("opn_pos"),
        "late_share": cumulative_mean(is_overdue),
        "opened_late_share": cumulative_mean(opened_overdue),
    }


def _bounce_features() -> dict[str, Column]:
    bounced = F.col("bounced_now")
    bounce_rate = cumulative_mean(bounced)
    return {
        "bounced": bounced,
        "bounced_last_run": previous_run_value(bounced),
        "bounce_share": bounce_rate,
        "ever_bounced": bounce_rate > 0,
        # A loan that becomes overdue without ever bouncing is probably not on auto-debit.
        "late_without_bounces": (bounce_rate == 0)
        & (cumulative_mean(F.col("current_dpd") > 0) > 0),
    }


def _label_from_next_month(
    loans: DataFrame, outcomes: DataFrame, observed_runs: list[date]
) -> DataFrame:
    """Add the ``label`` from the run one month later: 0 if no outcome, null if no such run."""
    date_pairs = [
        (run_date, outcome_date)
        for run_date in observed_runs
        if (outcome_date := (run_date + pd.DateOffset(months=1)).date())
        in observed_runs
    ]
    calendar = build_calendar_table(
        loans.sparkSession, ["run_date", "outcome_date"], date_pairs
    )
    labels = outcomes.withColumnRenamed("run_date", "outcome_date").join(
        calendar, "outcome_date"
    )
    is_observed = F.col("run_date").isin([run_date for run_date, _ in date_pairs])
    labelled = loans.join(labels.drop("outcome_date"), list(LOAN_KEY), "left")
    return labelled.withColumn("label", F.when(is_observed, fill_null("label", 0)))


def _train_and_score(
    loans: DataFrame, feature_columns: list[str], family: str, run_date: date, path: str
) -> DataFrame:
    """Train on the labelled runs before ``run_date``, then score the loans on ``run_date``."""
    loans = materialize(loans, "features")
    model = fit_linear_model(
        loans.filter(F.col("run_date") < run_date), feature_columns, family, path
    )
    return model.transform(filter_by_run_dates(loans, [run_date]))
