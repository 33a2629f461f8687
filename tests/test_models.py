"""Tests for model accuracy on held-out runs and for scoring edge-case rows."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from duebook.models import risk
from duebook.models.anomalies import payment_anomaly_model
from duebook.models.narrations import payment_mode_from_narration
from duebook.models.segments import PROFILE_FEATURES, repayment_segments
from duebook.statements import expand_includes
from tests.support import RUN_DATE, assert_matches_sql, approx_rows, run_sql, values


def join_outcomes(scores, data_dir: str, sql: str) -> pd.DataFrame:
    """Join scores to the outcomes returned by ``sql``, asserting all rows match one-to-one."""
    scores = scores.toPandas()
    outcomes = run_sql(data_dir, expand_includes(sql)).to_pandas()
    joined = scores.merge(outcomes, validate="one_to_one")
    assert len(joined) == len(scores) == len(outcomes)
    return joined


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = y_true.sum()
    negatives = (1 - y_true).sum()
    return (y_score.rank() @ y_true - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def relative_squared_error(y_true: pd.Series, y_pred: pd.Series) -> float:
    return ((y_pred - y_true) ** 2).mean() / y_true.var(ddof=0)


def test_flow_risk_model_predicts_worsened_july_opening_bucket(
    spark, medium_dir, output_dir
):
    sql = """
        SELECT contract_id, {{bucket dpd_now}} AS opening_bucket,
          (july.bucket > opening_bucket)::DOUBLE AS worsened
        FROM (
          SELECT contract_id, greatest(max(opn_dpd), 0) AS dpd_now FROM prior_report
          WHERE run_date = '2024-06-24' AND contract_id IS NOT NULL
          GROUP BY ALL HAVING max(opn_dpd) <= 180
        )
        LEFT JOIN (FROM {{monthly_openings}} WHERE month = '2024-07-01') july USING (contract_id)
    """
    loans = join_outcomes(
        risk.flow_risk_model(spark, medium_dir, output_dir), medium_dir, sql
    )
    assert loans.flow_chance.between(0, 1).all()
    labelled = loans.dropna()
    assert roc_auc(labelled.worsened, labelled.flow_chance) >= 0.88
    assert relative_squared_error(labelled.worsened, labelled.flow_chance) <= 0.6
    assert (
        PipelineModel.load(f"{output_dir}/flow-risk/000001").stages[-1].numFeatures > 0
    )


def test_bounce_risk_model_predicts_june_bounces(spark, medium_dir):
    sql = """
        SELECT contract_id, count(*) FILTER (run_date = '2024-05-24') > 0 AS bounced_now,
          (count(*) FILTER (run_date = '2024-06-24') > 0)::DOUBLE AS bounced
        FROM (SELECT contract_id FROM prior_report WHERE run_date = '2024-05-24')
        LEFT JOIN bounces USING (contract_id)
        WHERE contract_id IS NOT NULL GROUP BY ALL
    """
    loans = join_outcomes(risk.bounce_risk_model(spark, medium_dir), medium_dir, sql)
    assert loans.bounce_chance.between(0, 1).all()
    assert roc_auc(loans.bounced, loans.bounce_chance) >= 0.67
    assert loans.bounce_chance.mean() == pytest.approx(loans.bounced.mean(), abs=0.06)


def test_recovery_amount_model_predicts_june_payments(spark, medium_dir):
    sql = """
        SELECT contract_id, emi, least(greatest(paid, 0), 3 * emi)::DOUBLE AS recovered
        FROM (
          SELECT contract_id, max(emi) AS emi FROM prior_report
          WHERE run_date = '2024-05-24' AND colend_ratio = 'LK' AND emi > 0 GROUP BY ALL
        )
        LEFT JOIN (
          SELECT contract_id, sum({{payment_worth}}) AS paid
          FROM (SELECT DISTINCT * FROM payments WHERE run_date = '2024-06-24') GROUP BY ALL
        ) USING (contract_id)
        WHERE contract_id IS NOT NULL
    """
    loans = join_outcomes(
        risk.recovery_amount_model(spark, medium_dir), medium_dir, sql
    )
    assert loans.predicted_amount.between(0, (3 * loans.emi).astype(float)).all()
    assert relative_squared_error(loans.recovered, loans.predicted_amount) <= 0.75
    assert loans.predicted_amount.sum() == pytest.approx(
        loans.recovered.sum(), rel=0.15
    )


def test_narration_model_identifies_auto_debits(spark, medium_dir):
    sql = """
        SELECT narration, count(*) AS payment_rows,
          count(*) - count(payment_mode) AS unlabelled_rows,
          list({{auto_debit}}) FILTER (payment_mode IS NOT NULL) AS automatic
        FROM payments WHERE run_date = '2024-06-24' AND narration IS NOT NULL GROUP BY ALL
    """
    narrations = join_outcomes(
        payment_mode_from_narration(spark, medium_dir), medium_dir, sql
    )
    assert narrations.auto_debit_chance.between(0, 1).all()
    payments = narrations.explode("automatic", ignore_index=True).dropna()
    assert roc_auc(payments.automatic.astype(float), payments.auto_debit_chance) >= 0.95


@pytest.mark.parametrize(
    ("model", "last_run"),
    [
        (risk.flow_risk_model, "2024-06-24"),
        (risk.bounce_risk_model, "2024-05-24"),
        (risk.recovery_amount_model, "2024-05-24"),
        (payment_mode_from_narration, "2024-06-24"),
    ],
)
def test_scores_edge_cases_without_leakage_from_later_runs(
    spark, odd_dir, inputs, model, last_run
):
    for table in ("prior_report", "par_lines", "bounces", "payments"):
        rows = pq.read_table(Path(odd_dir, f"{table}.parquet")).to_pylist()
        inputs.add(table, *[row for row in rows if str(row["run_date"]) <= last_run])
    scores = values(model(spark, odd_dir))
    assert scores and all(row[-1] >= 0 for row in scores)
    assert values(model(spark, inputs.path)) == approx_rows(scores, 1e-6)


@pytest.mark.parametrize(
    "model",
    [risk.flow_risk_model, risk.recovery_amount_model, payment_mode_from_narration],
)
def test_scores_loan_book_without_history(spark, inputs, model):
    inputs.add("prior_report", {"emi": 100})
    inputs.add("payments", {"narration": ""})
    (scored_row,) = values(model(spark, inputs.path, run_date=RUN_DATE))
    assert 0 <= scored_row[-1] <= 300


def test_segments_explain_most_of_the_variance(spark, medium_dir):
    segments_df = repayment_segments(spark, medium_dir)
    assert_matches_sql(
        segments_df.drop("segment"),
        medium_dir,
        expand_includes("FROM {{repayment_profiles}}"),
    )
    loans = segments_df.toPandas()
    features = loans[list(PROFILE_FEATURES)]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(loans.segment).transform("mean")
    assert set(loans.segment) == set(range(5))
    assert (residuals**2).sum().sum() / (scaled**2).sum().sum() <= 0.36


@pytest.mark.parametrize("kinds", [0, 1, 5])
def test_distinct_profiles_get_separate_segments_despite_skew(
    spark, inputs, output_dir, kinds
):
    instalments = [100] * 2000 * min(kinds, 1) + [101, 102, 103, 10**9][
        : max(kinds - 1, 0)
    ]
    loans = [{"contract_id": i, "emi": emi} for i, emi in enumerate(instalments)]
    inputs.add("prior_report", *loans)
    segments_df = repayment_segments(spark, inputs.path, output_dir)
    assert values(
        segments_df.select("log_emi", "segment").distinct(), "segment"
    ) == list(range(kinds))
    assert Path(output_dir, "repayment-segments").exists() == (kinds > 0)


def test_injected_anomalies_rank_first_with_expected_reasons(spark, inputs):
    rng, payments = random.Random(0), []
    for loan_id in range(40):
        emi = 1000 * (loan_id + 1)
        mode = rng.choice(["UPI", "NACH"])
        inputs.add("prior_report", {"contract_id": loan_id, "emi": emi})
        for month in range(12):
            posted_at = datetime(2023, 1 + month, 5, 13) + timedelta(
                minutes=rng.randrange(240)
            )
            payment = {
                "contract_id": loan_id,
                "payment_mode": mode,
                "posted_at": posted_at,
            }
            payments.append(
                {**payment, "transaction_id": f"{loan_id}-{month}", "excess": emi}
            )
    payments[5].update(transaction_id="amount", excess=100 * payments[5]["excess"])
    payments[50].update(transaction_id="mode", payment_mode="barter")
    payments[100].update(transaction_id="timing", posted_at=datetime(2023, 5, 5, 3))
    payments[150].update(posted_at=None)
    inputs.add(
        "payments", *payments, *[{**row, "run_date": "2024-06-30"} for row in payments]
    )

    scores_df = payment_anomaly_model(spark, inputs.path)
    ranked = values(scores_df, "review_rank", "payment_ref", "main_reason")
    assert len(ranked) == len(payments)
    assert ranked[0] == (1, "amount", "amount")
    assert {row[1:] for row in ranked[1:3]} == {("mode", "mode"), ("timing", "timing")}


def test_amount_and_mode_anomalies_use_per_contract_baselines(spark, inputs):
    payments = []
    for loan_id in range(30):
        inputs.add("prior_report", {"contract_id": loan_id, "emi": 10_000})
        baseline = {
            "excess": (100, 10_000, 100_000)[loan_id % 3],
            "payment_mode": f"mode {loan_id % 15}",
        }
        payments += [
            {**baseline, "contract_id": loan_id, "transaction_id": n} for n in range(12)
        ]
    for outlier in payments[0:36:12]:
        outlier.update(transaction_id="amount", excess=100 * outlier["excess"])
    payments[8 * 12].update(transaction_id="mode", payment_mode="barter")
    inputs.add("payments", *payments)

    scores_df = payment_anomaly_model(spark, inputs.path)
    ranked = [
        row[1:]
        for row in values(scores_df, "review_rank", "payment_ref", "main_reason")
    ]
    assert ranked[:4] == [("amount", "amount")] * 3 + [("mode", "mode")]


def test_anomaly_model_scores_and_ranks_edge_case_payments(spark, odd_dir):
    scores = payment_anomaly_model(spark, odd_dir).toPandas()
    assert (
        set(scores.feed) == {"normal", "hybrid"} and (scores.anomaly_score >= 0).all()
    )
    assert (
        scores.review_rank == scores.anomaly_score.rank(method="min", ascending=False)
    ).all()
