"""Input table schemas: ordered column names and their Spark types.

Spreadsheets do not enforce types, so manually entered dates and amounts stay strings here and
are parsed by the operators that use them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.numbers import MONEY

Schema = Mapping[str, str]

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "run_manifest": {
        "row_no": "bigint",
        "drr_for_date": "string",
        "input_drr": "string",
        "par_report": "string",
        "cih": "string",
        "bounce_file": "string",
        "payment": "string",
        "ots": "string",
        "hybd": "string",
    },
    "prior_report": {
        "contract_id": "string",
        "run_date": "date",
        "opn_dpd": "int",
        "current_pos": MONEY,
        "opn_pos": MONEY,
        "emi": MONEY,
        "installment_date": "date",
        "coll_cat": "string",
        "colend_ratio": "string",
        "risk_cat": "string",
        "cih_flag": "string",
        "cih_date": "string",
        "cih_amt": MONEY,
        "bounced_date": "string",
    },
    "par_lines": {
        "contract_id": "string",
        "run_date": "date",
        "total_late_days": "int",
        "installment_amount": MONEY,
        "instalment_due_date": "date",
        "ageing_of_days": "int",
        "ageing_for_par": "string",
    },
    "payments": {
        "transaction_id": "string",
        "run_date": "date",
        "contract_id": "string",
        "payment_mode": "string",
        "narration": "string",
        "payment_date": "date",
        "receipt_date": "string",
        "principal_paid": MONEY,
        "interest_paid": MONEY,
        "excess": MONEY,
        "charges_paid": MONEY,
        "posted_at": "timestamp_ntz",
    },
    "hybrid_events": {
        "contract_id": "string",
        "run_date": "date",
        "event_type": "string",
        "payment_mode": "string",
        "narration": "string",
        "event_date": "string",
        "amount": MONEY,
        "posted_at": "timestamp_ntz",
    },
    "ots_normal": {"transaction_id": "string"},
    "ots_hybrid": {"narration": "string"},
    "cih_notices": {
        "contract_id": "string",
        "run_date": "date",
        "cih_flag": "string",
        "cih_amt": "string",
        "loan_account_id": "bigint",
        "notice_amount": MONEY,
        "payment_mode": "string",
        "transaction_id": "string",
        "transaction_date": "date",
        "mail_from": "string",
    },
    "cih_removals": {
        "contract_id": "string",
        "date_of_request": "string",
        "cih_flag": "string",
        "cih_amt": "string",
        "cih_date": "string",
        "not_to_take": "string",
        "manual_cih_reso": "string",
    },
    "manual_overrides": {
        "contract_id": "string",
        "sheet": "string",
        "override_date": "string",
    },
    "bounces": {"contract_id": "string", "run_date": "date", "drr_status": "string"},
    "feed_files": {
        "file_id": "bigint",
        "run_date": "date",
        "feed": "string",
        "file_path": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
