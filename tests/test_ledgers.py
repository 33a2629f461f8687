"""Lasting tables end up the same after stops, repeats and extracts out of order."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from duebook.errors import InputError
from duebook.plans.ledgers import contracts, payments, totals
from duebook.sources.sinks import read_latest_version
from duebook.sources.tables import read_table
from duebook.sources.versioned import VersionedTable
from duebook.statements import render_statement
from tests.support import make_arrow_table, assert_matches_sql, stopped_at, values

APRIL = date(2024, 4, 24)
MAY = date(2024, 5, 24)
JUNE = date(2024, 6, 24)


@pytest.fixture
def extracts(inputs):
    lines = [
        (APRIL, "settled", "A", 1),
        (APRIL, "corrected", "A", 2),
        (APRIL, None, "A", 3),
        (MAY, "corrected", "A", 4),
        (MAY, "split", "A", 5),
        (JUNE, "corrected", None, None),
        (JUNE, "split", "A", 2),
        (JUNE, "split", "B", 3),
        (JUNE, "split", "B", 3),
    ]
    names = ("run_date", "transaction_id", "contract_id", "excess")
    inputs.add("payments", *[dict(zip(names, line)) for line in lines])
    return inputs


@pytest.fixture
def snapshots(inputs):
    rows = [
        (APRIL, "stays", 5, "A=1-30"),
        (MAY, "stays", 40, "A=1-30"),
        (JUNE, "stays", None, "A=1-30"),
        (APRIL, "returns", 0, None),
        (JUNE, "returns", 0, None),
        (JUNE, "returns", 9, None),
        (APRIL, "leaves", 0, "0=CURRENT"),
        (MAY, "leaves", 3, None),
        (MAY, None, 3, None),
    ]
    names = ("run_date", "contract_id", "opn_dpd", "coll_cat")
    inputs.add("prior_report", *[dict(zip(names, row)) for row in rows])
    return inputs


def test_the_payment_ledger_resumes_after_a_stop(spark, extracts, output_dir):
    with stopped_at(str(JUNE)):
        payments.payment_ledger_upsert(spark, extracts.path, output_dir)
    ledger = payments.payment_ledger_upsert(spark, extracts.path, output_dir)
    assert_matches_sql(ledger, extracts.path, render_statement("payment_ledger_upsert"))
    unidentified = read_latest_version(
        spark, f"{output_dir}/quarantine/missing_transaction_id"
    )
    assert values(unidentified, "excess") == [3]


def test_extracts_may_come_twice_and_out_of_order(spark, extracts, output_dir):
    ledger = payments.open_payment_ledger(spark, output_dir)
    for day in (JUNE, APRIL, JUNE, MAY):
        payments.merge_extracts(
            ledger, read_table(spark, extracts.path, "payments", [day])
        )
    assert values(
        ledger.read(), "transaction_id", "first_run_date", "run_date", "excess"
    ) == [
        ("corrected", APRIL, JUNE, None),
        ("settled", APRIL, APRIL, 1),
        ("split", MAY, JUNE, 2),
        ("split", MAY, JUNE, 3),
    ]


def test_an_extract_leaves_untouched_partitions_of_the_ledger_alone(
    spark, extracts, output_dir
):
    before = payments.payment_ledger_upsert(
        spark, extracts.path, output_dir
    ).inputFiles()
    extracts.add("payments", {"run_date": "2024-07-24", "transaction_id": "split"})
    after = payments.payment_ledger_upsert(
        spark, extracts.path, output_dir
    ).inputFiles()
    april_files = {file for file in before if "period=2024-04-01" in file}
    assert april_files and set(before) & set(after) == april_files


def test_the_contract_master_resumes_after_a_stop(spark, snapshots, output_dir):
    with stopped_at(str(MAY), once_written=True):
        contracts.contract_master_upsert(spark, snapshots.path, output_dir)
    master = contracts.contract_master_upsert(spark, snapshots.path, output_dir)
    assert_matches_sql(
        master, snapshots.path, render_statement("contract_master_upsert")
    )
    assert (
        read_latest_version(
            spark, f"{output_dir}/quarantine/missing_contract_id"
        ).count()
        == 1
    )


def test_snapshots_may_come_twice_and_out_of_order(spark, snapshots, output_dir):
    master = VersionedTable(spark, output_dir, contracts.MASTER_SCHEMA)
    for day in (JUNE, APRIL, JUNE, MAY):
        contracts.merge_snapshots(
            master, read_table(spark, snapshots.path, "prior_report", [day])
        )
    assert_matches_sql(
        master.read(), snapshots.path, render_statement("contract_master_upsert")
    )


def test_the_bucket_history_takes_each_new_run_once(spark, snapshots, output_dir):
    contracts.bucket_history_versions(spark, snapshots.path, output_dir)
    for day in ("2024-07-24", "2024-08-24"):
        for loan in ("stays", "leaves", "returns", "enters"):
            snapshots.add(
                "prior_report", {"run_date": day, "contract_id": loan, "coll_cat": None}
            )
    for _ in range(2):
        versions = contracts.bucket_history_versions(spark, snapshots.path, output_dir)
        assert_matches_sql(
            versions, snapshots.path, render_statement("bucket_history_versions")
        )

    history = VersionedTable(
        spark, f"{output_dir}/bucket_history", contracts.HISTORY_SCHEMA
    )
    for day in (APRIL, JUNE):
        contracts.merge_bucket_history(
            history, read_table(spark, snapshots.path, "prior_report", [day])
        )
    assert values(history.read()) == values(versions)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (payments.payment_ledger_upsert, "payments"),
        (contracts.contract_master_upsert, "prior_report"),
        (contracts.bucket_history_versions, "prior_report"),
    ],
)
def test_late_and_corrected_files_give_the_same_table_as_a_fresh_build(
    spark, extracts, snapshots, inputs, output_dir, job, table
):
    def assert_as_if_fresh():
        stored = job(spark, inputs.path, output_dir)
        assert_matches_sql(stored, inputs.path, render_statement(job.__name__))

    late = {
        "transaction_id": "settled",
        "contract_id": "returns",
        "opn_dpd": 99,
        "coll_cat": None,
    }
    assert_as_if_fresh()
    second_file = inputs.add(table, {**late, "run_date": MAY})
    inputs.add(table, {**late, "run_date": "2024-05-01", "contract_id": "stays"})
    assert_as_if_fresh()
    pq.write_table(
        make_arrow_table(table, [{"run_date": MAY, "transaction_id": "other"}]),
        second_file,
    )
    assert_as_if_fresh()


def test_a_table_is_not_rebuilt_without_the_runs_that_it_covers(
    spark, snapshots, output_dir
):
    master = VersionedTable(spark, output_dir, contracts.MASTER_SCHEMA)
    contracts.merge_snapshots(master, read_table(spark, snapshots.path, "prior_report"))
    snapshots.add("prior_report", {"run_date": JUNE})
    with pytest.raises(InputError, match=str(APRIL)):
        contracts.merge_snapshots(
            master, read_table(spark, snapshots.path, "prior_report", [JUNE])
        )


def test_a_totals_refresh_is_atomic_and_logs_each_change_once(
    spark, inputs, output_dir
):
    before = {"same": 1, "raised": 2, "gone": 0}
    after = {"same": 1, "raised": 3, "new": 0}
    for day, paid in (("2024-06-23", before), (JUNE, after)):
        for loan, amount in paid.items():
            inputs.add(
                "payments", {"run_date": day, "contract_id": loan, "excess": amount}
            )
    table = VersionedTable(spark, f"{output_dir}/totals", totals.TOTALS_SCHEMA)

    def refresh():
        return totals.incremental_totals_refresh(spark, inputs.path, output_dir)

    with stopped_at("refresh-000001"):
        refresh()
    assert dict(values(table.read(), "contract_id", "emi_collected")) == before
    assert values(refresh(), "contract_id", "merge_action", "old_emi", "new_emi") == [
        ("gone", "delete", 0, None),
        ("new", "insert", None, 0),
        ("raised", "update", 2, 3),
    ]
    assert values(refresh()) == []
    assert dict(values(table.read(), "contract_id", "emi_collected")) == after
