"""History and duration of each loan's cash-in-hand flag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.conditions import holds
from duebook.functions.dates import days_between
from duebook.functions.text import says_yes
from duebook.operators.adjustments import filter_override_window, prepare_cih
from duebook.operators.columns import union_feeds
from duebook.operators.runs import LOAN_KEY, get_run_dates, run_number
from duebook.sources.tables import read_tables


def replay_cash_flag(
    prior: DataFrame, notices: DataFrame, removals: DataFrame
) -> DataFrame:
    """Compute each contract's flag per run as if every run started from the previous result.

    A run either sets the flag or leaves it unchanged, so a single forward-fill window computes
    the flag for all runs without iterating over them.
    """
    run_dates = get_run_dates(prior)
    sources = {
        "reported": prior,
        "noticed": prepare_cih(notices),
        "removed": filter_override_window(removals, "cih_date", run_dates),
    }
    flag_dfs = [
        df.select(*LOAN_KEY, says_yes("cih_flag").alias(name))
        for name, df in sources.items()
    ]
    run_window = Window.partitionBy("contract_id").orderBy("run_date")
    carried = F.col("carried")
    holds_cash = F.col("holds_cash")
    flag_update = F.coalesce("removed", "noticed", F.when(~carried, F.col("reported")))
    newly_flagged = holds_cash & ~(carried & F.lag(holds_cash).over(run_window))
    return (
        union_feeds(*flag_dfs)
        .groupBy(*LOAN_KEY)
        .agg(*[F.bool_or(name).alias(name) for name in sources])
        .dropna(subset=["contract_id", "reported"])
        .withColumn("run_no", run_number(run_dates))
        .withColumn(
            "carried", holds(F.lag("run_no").over(run_window) == F.col("run_no") - 1)
        )
        .withColumn(
            "holds_cash", F.last(flag_update, ignorenulls=True).over(run_window)
        )
        .withColumn("raised_on", F.when(newly_flagged, F.col("run_date")))
        .withColumn(
            "held_since", F.when(holds_cash, F.max("raised_on").over(run_window))
        )
        .select(*LOAN_KEY, "holds_cash", "held_since")
        .withColumn("days_held", days_between("run_date", "held_since"))
    )


def cash_state_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the cash-in-hand flag across runs to show how long loans stay flagged."""
    tables = read_tables(spark, data_dir, "prior_report", "cih_notices", "cih_removals")
    return replay_cash_flag(*tables)
