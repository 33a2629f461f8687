"""Parse text cells as numbers and dates, and handle unparseable values.

The same rules apply to branch uploads and to files listed in the manifest. All rules are
column expressions, so validating a feed does not require a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.conditions import first_match
from duebook.functions.dates import parse_formatted, parse_mixed_date, parse_timestamp
from duebook.functions.numbers import MONEY, to_number, to_whole_days
from duebook.functions.text import empty_to_null
from duebook.policy import Policy
from duebook.sources.layouts import SHEET_TIMESTAMP_TYPE, Layout

MISSING = "missing"
RECOVERED = "recovered"
QUARANTINED = "quarantined"
NULLED = "nulled"

_CELL_PARSERS = {
    "int": to_whole_days,
    MONEY: to_number,
    "date": parse_mixed_date,
    SHEET_TIMESTAMP_TYPE: parse_timestamp,
}


def parse_cell(text: Column, dtype: str) -> Column:
    """Parse a text cell as ``dtype``, returning null if parsing fails."""
    return text if dtype == "string" else _CELL_PARSERS[dtype](text)


@dataclass(frozen=True)
class CellValidator:
    """Validates rows that store the ``layout`` columns as strings in a struct named ``raw``."""

    layout: Layout
    policy: Policy

    def cleaned(self, name: str) -> Column:
        """Return a cell's text, converting null tokens to null and normalizing recovered dates."""
        text = F.coalesce(self._recovered(name).cast("string"), _raw_cell(name))
        return F.when(~self._is_token(name), text)

    def outcome(self, name: str) -> Column:
        """Classify a number or date that fails standard parsing; null if it is valid or empty."""
        return first_match(
            [
                (empty_to_null(_raw_cell(name)).isNull(), None),
                (self._is_token(name), MISSING),
                (self._is_readable(name), None),
                (self._recovered(name).isNotNull(), RECOVERED),
            ],
            QUARANTINED if name in self.layout.vital else NULLED,
        )

    def reason(self) -> Column:
        """Return the row's quarantine reason, or null if the row is valid."""
        reasons = [
            F.when(self.outcome(name) == QUARANTINED, self.complaint(name))
            for name in self.layout.vital
        ]
        return F.coalesce(*reasons, F.lit(None).cast("string"))

    def complaint(self, name: str) -> Column:
        """Build a parse error message containing the column name and raw value."""
        return F.concat(F.lit(f"unreadable {name}: "), _raw_cell(name))

    def unreadable_cells(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return one row per cell with a non-null :meth:`outcome`, including its ``id_columns``."""
        cell_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                _raw_cell(name).alias("raw_value"),
                self.outcome(name).alias("outcome"),
            )
            for name in self.layout.forms
        ]
        flagged_cells = df.select(*id_columns, F.inline(F.array(*cell_structs))).dropna(
            subset=["outcome"]
        )
        recovered_date = self._in_further_format(F.col("raw_value")).cast("date")
        return flagged_cells.withColumn(
            "recovered_date", F.when(F.col("outcome") == RECOVERED, recovered_date)
        )

    def usable_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with no quarantined cells."""
        return df.filter(self.reason().isNull())

    def quarantined_rows(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return each invalid row once, with its ``contract_id``, ``reason`` and raw ``cells``."""
        column_names = list(self.layout.schema)
        return df.select(
            *id_columns,
            empty_to_null(self.cleaned("contract_id")).alias("contract_id"),
            self.reason().alias("reason"),
            F.map_from_arrays(
                F.lit(column_names), F.array(*map(_raw_cell, column_names))
            ).alias("cells"),
        ).dropna(subset=["reason"])

    def _is_token(self, name: str) -> Column:
        null_tokens = () if self.layout.hand_kept else self.policy.null_tokens
        return _raw_cell(name).isin(*null_tokens) if null_tokens else F.lit(False)

    def _is_readable(self, name: str) -> Column:
        return parse_cell(_raw_cell(name), self.layout.forms[name]).isNotNull()

    def _recovered(self, name: str) -> Column:
        if self.policy.date_formats and self.layout.forms.get(name) in (
            "date",
            SHEET_TIMESTAMP_TYPE,
        ):
            return F.when(
                ~self._is_readable(name), self._in_further_format(_raw_cell(name))
            )
        return F.lit(None).cast(SHEET_TIMESTAMP_TYPE)

    def _in_further_format(self, text: Column) -> Column:
        if not self.policy.date_formats:
            return F.lit(None).cast(SHEET_TIMESTAMP_TYPE)
        timestamp = parse_formatted(text, self.policy.date_formats)
        return F.when(F.year(timestamp).between(1, 9999), timestamp)


def _raw_cell(name: str) -> Column:
    return F.col("raw")[name]
