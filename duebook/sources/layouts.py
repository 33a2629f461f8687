"""File layouts for each feed: extensions, sheet names and headers."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto

from duebook.functions.numbers import MONEY
from duebook.operators.adjustments import REMOVAL_SHEET, RESOLVE_SHEET, UNRESOLVE_SHEET
from duebook.sources.decoding import SheetRequest
from duebook.sources.schemas import TABLE_SCHEMAS, Schema

SHEET_TIMESTAMP_TYPE = "timestamp_ntz"


class HeaderMatch(Enum):
    """How strictly a file's headers must match the expected headers."""

    EXACT = auto()
    ANY_CASE = auto()
    SNAKE_CASE = auto()


@dataclass(frozen=True)
class Layout:
    """The schema and parsing rules for one table in a file.

    ``headers`` maps each required header to its column name, and ``types`` gives each column's
    type at load time. In a workbook, the table is read from the sheet named ``sheet`` or, if that
    is unset, the first sheet whose name starts with ``sheet_prefix``.

    ``vital`` lists the critical columns, where coercing an invalid value to null would mark an
    overdue loan as resolved or drop a payment or override. ``read_later`` gives the target types
    of string columns that the business rules parse downstream. ``hand_kept`` marks a manually
    maintained sheet, where null tokens do not apply and values are taken literally.
    """

    headers: Mapping[str, str]
    types: Schema
    sheet: str | None = None
    sheet_prefix: str = ""
    match: HeaderMatch = HeaderMatch.ANY_CASE
    vital: tuple[str, ...] = ()
    read_later: Schema = field(default_factory=dict)
    hand_kept: bool = False

    @property
    def schema(self) -> Schema:
        """The names and types of the columns read from the file."""
        return {name: self.types[name] for name in self.headers.values()}

    @property
    def forms(self) -> Schema:
        """The target types of columns parsed as numbers or dates, at load time or downstream."""
        types = {**self.schema, **self.read_later}
        return {name: dtype for name, dtype in types.items() if dtype != "string"}

    @property
    def request(self) -> SheetRequest:
        """This layout as a :class:`SheetRequest` for the file decoder."""
        return SheetRequest(
            (
                re.escape(self.sheet)
                if self.sheet
                else re.escape(self.sheet_prefix) + ".*"
            ),
            list(self.headers),
            fold_case=self.match is not HeaderMatch.EXACT,
            fold_spaces=self.match is HeaderMatch.SNAKE_CASE,
        )

    def read_at_once(self) -> "Layout":
        """Return a copy of this layout that parses its ``read_later`` columns at load time."""
        return replace(self, types={**self.types, **self.read_later})


@dataclass(frozen=True)
class Feed:
    """The allowed file extensions and required tables for a feed's uploads."""

    suffixes: tuple[str, ...]
    layouts: tuple[Layout, ...]


# Headers and sheet names exactly as the source systems write them, misspellings included.
PRIOR_REPORT = Layout(
    {
        "CL Contract ID": "contract_id",
        "Opn DPD": "opn_dpd",
        "Current POS": "current_pos",
        "Opn POS": "opn_pos",
        "EMI": "emi",
        "Installment Date": "installment_date",
        "Coll Cat": "coll_cat",
        "Colend Ratio": "colend_ratio",
        "Risk Cat": "risk_cat",
        "CIH (Y/N)": "cih_flag",
        "CIH Date": "cih_date",
        "CIHAmt": "cih_amt",
        "Bounced Date": "bounced_date",
    },
    TABLE_SCHEMAS["prior_report"],
    sheet="DATA",
    read_later={"cih_date": "date", "bounced_date": "date"},
)
PAR_LINES = Layout(
    {
        "CL Contract ID": "contract_id",
        "Total Late Days": "total_late_days",
        "Installment Amount": "installment_amount",
        "Instalment Due Date": "instalment_due_date",
        "Ageing of Days": "ageing_of_days",
        "Ageing for PAR": "ageing_for_par",
    },
    TABLE_SCHEMAS["par_lines"],
    vital=("total_late_days",),
)
PAYMENTS = Layout(
    {
        "Transaction ID": "transaction_id",
        "Contract ID": "contract_id",
        "Payment Mode": "payment_mode",
        "Narration": "narration",
        "Payment Date": "payment_date",
        "Reciept Date": "receipt_date",
        "Principal Paid": "principal_paid",
        "Interest Paid": "interest_paid",
        "Excess": "excess",
        "Charges Paid": "charges_paid",
    },
    TABLE_SCHEMAS["payments"],
    sheet_prefix="TransactionAllocation",
    vital=("payment_date",),
    read_later={"receipt_date": "date"},
)
HYBRID_EVENTS = Layout(
    {
        "Contract_ID": "contract_id",
        "Event_Type": "event_type",
        "Payment_Mode": "payment_mode",
        "Narration": "narration",
        "Event_Date": "event_date",
        "Amount": "amount",
    },
    TABLE_SCHEMAS["hybrid_events"],
    read_later={"event_date": "date"},
)
CIH_NOTICES = Layout(
    {
        "CL Contract ID": "contract_id",
        "CIH Tag": "cih_flag",
        "Totl CIH/Collx Month": "cih_amt",
    },
    TABLE_SCHEMAS["cih_notices"],
    sheet="CIH",
    match=HeaderMatch.SNAKE_CASE,
    read_later={"cih_amt": MONEY},
)
BOUNCES = Layout(
    {"Loan_ID": "contract_id", "DRR Status": "drr_status"},
    TABLE_SCHEMAS["bounces"],
    sheet="Sheet1",
)
OTS_NORMAL = Layout(
    {"Transaction ID": "transaction_id"},
    TABLE_SCHEMAS["ots_normal"],
    sheet="old payment-Normal pool",
)
OTS_HYBRID = Layout(
    {"Narration": "narration"}, TABLE_SCHEMAS["ots_hybrid"], sheet="old payment-HYBD"
)
MANUAL_OVERRIDES = Layout(
    {"lender_id": "contract_id", "date": "override_date"},
    TABLE_SCHEMAS["manual_overrides"],
    match=HeaderMatch.EXACT,
    vital=("override_date",),
    read_later={"override_date": SHEET_TIMESTAMP_TYPE},
    hand_kept=True,
)
CIH_REMOVALS = Layout(
    {
        "lender_id": "contract_id",
        "cih_tag": "cih_flag",
        "cih_amount": "cih_amt",
        "cih_date": "cih_date",
    },
    TABLE_SCHEMAS["cih_removals"],
    match=HeaderMatch.EXACT,
    vital=("cih_date",),
    read_later={"cih_amt": MONEY, "cih_date": SHEET_TIMESTAMP_TYPE},
    hand_kept=True,
)

# Branch uploads by feed name. Dates and amounts are parsed at load time, except in the control
# sheets, whose values are kept as entered.
UPLOAD_FEEDS: Mapping[str, Feed] = {
    "prior": Feed(("csv", "parquet", "xlsx"), (PRIOR_REPORT.read_at_once(),)),
    "par": Feed(("xlsx",), (PAR_LINES,)),
    "payments": Feed(("xlsx",), (PAYMENTS.read_at_once(),)),
    "hybrid": Feed(("csv",), (HYBRID_EVENTS.read_at_once(),)),
    "cih": Feed(("xlsx",), (CIH_NOTICES.read_at_once(),)),
    "bounce": Feed(("xlsx",), (BOUNCES,)),
    "ots": Feed(("xlsx",), (OTS_NORMAL, OTS_HYBRID)),
    RESOLVE_SHEET: Feed(("csv",), (MANUAL_OVERRIDES,)),
    UNRESOLVE_SHEET: Feed(("csv",), (MANUAL_OVERRIDES,)),
    REMOVAL_SHEET: Feed(("csv",), (CIH_REMOVALS,)),
}
# Control sheets are optional; every other feed is required for a run.
REQUIRED_FEEDS = ("bounce", "cih", "hybrid", "ots", "par", "payments", "prior")
