"""Lender-specific configuration for the collection rules."""

from dataclasses import dataclass
from datetime import date

# Business date used by single-day jobs when the caller does not specify one.
DEFAULT_RUN_DATE = date(2024, 6, 24)


@dataclass(frozen=True)
class Policy:
    """Labels, match strings and thresholds; use ``dataclasses.replace`` to override values."""

    # These values must match the loan system exactly. The trailing no-break space in the
    # co-lending pool is intentional: a plain "80:20" is a different pool.
    own_pool: str = "LK"
    colending_pool: str = "80:20\N{NO-BREAK SPACE}"
    deep_labels: tuple[str, ...] = ("G=180+", "H=OTR")
    early_risk_label: str = "A=1-7"
    add_bounce_status: str = "add in drr"
    transfer_mode: str = "BT TRANSFER CASE"
    relief_wording: str = "Ex-gratia Interest Relief Fund"
    suspense_contract: str = "CL0000000098"

    # A deeply delinquent loan with an opening DPD above deep_after_days is resolved only
    # if its projected month-end DPD is below deep_cutoff_days.
    deep_after_days: int = 180
    deep_cutoff_days: int = 90

    # Cash reported by a branch should be posted within this many days.
    cash_posting_days: int = 7

    # Strings treated as null, such as "NA", and fallback Spark datetime patterns, such as
    # "dd-MMM-yyyy", which are tried in order when the standard formats fail to parse a date.
    null_tokens: tuple[str, ...] = ()
    date_formats: tuple[str, ...] = ()

    @property
    def pools(self) -> tuple[str, str]:
        """The funding pools included in the loan book."""
        return (self.own_pool, self.colending_pool)


STANDARD_POLICY = Policy()

# Adds the null tokens and fallback date formats used in branch uploads.
BRANCH_UPLOAD_POLICY = Policy(
    null_tokens=("NA", "N/A", "#N/A", "NULL", "NaN", "nan"),
    date_formats=("dd/MM/yyyy", "dd-MMM-yyyy", "yyyy-MM-dd'T'HH:mm:ss"),
)
