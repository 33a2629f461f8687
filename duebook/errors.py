"""Exceptions raised when a job's input fails validation."""

from collections.abc import Sequence


class InputError(ValueError):
    """The input is invalid and must be fixed upstream."""


class MissingColumnsError(InputError):
    """A table or file is missing required columns."""

    def __init__(
        self, missing: Sequence[str], found: Sequence[str], file: str | None = None
    ):
        location = f" in {file}" if file else ""
        super().__init__(
            f"missing required columns {list(missing)}{location}; found {list(found)}"
        )
        self.missing = list(missing)


class ManifestError(InputError):
    """The manifest does not list a complete set of inputs for a run date."""


class UnknownSuffixError(InputError):
    """No reader supports the path's file extension."""


class UnreadableDatesError(InputError):
    """Strict validation found unparseable dates."""
