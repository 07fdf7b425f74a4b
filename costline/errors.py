"""Exceptions that abort a job before it publishes any output, and a non-fatal warning."""

from collections.abc import Mapping


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is missing or was only partially written."""


class ValidationError(ValueError):
    """Raised when a dataset fails validation before publishing."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = ", ".join(
            f"{rule} ({count} rows)" for rule, count in self.violations.items()
        )
        super().__init__(f"not published, because these rules are broken: {details}")


class ConvergenceWarning(RuntimeWarning):
    """Issued when model fitting stops before convergence."""
