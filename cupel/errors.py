"""Exceptions raised when a job's input or output is invalid."""


class CupelError(Exception):
    """Base class for all errors that this library raises explicitly."""


class EmptySourceError(CupelError):
    """A load found no valid records and left the target table unchanged."""


class InvalidInputError(CupelError):
    """The input contains invalid data and quarantine is disabled."""


class SchemaChangeError(CupelError):
    """A write would change the columns of a table with a fixed schema."""


class MissingColumnError(CupelError):
    """An input is missing a required column."""


class UnsupportedFileError(CupelError, ValueError):
    """A file's extension does not match a supported format."""


class UnsupportedStorageError(CupelError, ValueError):
    """The requested table format or catalog is not supported."""


class ReconciliationError(CupelError):
    """A table does not reconcile with its source rows."""


class ValidationError(CupelError):
    """A table failed a validation check. ``failure`` is ``missing``, ``empty`` or ``above_bronze``."""

    def __init__(
        self, table: str, failure: str, row_count: int | None, checks_passed: int
    ):
        count_suffix = "" if row_count is None else f" ({row_count} rows)"
        super().__init__(f"validation of table {table} failed: {failure}{count_suffix}")
        self.table = table
        self.failure = failure
        self.row_count = row_count
        self.checks_passed = checks_passed


class StepFailedError(CupelError):
    """A job step exhausted its retries. The last attempt's error is chained as the cause."""

    def __init__(self, step: str, attempts: int):
        super().__init__(f"step {step} failed after {attempts} attempts")
        self.step = step
        self.attempts = attempts
