"""Exceptions raised by the library. Each defines the SQLSTATE recorded in the audit trail."""


class LedgerError(Exception):
    """Base class for the library's exceptions."""

    sql_state = "XX000"


class UnknownTableError(LedgerError):
    """The requested table does not exist in the warehouse."""

    sql_state = "42P01"


class DeliveryRejectedError(LedgerError):
    """A strict load found invalid rows or conflicting keys; `findings` has the counts per table."""

    sql_state = "23000"

    def __init__(self, message: str, findings: list):
        super().__init__(message)
        self.findings = findings


class IncompleteDeliveryError(LedgerError):
    """A delivery is missing an extract, header or column; `statuses` has each table's status."""

    sql_state = "58P01"

    def __init__(self, message: str, statuses: dict[str, str]):
        super().__init__(message)
        self.statuses = statuses


class FilesRejectedError(LedgerError):
    """An import rejected entire files. They are listed in the quarantine table."""

    sql_state = "22P04"


class MartsNotBuiltError(LedgerError):
    """A report was requested for a period for which the daily marts have not been built."""

    sql_state = "55000"
