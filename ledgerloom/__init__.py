"""A bank ledger warehouse on Spark that builds daily marts and trial balances from extracts."""

from ledgerloom.functions.accounts import Conventions
from ledgerloom.marts.books import Books, StoredBooks
from ledgerloom.periods import Period
from ledgerloom.session import build_session
from ledgerloom.sources.scratch import staging_scope
from ledgerloom.sources.table_folder import TableFolder
from ledgerloom.sources.warehouse import Warehouse

__all__ = [
    "Books",
    "Conventions",
    "Period",
    "StoredBooks",
    "TableFolder",
    "Warehouse",
    "build_session",
    "staging_scope",
]
