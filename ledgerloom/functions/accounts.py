"""SQL expressions for interpreting an account's number, balance-sheet side and currency code."""

from dataclasses import dataclass

from ledgerloom.functions.literals import string_literal

# The side markers are Cyrillic capitals. Their Latin look-alikes are not valid markers.
ASSET = "\N{CYRILLIC CAPITAL LETTER A}"
LIABILITY = "\N{CYRILLIC CAPITAL LETTER PE}"


@dataclass(frozen=True)
class Conventions:
    """Accounting settings that may differ between banks.

    `rouble_codes` identify accounts in the base currency. The first `code_length` characters of an
    account number are its ledger code. With `open_ended`, a version without an end date is valid
    indefinitely; otherwise it is never valid.
    """

    rouble_codes: tuple[str, ...] = ("810", "643")
    code_length: int = 5
    open_ended: bool = False

    def ledger_code(self, account_number: str) -> str:
        return f"substring({account_number}, 1, {self.code_length})"

    def is_rouble(self, currency_code: str) -> str:
        return (
            f"{currency_code} IN ({', '.join(map(string_literal, self.rouble_codes))})"
        )


DEFAULT_CONVENTIONS = Conventions()


def debit_sign(side: str) -> str:
    """Return the sign of a debit's effect on the balance: 1 (asset), -1 (liability), else 0."""
    return f"CASE {side} WHEN '{ASSET}' THEN 1 WHEN '{LIABILITY}' THEN -1 ELSE 0 END"


def signed_change(net_debit: str, sign: str = "debit_sign") -> str:
    """Convert `net_debit` (debits minus credits) to a balance change using the account's sign."""
    return f"CASE {sign} WHEN 1 THEN {net_debit} WHEN -1 THEN -({net_debit}) ELSE 0 END"
