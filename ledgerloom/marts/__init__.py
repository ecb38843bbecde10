"""DataFrame transformations for the ledger marts: turnover, balances and Form 101."""
