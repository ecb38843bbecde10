"""Ledger reports beyond Form 101, for accounting, treasury and audit."""
