"""Incrementally update warehouse tables from Structured Streaming sources.

Ledger rows can arrive arbitrarily late, so a watermark can't bound the state store. The warehouse
tables serve as the state instead: each micro-batch writes rows only for the affected keys.
"""
