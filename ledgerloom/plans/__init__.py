"""Warehouse jobs. Each reads stored tables, publishes its result atomically and is audited."""
