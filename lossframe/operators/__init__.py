"""Reusable DataFrame operators: snapshots, ledger windows, joins, rule tables."""
