"""Incremental and streaming jobs: live claim positions, daily decline counts, the
incremental policy export, and merges into the loss triangle and the current claim table.

Every job is restart-safe and never overwrites or deletes: Structured Streaming checkpoints
record committed micro-batches, each micro-batch writes a fresh attempt folder and then an
append-only commit file (a replayed batch commits an identical attempt and readers take
one), and batch merges publish a new table version the same way.
"""
