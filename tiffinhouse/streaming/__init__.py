"""Structured Streaming jobs that keep tables up to date.

Each job takes streaming DataFrames and returns a `DataStreamWriter`; the caller sets a trigger
and starts it. Corrections can arrive weeks late and must still be applied, so watermarks cannot
be used to evict state. State is therefore stored in warehouse tables rather than executor memory,
and every write is an idempotent merge by key, so replaying a micro-batch is safe.
"""
