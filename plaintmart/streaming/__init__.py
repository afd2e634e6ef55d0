"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

Each ``start_*`` function returns a running query that is checkpointed in the warehouse. Batch
writes are idempotent, so results are independent of arrival order, batch boundaries and restarts.
"""
