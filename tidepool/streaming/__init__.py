"""Structured Streaming jobs: per-batch word counts with guarded saves and dead letters, running
totals kept in state, an idempotent topic archive and event-time windows with a watermark."""
