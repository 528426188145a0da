"""Structured Streaming jobs that keep results current as files arrive, and incremental per-file
merges into keyed totals."""
