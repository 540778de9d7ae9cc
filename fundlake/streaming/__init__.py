"""Streaming jobs that incrementally ingest files added since the last run and update stored tables.

Rerun a job with the same ``out_dir`` to resume it. Out-of-order, late and duplicate rows are supported.
"""
