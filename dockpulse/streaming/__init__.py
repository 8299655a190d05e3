"""Structured Streaming jobs: keep the views, alerts and turnover current as
readings arrive, resuming from checkpoints after a stop."""
