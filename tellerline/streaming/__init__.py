"""Structured Streaming jobs that reuse the batch operators, never drop late data and are idempotent on replay."""
