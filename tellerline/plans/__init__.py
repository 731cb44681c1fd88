"""Idempotent batch jobs that compose operators to keep the warehouse tables up to date."""
