"""Idempotent batch jobs. Each job commits once, on completion."""
