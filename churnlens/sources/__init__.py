"""Explicit schemas, readers of the raw tables and idempotent sinks."""
