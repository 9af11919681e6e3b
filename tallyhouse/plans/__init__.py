"""Batch jobs that define which layers each stage reads, validates and publishes."""
