"""Batch jobs. Each reads a single warehouse snapshot and commits its results atomically."""
