"""Batch jobs: each reads from paths, validates its input and writes named tables to an output directory."""
