"""Batch jobs: each reads its inputs, chains operators and writes to an output directory."""
