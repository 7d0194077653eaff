"""Lightweight models trained on warehouse data.

Spark aggregates the data into a bounded set of exact counts and sums, and parameters are fitted on those aggregates.
Training is therefore deterministic regardless of how the input is partitioned.
"""
