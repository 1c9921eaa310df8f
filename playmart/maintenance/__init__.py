"""Incremental maintenance of keyed tables by merging incoming batches instead of rebuilding."""
