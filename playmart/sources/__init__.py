"""Data sources and sinks: raw directory trees, Parquet inputs and warehouse tables."""
