"""The ETL pipeline: compact raw files, load staging tables, and build the star schema."""
