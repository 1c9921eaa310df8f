"""A song-play warehouse on Spark: from raw JSON deliveries to a star schema and its reports."""

__version__ = "0.1.0"
