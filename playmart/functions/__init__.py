"""Shared column expressions for event time, event classification and lossless JSON handling."""
