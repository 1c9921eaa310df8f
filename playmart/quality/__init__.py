"""Data quality checks for raw deliveries, staged events and warehouse tables."""
