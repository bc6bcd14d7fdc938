"""Data quality checks for raw feed deliveries, typed tables and cross-feed reconciliation."""
