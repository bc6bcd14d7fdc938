"""Data sources and sinks: warehouse tables, landed responses, the live feed and JSON Lines."""
