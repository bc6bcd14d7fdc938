"""Outage episodes and reliability metrics for units and plants.

Unlike the dashboard, these reports use calendar days: rows are first deduplicated per key and day
by taking the maximum of each measure, and a missing day ends a run of consecutive days.
"""
