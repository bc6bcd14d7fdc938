"""Dashboard reports at the plant, unit and national level.

Inputs are not deduplicated: each row counts as one day, including duplicate and revised rows.
"""
