"""Reusable DataFrame transformations.

They expect missing measures to be null. Table reads already ensure this; pass data from any other
source through :func:`idlewatt.operators.filters.replace_nan_with_null` first.
"""
