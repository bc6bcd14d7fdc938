"""Streaming jobs that update tables incrementally as files arrive.

Each takes ``(spark, data_dir)`` and an ``out_dir`` for its tables and checkpoint; restarting with
the same ``out_dir`` resumes from that checkpoint. A job processes all available data and returns
its table, or keeps running if ``every`` sets a trigger interval (such as ``"5 minutes"``).

Corrections can arrive more than a year late, so there are no watermarks and late data is never
dropped. Results are independent of arrival order and batch boundaries, and replaying a batch after
a failure is idempotent. Spark's state store is used only for state that stays small. State that
grows with history is stored in tables, from which each batch reads only the relevant months.
"""
