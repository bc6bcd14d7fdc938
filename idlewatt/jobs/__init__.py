"""Batch jobs that write data.

Each job takes ``(spark, data_dir)`` and an ``out_dir``. Pass ``out_dir=data_dir`` to update the
warehouse in place, or another directory to write the changes there. Omit ``out_dir`` for a dry run
that writes to a new scratch directory. Jobs return their output as read back from storage, and all
of them are safe to retry after a failure.
"""
