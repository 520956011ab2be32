"""Structured Streaming jobs.

Each job is a ``StreamJob`` that accepts any streaming DataFrame with the required columns. Use ``start`` to run
it indefinitely, or ``catch_up`` to process the available input and stop. The functions that take
``(spark, data_dir)`` replay a stored table through a job, stopping and restarting it between deliveries.
"""
