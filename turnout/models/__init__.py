"""Attendance models and their training data.

Every model implements ``predict(rows, spread_by)``, which adds ``raw_prediction`` and ``probability`` (arrays indexed
by label, 0 or 1) and ``prediction`` to rows that have all features. ``spread_by`` names a column, such as the id,
used to distribute the rows of a very frequent feature pattern across tasks to mitigate skew.
"""
