"""Row-level expressions.

Most take and return Spark SQL strings, so they compose inside ``selectExpr``, ``where`` and ``aliased_columns``.
"""
