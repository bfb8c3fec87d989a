"""Row-level expressions.

These functions take Spark SQL expression strings, usually plain column names, and return an
expression string for ``selectExpr``, ``where`` or ``F.expr``. The results compile to native
Catalyst expressions. A string needs one JVM call, whereas a ``Column`` tree needs several per node,
which for these wide tables would add seconds before a job starts.
"""
