"""Pure Python reference implementations of jobs that cannot be expressed in SQL, for verifying results on small tables.

Each function takes a `LazyTables` and yields the job's rows as tuples.
"""
