"""DataFrame operators for profiling and cleaning tables.

Each operator takes a DataFrame and column names and returns a DataFrame (or
a Column), so operators chain with ``DataFrame.transform``. None of them
collects data rows to the driver or uses a Python UDF; the iterative outlier
removal reads back one row of statistics per round.
"""
