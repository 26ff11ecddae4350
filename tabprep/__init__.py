"""Profiling and cleaning of large, messy survey tables on Apache Spark.

Every operator is a plain function from DataFrame to DataFrame (or to a Column
expression) built from Spark's own expressions, so that Catalyst can prune,
push down and plan it for a cluster. Survey-specific choices live only in
``tabprep.plans``; the operators take column names and values as parameters.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "ml"]
