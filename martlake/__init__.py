"""martlake: sales, customer, product and workforce analytics on Spark.

Every report is a function from DataFrames to a lazy DataFrame, built only from
Spark's own relational operators so that Catalyst prunes, pushes down and
plans the work.  ``martlake.plans`` holds the reports and load jobs,
``martlake.operators`` the reusable building blocks (current versions, as-of
lookups, hierarchy walks, connected components), ``martlake.functions`` the
column expressions (money, names, dates), ``martlake.sources`` the typed table
readers and ``martlake.streaming`` the Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
