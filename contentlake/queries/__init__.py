"""Ready-to-run queries: each function takes (spark, tables_folder) and returns a DataFrame.

``tables_folder`` holds the stored Parquet tables of the workloads, one
``<name>.parquet`` per table. These functions only read the tables and wire the plan
functions of :mod:`contentlake.plans` together with their default parameters.
"""
