"""Batch jobs.

Every job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write also take `output_dir`
(see `gaugehouse.sources.warehouse.Warehouse`), and time-dependent jobs take a reference timestamp, `as_of`.
"""
