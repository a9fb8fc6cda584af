"""Named jobs: each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` is a folder holding the input tables as `<name>.parquet`. The jobs compose the
operators of `donorlens.operators` over those tables; jobs that write tables write them under
the cluster's shared folder (`spark.checkpoint.dir`) unless a target is given.
"""
