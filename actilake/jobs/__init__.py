"""Runnable jobs: each takes a Spark session and the folder holding the named tables, and
returns the job's result as a lazy DataFrame. Jobs that write (imports, partitions, models,
snapshots, streams) write under the session's shared checkpoint folder."""
