"""Job entry points: each takes (spark, tables_dir), reads the landed tables of that
folder and returns the job's result as a DataFrame. Jobs that write take their
output location from the session's shared checkpoint folder."""
