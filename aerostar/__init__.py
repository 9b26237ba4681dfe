"""Airline on-time performance warehouse on Spark: clean landed flight files, build and check a star schema,
store it as month-partitioned Parquet, and answer delay and cancellation questions over it."""
