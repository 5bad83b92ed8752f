"""Named jobs and reports, grouped by area. Plans wire together inputs, operators and the lake.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write
also accept ``lake_root``; if omitted, output goes to a new scratch lake in the shared checkpoint
directory. Other options are keyword arguments, exposed as CLI flags.

A ``.sql`` file next to a plan holds the equivalent DuckDB query; the tests compare their results.
"""
