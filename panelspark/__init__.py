"""panelspark: outbreak panel analytics on Apache Spark.

The library reads daily outbreak report files (whose headers drift over time),
wide per-day time series, a place lookup and mobility indicators, and turns
them into rankings, daily totals, trend series, rank correlations, regression
models and forecasts.  Every operator takes and returns Spark DataFrames and is
written with built-in Spark SQL functions so that Catalyst and whole-stage
codegen plan the work; nothing is collected to the driver except small
metadata (file headers, model parameters).

Sub-packages:

* ``sources``   -- readers for the tables and raw CSV report folders, sinks.
* ``functions`` -- column expressions (update-time parsing, grid snapping, ...).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- the named analyses, each a function of (spark, data_dir).
* ``streaming`` -- incremental and streaming versions of the report jobs.
"""

__version__ = "0.1.0"
