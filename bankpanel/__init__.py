"""Bank balance-sheet panel analytics on Spark.

The package turns quarterly bank filings into published time series
(leverage and cash liquidity for banks and their holding companies, and
size-quartile leverage), and profiles those series.  Every operator is a
plain function from DataFrames to DataFrames, so it composes with
``DataFrame.transform`` and leaves planning to Catalyst.

Layout:

* ``functions`` - column expressions (NaN handling, ratios, code normalisation).
* ``sources`` - readers and writers (Parquet, Stata, nanosecond panels,
  committed outputs).
* ``operators`` - reusable DataFrame operators (cleaning, consolidation,
  ordering, cohorts, statistics, forecasting).
* ``plans`` - the published datasets and the jobs that read tables from a
  folder and run them.
* ``streaming`` - incremental versions of the jobs over arriving files.
"""

__version__ = "0.1.0"
