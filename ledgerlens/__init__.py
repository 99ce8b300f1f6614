"""ledgerlens: product and market analysis jobs on Spark DataFrames.

The library is a set of plain functions that take and return Spark
DataFrames (or Columns), so they compose with ``DataFrame.transform`` and
stay lazy: Catalyst sees one plan per report and prunes, pushes down and
fuses it as a whole.

Subpackages:

* ``sources``   -- explicit table schemas, readers and table writers.
* ``functions`` -- column-level helpers (text keys, dates, rounding, bands)
                   and distribution tails for test statistics.
* ``operators`` -- reusable table operators: cleaning, joins, aggregates,
                   exact distributed quantiles, windows, ranking, sets,
                   profiling, outlier trimming and statistical tests.
* ``plans``     -- the analyses themselves (ticket sales, experiments,
                   property listings, game store, food venues, start-ups).
* ``streaming`` -- incremental loading of session files.
"""

__version__ = "0.1.0"
