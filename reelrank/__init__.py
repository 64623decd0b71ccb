"""reelrank: rank rated catalogues (best movies per genre) with Spark DataFrames.

Modules:

* ``reelrank.functions`` - column expressions: title/year split, genre tokens,
  half-up rounding, CSV field handling.
* ``reelrank.sources`` - table readers, CSV/Parquet conversion, raw line parsing,
  JDBC reads.
* ``reelrank.operators`` - DataFrame -> DataFrame building blocks: rating totals,
  catalogue cleaning, per-group ranking, sketches, quality checks.
* ``reelrank.plans`` - the end-to-end jobs (ranking, mart, reports, corrections).
* ``reelrank.streaming`` - Structured Streaming versions of the loading jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so that a change made in a session reaches
    Spark's Python workers. Models that are broadcast still need the package installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
