"""pluvium: keyed rain-gauge and weather time series on Spark.

The package turns landed rain-gauge readings and hourly weather into clean
10-minute series, dense enriched series, hourly features, fixed-length
training windows and forecasts, as DataFrame jobs that run over any number
of cities.

Layout:

* ``functions``  column-level helpers (text parsing, calendar encodings)
* ``sources``    table reads, paged API captures, landed tables and exports
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      complete jobs over a folder of tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
