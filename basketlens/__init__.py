"""basketlens: customer and sales analytics as Spark DataFrame operators.

The package turns raw order data (weekly spreadsheet exports, workbook
files, a live order event feed and customer accounts) into the tables a
customer-analytics team reads: cohort lifetime revenue, activity after
joining, purchase frequency and intervals, repeat rates, discount tests,
customer segments, monthly trends and per-key forecasts.

Layout:

* ``sources``    readers, schema checks and the order cleaning job
* ``functions``  column expressions and small numeric helpers
* ``operators``  ``DataFrame -> DataFrame`` analyses
* ``streaming``  Structured Streaming jobs over the order event feed
* ``plans``      jobs over a folder of tables, one per published result
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    # Functions of this package that run inside Python workers (pandas UDFs,
    # grouped maps) are shipped by value, so executors need not have the
    # package installed or on their path.
    from pyspark import cloudpickle
    import sys
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
