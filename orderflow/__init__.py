"""Order ingestion and fulfilment on Apache Spark.

The library loads marketplace order feeds, validates and normalises them into
customer, product, order, item and stock tables, prices every order, and
allocates limited stock to orders all-or-nothing in a chosen priority.  Every
step is a function from DataFrames to DataFrames, so Catalyst plans the whole
job and the work spreads over the cluster.
"""

__version__ = "0.1.0"
