"""tillroll: a retail sales mart built on Spark.

Order lines and sales targets arrive as delivered files.  The library loads
them into keyed raw tables (latest delivery wins), cleans and enriches them,
builds a star schema (calendar, customer, product and order dimensions around
a sales fact), checks it, and reports monthly performance, product rankings
and customer recency and value.

Every transform is a function from DataFrames to a DataFrame built from
Spark SQL expressions, so Catalyst plans it and nothing runs row by row in
Python.
"""

__version__ = "0.1.0"
