"""The three mart reports and the queries built from their parts.

Each report is one Spark SQL statement over the fact and its dimensions,
kept in a ``.sql`` file beside this module.  The same text runs in two ways:
over DataFrames (``spark.sql`` with the frames bound to its placeholders) and
as a persistent view over the gold tables, evaluated on every read.
"""
