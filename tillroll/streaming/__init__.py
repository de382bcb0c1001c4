"""Structured Streaming jobs.

- :mod:`tillroll.streaming.file_load`: load newly arriving delivery files
  into the keyed raw tables, each file once, surviving restarts.
- :mod:`tillroll.streaming.monthly_totals`: keep monthly revenue per category
  current as files stream in, a corrected line replacing its earlier version.
"""
