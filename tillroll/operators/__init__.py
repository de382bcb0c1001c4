"""DataFrame operators of the mart, one module per stage.

- ``load``: keyed raw tables from delivered rows (latest delivery wins), upserts,
  the high-water filter and schema guards.
- ``clean``: text normalization, validity, delays, line economics and flags.
- ``calendar``: the date spine and calendar attributes.
- ``dimensions``: customer, product and order dimensions.
- ``fact``: target lookup, the sales fact and the star join.
- ``reports``: monthly, product and customer reports.
- ``quality``: the declared not-null, unique and relationship checks.
- ``audit``: rejected lines, per-file load audit, reconciliation and
  change detection.
"""
