"""Runnable jobs: each reads the tables of a data folder and returns a DataFrame.

Every job is a function ``job(spark, folder, **params)``; parameters default to
values that exist at every scale of the bundled tables (the shared hot site,
meter and demand point) or are picked from the data by a small lookup.
"""
