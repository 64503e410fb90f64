"""Spark jobs over tagged building records and their point history.

Records (sites, equipment, points) are a tall tag table, history is a long table
of typed samples, and commands, write batches and change sets are tables too.
Every job is a DataFrame plan, so Catalyst and adaptive execution pick the
physical strategy.
"""

__version__ = "0.1.0"
