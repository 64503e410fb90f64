"""Readers and writers: parquet tables, JSON and Zinc grid documents, history stores."""
