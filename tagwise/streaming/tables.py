"""A small table kept as parts with a switchable manifest (per-key state of a stream)."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagwise.sources.history_store import HistoryStore


class KeyedTable(HistoryStore):
    """One row per key, kept as parts that ``reduce`` brings together on reading.

    A batch adds one part of its own size.  When ``max_parts`` have gathered they are
    reduced to one, so the cost of a batch does not follow the size of the table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, reduce: Callable[[DataFrame], DataFrame],
                 max_parts: int = 16):
        super().__init__(spark, root)
        self.schema, self.reduce, self.max_parts = schema, reduce, max_parts

    def read(self) -> DataFrame:
        parts = self.manifest().get("extra", {}).get("parts", [])
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.reduce(self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{p}" for p in parts]))

    def add(self, rows: DataFrame, extra: dict | None = None) -> None:
        """Store ``rows``, reduced, together with ``extra`` in one switch."""
        old = self.manifest()
        meta = old.get("extra", {})
        parts = meta.get("parts", [])
        rows = self.reduce(rows)
        if len(parts) >= self.max_parts:
            rows, parts = self.reduce(self.read().unionByName(rows)), []
        part = f"t-{uuid.uuid4().hex[:16]}"
        rows.write.parquet(f"{self.root}/{part}")
        self._switch({"version": old["version"] + 1, "dates": {},
                      "extra": {**meta, **(extra or {}), "parts": [*parts, part]}})
