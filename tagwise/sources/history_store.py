"""A history table stored as parquet partitioned by UTC date, with switchable versions.

Layout under the store root::

    v-<token>/date=YYYY-MM-DD/part-*.parquet    data written by one run
    _manifest-<number>.json                     which versions hold each date

Every write goes to a new version folder, then a manifest with the next number is
renamed into place.  Earlier manifests stay where they are, so there is a complete
one at every moment: readers take the highest number and see either the old or the
new table, and a write that stops half way leaves no trace.  Two writers that race
for a number do not both win; the later one fails.

A date can be replaced, or a run can add its rows to what the date holds, which
costs only the new rows.  Old version folders and manifests are left in place for the
owner of the store to expire; the store never deletes data.

Files inside a partition are range-partitioned and sorted by (id, ts), so the
parquet min/max statistics let an id filter skip row groups.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.tags import utc_date
from tagwise.model import HISTORY_COLS

MANIFEST = re.compile(r"_manifest-([0-9]+)\.json")


Settle = Callable[[DataFrame], DataFrame]


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # manifest -----------------------------------------------------------------

    def manifest(self) -> dict:
        """The manifest with the highest number; an empty one before the first write."""
        root = self._Path(self.root)
        numbers = [0]
        if self._fs.exists(root):
            found = (MANIFEST.fullmatch(status.getPath().getName()) for status in self._fs.listStatus(root))
            numbers += [int(match[1]) for match in found if match]
        if max(numbers) == 0:
            return {"version": 0, "dates": {}}
        stream = self._fs.open(self._manifest_path(max(numbers)))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _manifest_path(self, version: int):
        return self._Path(f"{self.root}/_manifest-{version:012d}.json")

    def _switch(self, manifest: dict) -> None:
        """Write the manifest aside, then rename it to its number, which nothing holds yet."""
        tmp = self._Path(f"{self.root}/.manifest.{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        target = self._manifest_path(manifest["version"])
        if self._fs.exists(target) or not self._fs.rename(tmp, target):
            raise OSError(f"another writer changed {self.root}")

    def _dates_in(self, version_dir: str) -> list[str]:
        path = self._Path(f"{self.root}/{version_dir}")
        if not self._fs.exists(path):
            return []
        found = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("date="):
                found.append(name[len("date="):])
        return sorted(found)

    # write --------------------------------------------------------------------

    def _write_version(self, rows: DataFrame, settle: Settle | None = None) -> str:
        """Write ``rows`` to a new version folder, after ``settle`` if given.

        ``settle`` gets the rows with their ``date``, dealt so that all rows of a (date, id, ts)
        are in one partition.  Grouping by these columns there needs no further shuffle.
        """
        version_dir = f"v-{uuid.uuid4().hex[:16]}"
        dealt = rows.withColumn("date", utc_date(F.col("ts"))).repartitionByRange("date", "id", "ts")
        (
            (settle(dealt) if settle else dealt)
            .select(*HISTORY_COLS, "date")
            .sortWithinPartitions("date", "id", "ts")
            .write.partitionBy("date")
            .parquet(f"{self.root}/{version_dir}")
        )
        return version_dir

    def write_all(self, rows: DataFrame, settle: Settle | None = None) -> None:
        """Replace the whole table with ``rows``."""
        version_dir = self._write_version(rows, settle)
        old = self.manifest()
        dates = {d: [version_dir] for d in self._dates_in(version_dir)}
        self._switch({"version": old["version"] + 1, "dates": dates, "extra": old.get("extra", {})})

    def replace_dates(self, rows: DataFrame, dates: Iterable[str | dt.date], extra: dict | None = None,
                      settle: Settle | None = None) -> None:
        """Replace the given dates with ``rows`` (all of whose ts fall on those dates).

        ``extra`` (JSON values) is stored in the same manifest switch, so it
        changes together with the data it describes.
        """
        dates = sorted({str(d) for d in dates})
        old = self.manifest()
        merged = dict(old["dates"])
        if dates:
            version_dir = self._write_version(rows, settle)
            written = set(self._dates_in(version_dir))
            for d in dates:
                if d in written:
                    merged[d] = [version_dir]
                else:
                    merged.pop(d, None)
        meta = {**old.get("extra", {}), **(extra or {})}
        self._switch({"version": old["version"] + 1, "dates": merged, "extra": meta})

    def add_rows(self, rows: DataFrame, extra: dict | None = None, settle: Settle | None = None) -> None:
        """Add ``rows`` to what their dates hold; nothing stored is read or written again."""
        version_dir = self._write_version(rows, settle)
        old = self.manifest()
        dates = dict(old["dates"])
        for d in self._dates_in(version_dir):
            dates[d] = [*dates.get(d, []), version_dir]
        self._switch({"version": old["version"] + 1, "dates": dates, "extra": {**old.get("extra", {}), **(extra or {})}})

    def crowded_dates(self, parts: int) -> list[str]:
        """Dates that more than ``parts`` runs have added to since they were last replaced."""
        return sorted(d for d, versions in self.manifest()["dates"].items() if len(versions) > parts)

    # read ---------------------------------------------------------------------

    def read(self) -> DataFrame:
        """The current table with its ``date`` column (a pruning partition column)."""
        dates = self.manifest()["dates"]
        schema = "id string, ts timestamp, val_bool boolean, val_str string, val_num double, val_na boolean, date date"
        if not dates:
            return self.spark.createDataFrame([], schema)
        by_version: dict[str, list[str]] = {}
        for d, versions in sorted(dates.items()):
            for v in versions:
                by_version.setdefault(v, []).append(d)
        parts = []
        for v, ds in sorted(by_version.items()):
            base = f"{self.root}/{v}"
            parts.append(
                self.spark.read.option("basePath", base)
                .parquet(*[f"{base}/date={d}" for d in ds])
                .select(*HISTORY_COLS, "date")
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def touched_dates(rows: DataFrame) -> list[str]:
    """Distinct UTC dates of ``rows`` (one row per day: bounded by the time span)."""
    return sorted(str(r.d) for r in rows.select(utc_date(F.col("ts")).alias("d")).distinct().collect())
