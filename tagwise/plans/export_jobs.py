"""Export jobs: site record grids and point-day history grids written as text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagwise.plans import params as P
from tagwise.session import checkpoint_root, fresh_dir
from tagwise.sources import export as X
from tagwise.sources.tables import read_table, table_path


def _written(docs: DataFrame, key: Sequence[str], path: str) -> DataFrame:
    """The documents, worked out once, after each has been written as a text file."""
    checkpoint_root(docs.sparkSession)
    docs = docs.checkpoint()
    X.write_documents(docs, key, path)
    return docs


def site_json_grids(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each site's records as one JSON grid document; one text file per site."""
    docs = X.site_json_documents(read_table(spark, folder, "rec_tags"), read_table(spark, folder, "tz_names"))
    return _written(docs, ["site_id"], out_dir or fresh_dir(spark, "json-export"))


def site_zinc_grids(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each site's records as one Zinc grid document; one text file per site.

    Tags whose names a column line cannot hold are written to ``left_out.parquet`` beside
    the ``sites`` folder, so no tag is lost.
    """
    recs = read_table(spark, folder, "rec_tags")
    path = out_dir or fresh_dir(spark, "zinc-export")
    X.tags_outside_zinc(recs).write.parquet(table_path(path, "left_out"))
    return _written(X.site_zinc_documents(recs, read_table(spark, folder, "tz_names")), ["site_id"], f"{path}/sites")


def point_day_grids(spark: SparkSession, folder: str, ids: Sequence[str] | None = None, fmt: str = "zinc",
                    out_dir: str | None = None) -> DataFrame:
    """History of chosen points as one grid per point and UTC day; one text file each."""
    his, recs = read_table(spark, folder, "his_rows"), read_table(spark, folder, "rec_tags")
    if ids is None:
        ids = [P.HOT_POINT, P.busiest_point(recs, his, "Str")]
    docs = X.history_documents(his, recs, read_table(spark, folder, "tz_names"), ids, fmt)
    return _written(docs, ["id", "date"], out_dir or fresh_dir(spark, "his-grid-export"))
