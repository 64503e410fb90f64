"""Values nested in the cells of grid documents, one row each.

Lists, dicts and grids are opened one level at a time: each round turns the nested values
that are left into their items, and ends when none is nested any more.  So a corpus takes
as many rounds as its deepest value has levels, and every round is an ordinary map over
rows.  Grids in Zinc text are read by the grid reader itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions import literals as L
from tagwise.functions.nesting import masked
from tagwise.functions.tags import tag_from_flat
from tagwise.session import checkpoint_root
from tagwise.sources.grids import GridTables, json_tag, typed_texts, zinc_cells, zinc_documents

NESTED = ("list", "dict", "grid")
CELL = ("doc_id", "row", "tag")


def _inside(text: Column) -> Column:
    return F.substring(text, F.lit(2), F.length(text) - 2)


def _step(*names: Column) -> Column:
    return F.concat("path", F.array(*[name.cast("string") for name in names]))


def _json_items(level: DataFrame) -> DataFrame:
    """Items of JSON values: ``path`` and value ``v``; nulls are left out but keep their place."""
    value = F.parse_json("raw")
    whole = level.select(*CELL, "fmt", "path", "kind", value.alias("j"))

    def fields(df: DataFrame, of: str, path: Column) -> DataFrame:
        found = df.select("*", F.explode(F.try_variant_get(of, "$", "map<string,variant>")).alias("name", "item"))
        return found.where(F.col("name") != "_kind").withColumn("path", path)

    listed = whole.where("kind = 'list'").select("*", F.posexplode(F.try_variant_get("j", "$", "array<variant>")).alias("at", "item"))
    listed = listed.withColumn("path", _step(F.col("at")))
    # A dict with the tag ``_kind`` names its own kind there.
    dicts = fields(whole.where("kind = 'dict'"), "j", _step(F.col("name")))
    rows = whole.where("kind = 'grid'").select("*", F.posexplode(F.try_variant_get("j", "$.rows", "array<variant>")).alias("at", "r"))
    grids = fields(rows, "r", _step(F.col("at"), F.col("name")))
    items = [part.select(*CELL, "fmt", "path", "item") for part in (listed, dicts, grids)]
    return items[0].unionByName(items[1]).unionByName(items[2]).where(~F.is_variant_null("item")).select(
        *CELL, "fmt", "path", json_tag(F.col("item")).alias("v"), F.lit(True).alias("readable"))


def _zinc_items(level: DataFrame) -> DataFrame:
    """Items of Zinc lists and dicts; a dict's bare names are markers."""
    flat = level.where("kind IN ('list', 'dict')").select(*CELL, "fmt", "path", "kind", masked(_inside(F.col("raw"))).alias("m"))
    pieces = flat.select(*CELL, "fmt", "path", "kind", F.col("m.parts").alias("_parts"),
                         F.posexplode(L.split_cells(F.col("m.text"))).alias("at", "piece"))
    listed = pieces.where("kind = 'list'").select(
        *CELL, "fmt", "_parts", _step(F.col("at")).alias("path"), F.regexp_replace("piece", r"^\s+|\s+$", "").alias("text"))
    named = pieces.where("kind = 'dict'").select(
        *CELL, "fmt", "_parts", "path", F.explode(F.regexp_extract_all("piece", F.lit(L.META_ITEM), 0)).alias("item"))
    value = F.regexp_extract("item", rf"^{L.NAME}:((?s).*)$", 1)
    named = named.select(*CELL, "fmt", "_parts", _step(F.regexp_extract("item", f"^{L.NAME}", 0)).alias("path"),
                         F.when(value == "", "M").otherwise(value).alias("text"))
    left_over = F.regexp_replace(F.regexp_replace("piece", L.META_ITEM, ""), r"\s", "") != ""
    broken = pieces.where((F.col("kind") == "dict") & left_over).select(*CELL, "fmt", "_parts", "path", F.lit("?").alias("text"))
    texts = listed.unionByName(named).unionByName(broken).where(~F.col("text").isin("", "N"))
    typed = texts.withColumn("readable", F.coalesce(L.valid_literal(F.col("text")), F.lit(False)))
    return typed_texts(typed, "text").select(*CELL, "fmt", "path", "v", "readable")


def _zinc_grids(level: DataFrame) -> DataFrame:
    """Cells of grids nested in Zinc text, read as documents of their own."""
    grids = level.where("kind = 'grid'").withColumn("grid_no", F.monotonically_increasing_id()).checkpoint()
    body = F.substring("raw", F.lit(3), F.length("raw") - 4)
    read = zinc_documents(grids.select(F.col("grid_no").alias("doc_id"), "fmt", F.lit("read").alias("op"), body.alias("body")))
    cells = zinc_cells(read).select(F.col("doc_id").alias("grid_no"), F.col("row").alias("at"), "col", "v", F.lit(True).alias("readable"))
    bad = read.where("reason IS NOT NULL").select(F.col("doc_id").alias("grid_no"), F.lit(False).alias("readable"))
    return grids.join(cells.unionByName(bad, allowMissingColumns=True), "grid_no").select(
        *CELL, "fmt", _step(F.col("at"), F.col("col")).alias("path"), "v", "readable")


def nested_values(tables: GridTables) -> tuple[DataFrame, DataFrame]:
    """(``doc_id, row, tag, path, v`` per inner value, ``doc_id, row, tag`` of unreadable cells).

    ``path`` leads from the cell to the value: a place in a list, a name in a dict, a row
    and a column in a grid.  Only values that are not nested themselves are returned.
    Null and empty items give no row but keep their place in the count.  A cell with a part
    that cannot be read gives no row at all.
    """
    checkpoint_root(tables.docs.sparkSession)
    level = tables.cells.where(F.col("kind").isin(*NESTED)).join(tables.docs.select("doc_id", "fmt"), "doc_id").select(
        *CELL, "fmt", F.array().cast("array<string>").alias("path"), tag_from_flat().alias("v"), F.lit(True).alias("readable"))
    level = level.checkpoint()
    found = []
    while not level.isEmpty():
        left = level.where(F.col("readable") & F.col("v.kind").isin(*NESTED)).select(*CELL, "fmt", "path", "v.kind", "v.raw")
        json, zinc = left.where("fmt = 'json'"), left.where("fmt = 'zinc'")
        items = _json_items(json).unionByName(_zinc_items(zinc))
        if not zinc.where("kind = 'grid'").isEmpty():
            items = items.unionByName(_zinc_grids(zinc))
        level = items.checkpoint()
        found.append(level)
    if not found:
        found = [level]
    values = found[0]
    for more in found[1:]:
        values = values.unionByName(more)
    bad = values.where(~F.col("readable")).select(*CELL).distinct()
    plain = values.where(F.col("readable") & ~F.col("v.kind").isin(*NESTED)).select(*CELL, "path", "v")
    return plain.join(bad, list(CELL), "left_anti"), bad
