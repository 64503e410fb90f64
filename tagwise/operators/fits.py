"""Conformance of records to spec slot tables.

A spec lists slots: a marker the record must (or may) carry, or a child point
that must fit a point spec.  Spec tables are small and do not grow with the
data, so a spec's slot lists are read once as literal arrays; per record the
missing slots are one ``array_except``, so no record is paired with every slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.tags import is_marker, ref_id
from tagwise.operators.records import promote


def _required(spec_slots: DataFrame, spec: str, slot_kind: str) -> list[tuple[str, str | None]]:
    rows = (
        spec_slots.where((F.col("spec") == spec) & (F.col("slot_kind") == slot_kind) & F.col("required"))
        .select("slot", "point_spec").distinct().orderBy("slot").collect()
    )
    return [(r.slot, r.point_spec) for r in rows]


def _marker_set(rec_tags: DataFrame, names: list[str]) -> DataFrame:
    """Per record, the array of ``names`` it carries as markers (records with none included)."""
    recs = promote(rec_tags, names) if names else None
    if recs is None:
        return None
    present = F.filter(
        F.array(*[F.when(is_marker(n), F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    return recs.select("rec_id", present.alias("present"))


def missing_markers(rec_tags: DataFrame, spec_slots: DataFrame, spec: str, selector: str) -> DataFrame:
    """``(id, msg)`` for each record carrying ``selector`` that lacks a required marker slot."""
    slots = [s for s, _ in _required(spec_slots, spec, "marker")]
    names = list(dict.fromkeys([selector, *slots]))
    recs = _marker_set(rec_tags, names)
    checked = recs.where(F.array_contains("present", F.lit(selector)))
    required = F.array(*[F.lit(s) for s in slots]) if slots else F.array().cast("array<string>")
    missing = checked.select("rec_id", F.explode(F.array_except(required, F.col("present"))).alias("slot"))
    msg = F.concat(F.lit("Slot '"), F.col("slot"), F.lit("': Missing required marker"))
    return missing.select(F.col("rec_id").alias("id"), msg.alias("msg"))


def missing_points(rec_tags: DataFrame, spec_slots: DataFrame, spec: str, selector: str) -> DataFrame:
    """``(id, msg)`` for each equipment with ``selector`` lacking a required, fitting child point.

    A point fits its point spec when it carries ``point`` and every required
    marker of that spec; a point missing a marker therefore also fails its
    parent's slot.
    """
    point_slots = _required(spec_slots, spec, "point")
    if not point_slots:
        return rec_tags.sparkSession.createDataFrame([], "id string, msg string")
    point_specs = {ps: [s for s, _ in _required(spec_slots, ps, "marker")] for _, ps in point_slots}
    names = list(dict.fromkeys(["point", selector] + [m for ms in point_specs.values() for m in ms]))
    marks = _marker_set(rec_tags, names)
    refs = promote(rec_tags, ["equipRef"]).select("rec_id", ref_id("equipRef").alias("equip"))
    points = marks.where(F.array_contains("present", F.lit("point"))).join(refs, "rec_id")
    # slots of each point that it satisfies
    satisfied = F.filter(
        F.array(*[
            F.when(F.size(F.array_except(F.array(*[F.lit(m) for m in (["point"] + point_specs[ps])]),
                                         F.col("present"))) == 0, F.lit(slot))
            for slot, ps in point_slots
        ]),
        lambda x: x.isNotNull(),
    )
    filled = (
        points.select("equip", F.explode(satisfied).alias("slot"))
        .groupBy("equip").agg(F.collect_set("slot").alias("filled"))
    )
    equips = marks.where(F.array_contains("present", F.lit(selector))).select(F.col("rec_id").alias("equip"))
    joined = equips.join(filled, "equip", "left")
    required = F.array(*[F.lit(s) for s, _ in point_slots])
    have = F.coalesce(F.col("filled"), F.array().cast("array<string>"))
    missing = joined.select("equip", F.explode(F.array_except(required, have)).alias("slot"))
    spec_of = F.create_map(*[x for s, ps in point_slots for x in (F.lit(s), F.lit(ps))])
    msg = F.concat(F.lit("Slot '"), F.col("slot"), F.lit("': Missing required Point: "),
                   F.element_at(spec_of, F.col("slot")))
    return missing.select(F.col("equip").alias("id"), msg.alias("msg"))
