"""The commit log replayed in order, each commit judged by what the earlier ones left.

Whether a commit applies depends on earlier ones only through the existence of its records,
which accepted adds and removes change.  Commits are therefore decided in rounds: a round
decides every commit whose records have no undecided add or remove before it.  The
earliest undecided commit is always among them.  Rounds end when all are decided, and
the records then follow from one aggregation over all accepted changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.blocks import with_last
from tagwise.functions.tags import tag_struct
from tagwise.operators.commits import apply_adds
from tagwise.operators.records import record_ids, snapshot
from tagwise.session import checkpoint_root

# Commits per block of the search for the last add or remove of a record.
BLOCK_COMMITS = 4096


def _judged_alone(rec_tags: DataFrame, changes: DataFrame) -> DataFrame:
    """Every change with ``was`` (its record exists at the start) and the fault that no other commit can mend."""
    ch = changes.groupBy("commit_id", "rec_no").agg(*[F.max(c).alias(c) for c in ("op", "rec_id", "mod")])
    mods = snapshot(rec_tags.where(F.col("tag") == "mod")).select(
        "rec_id", F.when(F.col("v.kind") == "dateTime", F.col("v.ts")).alias("sent_mod"))
    known = record_ids(rec_tags).withColumn("was", F.lit(True))
    added = ch.where("op = 'add' AND rec_id IS NOT NULL")
    repeated = added.groupBy("commit_id", "rec_id").agg((F.count("*") > 1).alias("repeated"))
    ever = added.select("rec_id").distinct().withColumn("ever", F.lit(True))
    ch = ch.join(known, "rec_id", "left").join(mods, "rec_id", "left").join(ever, "rec_id", "left").join(
        repeated, ["commit_id", "rec_id"], "left")
    alters = F.col("op") != "add"
    fault = (
        F.when(~alters & F.col("repeated"), "id_repeated")
        .when(alters & F.col("was").isNull() & F.col("ever").isNull(), "unknown_id")
        .when(alters & F.col("mod").isNull(), "missing_mod")
        .when(alters & ~F.col("mod").eqNullSafe(F.col("sent_mod")), "stale_mod"))
    return ch.select("commit_id", "rec_no", "op", "rec_id", F.coalesce("was", F.lit(False)).alias("was"), fault.alias("reason"))


def judge(rec_tags: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``commit_id`` of accepted commits, ``commit_id, reason`` of rejected ones).

    Reasons are id_repeated, unknown_id, missing_mod, stale_mod and id_exists; of several in
    one commit the first by name is given.  Senders read a record again before a commit, so the
    ``mod`` that it has in ``rec_tags`` stands for the one it has when the commit's turn comes.
    """
    checkpoint_root(rec_tags.sparkSession)
    alone = _judged_alone(rec_tags, changes).checkpoint()
    rejected = [alone.where("reason IS NOT NULL").groupBy("commit_id").agg(F.min("reason").alias("reason")).checkpoint()]
    sound = alone.join(rejected[0], "commit_id", "left_anti")
    touched = sound.where("rec_id IS NOT NULL").groupBy("rec_id", "commit_id").agg(
        F.max("op").alias("op"), F.max("was").alias("was")).withColumns({
            "accepted": F.lit(False), "block": F.floor(F.col("commit_id") / BLOCK_COMMITS)}).checkpoint()
    while not touched.where("NOT accepted").isEmpty():
        turn = F.when(F.col("op") != "update", F.struct((F.col("op") == "add").alias("exists"), "accepted"))
        seen = with_last(touched.withColumn("turn", turn), ["rec_id"], "commit_id", "block", "turn", "before")
        exists = F.when(F.col("before").isNull(), F.col("was")).when(F.col("before.accepted"), F.col("before.exists"))
        fits = F.when(F.col("op") == "add", ~exists).otherwise(exists)
        verdicts = seen.where("NOT accepted").groupBy("commit_id").agg(
            F.min(fits).alias("fits"), F.count_if(fits.isNull()).alias("open"), F.max("op").alias("kind"))
        verdicts = verdicts.where("NOT fits OR open = 0").select(
            "commit_id", "fits", F.when(F.col("kind") == "add", "id_exists").otherwise("unknown_id").alias("reason")).checkpoint()
        rejected.append(verdicts.where("NOT fits").select("commit_id", "reason"))
        touched = touched.join(verdicts.select("commit_id", "fits"), "commit_id", "left").where("fits IS NOT FALSE").withColumn(
            "accepted", F.col("accepted") | F.coalesce("fits", F.lit(False))).drop("fits").checkpoint()
    bad = rejected[0]
    for more in rejected[1:]:
        bad = bad.unionByName(more)
    return alone.select("commit_id").distinct().join(bad, "commit_id", "left_anti"), bad


def replay(rec_tags: DataFrame, changes: DataFrame, commit_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(final record tags, rejected commits with their reason).

    The tags come as ``rec_id, commit_id, rec_no, tag, v, last_commit, made``: the change that
    added the record, the last accepted commit that added or updated it, and whether its id had
    to be made.  ``commit_time`` must be later than every ``mod``; commit n is taken
    to happen n microseconds after it.  Of several values that one commit sends for a tag,
    several ids of one change or several ops of one commit, the largest counts.
    """
    # A row may lack the id that others of its change have, or differ from its commit in op.
    ops = changes.groupBy("commit_id").agg(F.max("op").alias("op"))
    named = changes.groupBy("commit_id", "rec_no").agg(F.max("rec_id").alias("rec_id")).join(ops, "commit_id")
    changes = changes.drop("op", "rec_id").join(named, ["commit_id", "rec_no"])
    accepted, rejected = judge(rec_tags, changes)
    good = changes.join(accepted, "commit_id", "left_semi").checkpoint()
    given = good.where("rec_id IS NOT NULL")
    events = given.groupBy("rec_id").agg(
        F.max(F.when(F.col("op") == "add", F.struct("commit_id", "rec_no"))).alias("born"),
        F.max(F.when(F.col("op") == "remove", F.col("commit_id"))).alias("gone"),
        F.max(F.when(F.col("op") != "remove", F.col("commit_id"))).alias("last_commit"))
    events = events.withColumn("since", F.greatest("born.commit_id", "gone"))  # what is older no longer counts
    old = snapshot(rec_tags).select("rec_id", "tag", "v", F.lit(None).cast("long").alias("at"))
    sent = given.where("op <> 'remove' AND tag IS NOT NULL AND v IS NOT NULL AND tag <> 'mod' AND NOT (op = 'add' AND tag = 'id')")
    ids = given.where("op = 'add'").select("rec_id", F.col("commit_id").alias("at")).distinct().withColumns({
        "tag": F.lit("id"), "v": tag_struct(kind=F.lit("ref"), s=F.col("rec_id"))})
    rows = old.unionByName(sent.select("rec_id", "tag", "v", F.col("commit_id").alias("at"))).unionByName(ids)
    rows = rows.join(events, "rec_id", "left").where("since IS NULL OR at >= since").where("gone IS NULL OR born.commit_id > gone")
    final = rows.groupBy("rec_id", "tag").agg(
        F.max(F.struct("at", "v")).alias("m"), F.first("born").alias("born"), F.first("last_commit").alias("last_commit"))
    final = final.where("m.v.kind <> 'remove'").select(
        "rec_id", "born.commit_id", "born.rec_no", "tag", "m.v", "last_commit", F.lit(False).alias("made"))

    start = int(commit_time.timestamp() * 1_000_000)
    mod = tag_struct(kind=F.lit("dateTime"), ts=F.timestamp_micros(F.lit(start) + F.col("last_commit")), tz=F.lit("UTC"))
    alive = events.where("last_commit IS NOT NULL AND (gone IS NULL OR born.commit_id > gone)")
    mods = alive.select("rec_id", "born.commit_id", "born.rec_no", F.lit("mod").alias("tag"), mod.alias("v"), "last_commit",
                        F.lit(False).alias("made"))
    final = final.where("tag <> 'mod' OR last_commit IS NULL").unionByName(mods)

    # Ids are made so that they differ from all that any record or commit names.
    named = given.select("rec_id", F.lit(0).cast("long").alias("pos"), F.lit("id").alias("tag"),
                         tag_struct(kind=F.lit("marker")).alias("v")).distinct()
    added, _, _ = apply_adds(rec_tags.select("rec_id", "pos", "tag", "v").unionByName(named),
                             good.where("op = 'add' AND rec_id IS NULL"), commit_time)
    added = added.groupBy("rec_id", "commit_id", "rec_no", "tag").agg(F.max("v").alias("v")).withColumns(
        {"last_commit": F.col("commit_id"), "made": F.lit(True)})
    added = added.withColumn("v", F.when(F.col("tag") == "mod", mod).otherwise(F.col("v")))
    return final.unionByName(added), rejected
