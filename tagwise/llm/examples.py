"""Labelled examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_examples: int) -> DataFrame:
    """``text`` and ``label`` of at most ``max_examples`` labelled documents.

    They are the labelled ids with the smallest hashes, so a run chooses the same ones
    again.  The chosen ids are few by definition and are sent to the documents, which do
    not move.  Null labels and null ids are left out; rows repeated under one id count as
    examples of their own, within the same bound.
    """
    chosen = (
        labels.select("doc_id", label).dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(max_examples)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.select("text", label).orderBy(F.xxhash64("text"), label).limit(max_examples)
