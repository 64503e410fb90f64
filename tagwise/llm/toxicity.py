"""Toxicity scores from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is harmless, so the classifiers see two kinds of text only:
confirmed toxic ones and texts whose label is hidden, some of which are toxic as well.
The risk of taking an unlabelled text for harmless is corrected by the class prior (the
share of toxic texts), and the corrected part is kept from falling below zero, which is
where such an estimate starts to overfit:

    risk = prior * R(toxic as +) + max(0, R(unlabelled as -) - prior * R(toxic as -))

Features say which word beginnings (4 to 7 bytes, and whole words) a text contains, so
inflected forms share their stem.  Each of several linear classifiers is trained on its own
half of the examples; their logits are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.examples import labelled_texts
from tagwise.llm.wordhash import byte_table, mix, prefix_hashes, text_bytes

FEATURE_BITS = 22
PREFIX_BYTES = (4, 5, 6, 7)
_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words of all texts and the text each belongs to; may repeat."""
    data, bounds = text_bytes(texts)
    hashes, owners = prefix_hashes(data, bounds, _WORDS, PREFIX_BYTES)
    return (mix(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), owners


class PositiveUnlabelled:
    """Linear classifiers over sparse presence features, trained on the corrected risk."""

    def __init__(self, prior: float, members: int = 5, rounds: int = 300, rate: float = 0.3,
                 shrink: float = 2e-4, surprise: float = 4.0):
        self.prior, self.members, self.rounds = prior, members, rounds
        self.rate, self.shrink, self.surprise = rate, shrink, surprise

    def telling(self, rows: np.ndarray, features: np.ndarray, positive: np.ndarray) -> np.ndarray:
        """Features found in more confirmed examples than their share of all texts explains."""
        expected = np.bincount(features, minlength=1 << FEATURE_BITS) * positive.mean()
        seen = np.bincount(features[positive[rows]], minlength=1 << FEATURE_BITS)
        names = np.flatnonzero(seen > expected)
        seen, expected = seen[names], expected[names]
        gain = seen * np.log(seen / expected) - seen + expected
        return names[gain > self.surprise]

    def fit(self, rows: np.ndarray, features: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Feature numbers, their weights and the bias; ``positive`` marks confirmed rows."""
        names = self.telling(rows, features, positive)
        told = np.zeros(1 << FEATURE_BITS, bool)
        told[names] = True
        keep = told[features]
        rows, column = rows[keep], np.searchsorted(names, features[keep])
        total, bias = np.zeros(len(names)), 0.0
        rng = np.random.default_rng(3)
        for _ in range(self.members):
            used = rng.random(len(positive)) < 0.7
            w, b = self._fit_one(rows, column, len(names), positive & used, used)
            total += w / self.members
            bias += b / self.members
        return names, total, bias

    def _fit_one(self, rows, column, n_features, confirmed, unlabelled):
        w, b = np.zeros(n_features), np.log(self.prior / (1 - self.prior))
        speed_w, speed_b = np.full(n_features, 1e-8), 1e-8
        n_p, n_u = max(1, confirmed.sum()), max(1, unlabelled.sum())
        for _ in range(self.rounds):
            z = np.bincount(rows, w[column], len(confirmed)) + b
            p = 1 / (1 + np.exp(-z))
            as_negative = np.logaddexp(0, z)
            rest = as_negative[unlabelled].sum() / n_u - self.prior * as_negative[confirmed].sum() / n_p
            slope = unlabelled * p / n_u - self.prior * confirmed * p / n_p
            if rest < 0:
                slope = -slope
            else:
                slope = slope - self.prior * confirmed * (1 - p) / n_p
            g, gb = np.bincount(column, slope[rows], n_features), slope.sum()
            speed_w += g * g
            speed_b += gb * gb
            step = self.rate / np.sqrt(speed_w)
            w = w - step * g
            w = np.sign(w) * np.maximum(0, np.abs(w) - step * self.shrink * self.prior)
            b -= self.rate / np.sqrt(speed_b) * gb
        return w, b


class ToxicityModel:
    """Feature weights and bias; scores whole texts."""

    def __init__(self, names: np.ndarray, weights: np.ndarray, bias: float):
        used = weights != 0
        self.names, self.weights, self.bias = names[used], weights[used], bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic per text; null and empty texts get the base rate."""
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.names] = self.weights
        logits = np.full(len(texts), self.bias)
        for at in range(0, len(texts), 500):
            features, owners = text_features(texts.slice(at, 500))
            hit = table[features] != 0
            found = np.unique(owners[hit] << 32 | features[hit])
            logits[at:at + 500] += np.bincount(found >> 32, table[found & 0xFFFFFFFF], min(500, len(texts) - at))
        return 1 / (1 + np.exp(-logits))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 8000) -> ToxicityModel:
    """Train on the documents of ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` names.

    At most ``max_examples`` of them are used and brought together as feature numbers.
    Rows with ``toxic = 1`` are the confirmed examples; all rows, with their label hidden,
    are the unlabelled ones.  Only the class prior, the share of toxic rows, is taken from
    the other labels.  Without toxic examples every text gets the same low score.
    """
    chosen = labelled_texts(docs, labels, "toxic", max_examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                features, owners = text_features(part.column(0))
                found = np.unique(owners << 32 | features)
                ends = np.searchsorted(found >> 32, np.arange(len(part)), "right")
                packed = (found & 0xFFFFFFFF).astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [part.column(1).cast(pa.int32()),
                     pa.array([p.tobytes() for p in np.split(packed, ends[:-1])], pa.binary())],
                    names=["toxic", "features"])

    rows = chosen.repartition(chosen.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        run, "toxic int, features binary").collect()
    positive = np.array([r.toxic == 1 for r in rows], bool)
    if not positive.any():
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), float(np.log(1e-3)))
    sets = [np.frombuffer(r.features, "<i4") for r in rows]
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    prior = min(0.5, positive.mean())
    return ToxicityModel(*PositiveUnlabelled(prior).fit(owners, np.concatenate(sets), positive))


def toxicity_score(model: ToxicityModel):
    """A column function: the score of a text column under ``model``."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())
    return score


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay."""
    return docs.filter(toxicity_score(model)(F.col("text")) < threshold)
