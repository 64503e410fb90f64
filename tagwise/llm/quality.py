"""Text quality from a byte-level convolutional network, in numpy.

A text is read as bytes in chunks of 256 that overlap by half and cover it whole.  Learned
filters look at every eight neighbouring bytes of a chunk; the strongest answer of each
filter is kept.  From these a chunk gets a score, and the mean over the chunks gives one
probability for the text.  Odd marks excite filters of their own, while a chunk that says
the same word over and over leaves most filters silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.examples import labelled_texts
from tagwise.llm.wordhash import text_bytes

HALF, WIDTH = 128, 8
CHUNK = 2 * HALF
LEAD = WIDTH - 1


class ByteNetwork:
    """Byte vectors, filters over eight bytes, and a linear score of their strongest answers."""

    def __init__(self, filters: int = 32, vector: int = 4, seed: int = 4):
        rng = np.random.default_rng(seed)
        self.parts = {
            "bytes": rng.normal(0, 0.5, (256, vector)).astype(np.float32),
            "filters": rng.normal(0, (WIDTH * vector) ** -0.5, (WIDTH * vector, filters)).astype(np.float32),
            "levels": np.zeros(filters, np.float32),
            "weights": rng.normal(0, 0.1, filters).astype(np.float32),
            "filled": np.zeros(1, np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Answers of all filters at every byte of ``data`` but the first seven."""
        vectors = self.parts["bytes"][data]
        windows = np.lib.stride_tricks.sliding_window_view(vectors, WIDTH, axis=0).transpose(0, 2, 1)
        return windows.reshape(len(windows), -1) @ self.parts["filters"]

    def score(self, strongest: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Chunk scores from the strongest answers and the share of the chunk that is text."""
        p = self.parts
        return np.maximum(strongest + p["levels"], 0) @ p["weights"] + filled * p["filled"] + p["bias"]

    def step(self, chunks: np.ndarray, owners: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss over texts whose chunks are ``chunks``."""
        p, n = self.parts, len(chunks)
        answers = np.stack([self.answers(chunk) for chunk in chunks])
        at = answers.argmax(axis=1)
        heard = np.take_along_axis(answers, at[:, None], 1)[:, 0] + p["levels"]
        filled = (chunks[:, LEAD:] != 0).mean(axis=1, dtype=np.float32)
        per_text = np.bincount(owners, minlength=len(labels))
        logits = np.bincount(owners, np.maximum(heard, 0) @ p["weights"] + filled * p["filled"] + p["bias"],
                             len(labels)) / per_text
        slope = ((1 / (1 + np.exp(-logits)) - labels) / per_text / len(labels))[owners].astype(np.float32)
        back = slope[:, None] * p["weights"] * (heard > 0)
        seen = chunks[np.arange(n)[:, None, None], at[:, :, None] + np.arange(WIDTH)]
        windows = p["bytes"][seen].reshape(n, len(p["weights"]), -1)
        to_bytes = (back[:, :, None] * p["filters"].T).reshape(-1, p["bytes"].shape[1])
        byte_slope = np.stack([np.bincount(seen.ravel(), column, 256) for column in to_bytes.T], axis=1)
        return {
            "bytes": byte_slope, "filters": np.einsum("nf,nfw->wf", back, windows), "levels": back.sum(0),
            "weights": slope @ np.maximum(heard, 0), "filled": np.array([slope @ filled]), "bias": np.array([slope.sum()]),
        }

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, drawn: int = 24, steps: int = 600, batch: int = 32,
            rate: float = 0.01) -> None:
        """Train with Adam on whole texts, padded to a chunk at least; both labels come up equally often.

        Each time that a text comes up, up to ``drawn`` of its chunks are drawn anew.
        """
        rng = np.random.default_rng(5)
        sides = [np.flatnonzero(labels == side) for side in (0, 1)]
        mean = {k: np.zeros_like(v) for k, v in self.parts.items()}
        spread = {k: np.zeros_like(v) for k, v in self.parts.items()}
        for t in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(side, batch // 2) for side in sides])
            chunks = [drawn_chunks(texts[i], drawn, rng) for i in chosen]
            owners = np.repeat(np.arange(batch), [len(c) for c in chunks])
            slopes = self.step(np.concatenate(chunks), owners, labels[chosen])
            pace = rate * (1 - t / (steps + 1)) * (1 - 0.999 ** t) ** 0.5 / (1 - 0.9 ** t)
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                spread[k] += 0.001 * (slope * slope - spread[k])
                self.parts[k] -= (pace * mean[k] / (np.sqrt(spread[k]) + 1e-7)).astype(np.float32)


def drawn_chunks(text: np.ndarray, most: int, rng: np.random.Generator) -> np.ndarray:
    """All chunks of a padded text, or ``most`` of them, drawn from the whole text."""
    n = max(1, (len(text) - LEAD) // HALF - 1)
    at = np.arange(n) if n <= most else rng.choice(n, most, replace=False)
    return np.stack([text[i * HALF:i * HALF + LEAD + CHUNK] for i in at])


def laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one buffer, each from a multiple of 128 on and followed by zeros.

    Returns the buffer (with seven zeros before it), the first half chunk of each text and
    the text lengths.
    """
    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    first = np.concatenate([[0], np.cumsum((sizes + LEAD) // HALF + 1)])
    buffer = np.zeros(LEAD + first[-1] * HALF, np.uint8)
    for start, end, half in zip(bounds[:-1], bounds[1:], first[:-1], strict=True):
        buffer[LEAD + half * HALF:LEAD + half * HALF + end - start] = data[start:end]
    return buffer, first, sizes


def _n_halves(sizes: np.ndarray) -> np.ndarray:
    """Half chunks that hold text, one at least."""
    return np.maximum(1, -(-sizes // HALF))


class QualityModel:
    """Scores whole texts with a trained network; None stands for nothing to learn from."""

    def __init__(self, network: ByteNetwork | None, share: float = 0.5):
        self.network, self.share = network, share

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 per text; null and empty texts are one chunk of nothing."""
        if not self.network:
            return np.full(len(texts), self.share)
        out = np.zeros(len(texts))
        for at in range(0, len(texts), 200):
            buffer, first, sizes = laid_out(texts.slice(at, 200))
            halves = np.concatenate([
                self.network.answers(buffer[i * HALF:(i + 512) * HALF + LEAD]).reshape(-1, HALF, len(
                    self.network.parts["levels"])).max(axis=1)
                for i in range(0, first[-1], 512)])
            for k, size in enumerate(sizes):
                n = int(_n_halves(size))
                own = halves[first[k]:first[k] + n]
                chunks = np.maximum(own[:-1], own[1:]) if n > 1 else own
                filled = np.minimum(CHUNK, size - HALF * np.arange(len(chunks))) / CHUNK
                out[at + k] = self.network.score(chunks, filled.astype(np.float32)).mean()
        return 1 / (1 + np.exp(-out))


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 4000) -> QualityModel:
    """Train on the documents of ``docs (doc_id, text)`` that ``labels (doc_id, quality)`` names.

    At most ``max_examples`` of them are used, with their whole texts.  With fewer than two
    kinds of labels every text gets the same score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, first, sizes = laid_out(batch.column(0))
            picked = []
            for start, n in zip(first[:-1], _n_halves(sizes), strict=True):
                own = buffer[start * HALF:(start + n) * HALF + LEAD].tobytes()
                picked.append(own + bytes(max(0, LEAD + CHUNK - len(own))))
            yield pa.RecordBatch.from_arrays([batch.column(1).cast(pa.int32()), pa.array(picked, pa.binary())],
                                             names=["quality", "padded"])

    chosen = labelled_texts(docs, labels, "quality", max_examples)
    rows = chosen.repartition(chosen.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        run, "quality int, padded binary").collect()
    known = np.array([r.quality == 1 for r in rows], np.float32)
    if not 0 < known.sum() < len(known):
        return QualityModel(None, float(known.mean()) if rows else 0.5)
    network = ByteNetwork()
    network.fit([np.frombuffer(r.padded, np.uint8) for r in rows], known)
    return QualityModel(network)


def quality_score(model: QualityModel):
    """A column function: the score of a text column under ``model``."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())
    return score
