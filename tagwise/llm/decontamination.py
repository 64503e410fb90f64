"""Benchmark decontamination with a generalised suffix automaton.

The automaton recognises every run of words that occurs in any benchmark item.
Documents are streamed through it word by word; it tracks the longest run that ends at
the current word.  Where that run reaches the window length, the words of the window
are hit.  Items shorter than a window must occur whole.

Benchmarks are small next to a corpus: the items are gathered on the driver after their
size has been checked, and the automaton goes to all tasks.  Documents never shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.wordhash import byte_table, mix, text_bytes, word_hashes

_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
MAX_ITEM_CHARACTERS = 50_000_000


class SuffixAutomaton:
    """All runs of words of several items; words are 64-bit hashes."""

    def __init__(self, items: list[np.ndarray], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        runs = [item.tolist() for item in items]
        for run in runs:
            last = 0
            for word in run:
                last = self._extend(last, word)
        self.windows: dict[int, set[int]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}
        for number, run in enumerate(runs):
            for state, length, _ in self._walk(run):
                if length == window:
                    self.windows.setdefault(state, set()).add(number)
            if 0 < len(run) < window:
                self.short.setdefault(state, []).append((len(run), number))
        words = np.concatenate([np.zeros(0, np.uint64), *items])
        self.least = min([window, *(len(run) for run in runs if run)])
        self.vocabulary = np.unique(words)
        self.pairs = np.unique(np.concatenate(
            [np.zeros(0, np.uint64), *(mix(i[:-1] * _STEP + i[1:]) for i in items if len(i) > 1)]))

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for ``state`` plus ``word`` alone, apart from longer runs in ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word, self.next[last][word])
        return state

    def _walk(self, run: list[int]) -> Iterator[tuple[int, int, int]]:
        """After each word: the state and length of the longest match, the window at most."""
        state = length = 0
        for at, word in enumerate(run):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            while state and self.length[self.link[state]] >= self.window:
                state = self.link[state]
            length = min(length, self.window)
            yield state, length, at

    def hits(self, run: np.ndarray) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit spans of a run of words, as (first, past the last), and the items found."""
        spans, found = [], set()
        for state, length, at in self._walk(run.tolist()):
            if length == self.window:
                found |= self.windows[state]
                spans.append((at + 1 - length, at + 1))
            above = state
            while self.short and above > 0:
                for size, number in self.short.get(above, ()):
                    if size <= length:
                        found.add(number)
                        spans.append((at + 1 - size, at + 1))
                above = self.link[above]
        return spans, found

    def candidates(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of a text in which every two neighbours also are neighbours in an item.

        Only they can hold a window, so the word-by-word walk is left to them.
        """
        if not len(words):
            return []
        known = _contains(self.vocabulary, words)
        if self.least == 1:
            inner = known[:-1] & known[1:]
        else:
            inner = np.zeros(max(0, len(words) - 1), bool)
            both = np.flatnonzero(known[:-1] & known[1:])
            inner[both] = _contains(self.pairs, mix(words[both] * _STEP + words[both + 1]))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inner, [False]])))
        stretches = [(a, b + 1) for a, b in zip(edges[::2], edges[1::2], strict=True) if b + 1 - a >= self.least]
        if self.least == 1:
            alone = known & ~np.concatenate([[False], inner]) & ~np.concatenate([inner, [False]])
            stretches += [(i, i + 1) for i in np.flatnonzero(alone)]
        return stretches


def _contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.searchsorted(sorted_values, values) % len(sorted_values)] == values


def _judge(automaton: SuffixAutomaton, texts: pa.Array) -> Iterator[tuple[int, int, int, set[int]]]:
    """Per text: its words, the hit ones, the longest hit stretch and the items found."""
    words, first = word_hashes(*text_bytes(texts), _WORDS)
    for begin, end in zip(first[:-1], first[1:], strict=True):
        change, found = np.zeros(end - begin + 1, np.int64), set()
        for a, b in automaton.candidates(words[begin:end]):
            spans, items = automaton.hits(words[begin + a:begin + b])
            found |= items
            for start, stop in spans:
                change[a + start] += 1
                change[a + stop] -= 1
        hit = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
        edges = np.flatnonzero(np.diff(hit))
        yield int(end - begin), int(hit.sum()), int((edges[1::2] - edges[::2]).max(initial=0)), found


def _shared_automaton(items: DataFrame, window: int) -> Broadcast:
    """The automaton of all items and their ids, for all tasks."""
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    if size > MAX_ITEM_CHARACTERS:
        raise ValueError(f"benchmark items hold {size} characters; pass them in parts of "
                         f"{MAX_ITEM_CHARACTERS} at most")
    rows = items.select("item_id", "text").collect()
    words, first = word_hashes(*text_bytes(pa.array([r.text for r in rows], pa.string())), _WORDS)
    automaton = SuffixAutomaton(np.split(words, first[1:-1]) if rows else [], window)
    return items.sparkSession.sparkContext.broadcast((automaton, [str(r.item_id) for r in rows]))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """What each row of ``docs`` shares with the benchmark ``items (item_id, text)``.

    Returns ``doc_id, n_words, n_hit, longest, item_ids``: the words of the text, those
    inside an occurrence of a window, the longest hit stretch and the items whose windows
    occur, as sorted strings.  Words are runs of letters, digits and non-ASCII characters,
    A-Z lower-cased.  Null texts have no words, here and in ``items``.  Repeated rows are
    judged one by one; empty tables give no rows or no hits; other columns are ignored.
    """
    shared = _shared_automaton(items, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, names = shared.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                n_words, n_hit, longest, found = zip(*_judge(automaton, part.column(1)), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, pa.int64()) for c in (n_words, n_hit, longest)),
                     pa.array([sorted({names[i] for i in f}) for f in found], pa.list_(pa.string()))],
                    names=["doc_id", "n_words", "n_hit", "longest", "item_ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_hit long, longest long, item_ids array<string>")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10,
                      max_longest: int = 0, max_coverage: float = 0.0) -> DataFrame:
    """``docs`` without the rows that quote ``items`` beyond the limits; all columns stay.

    A row goes when a hit stretch is longer than ``max_longest`` words and the hit words
    make up more than ``max_coverage`` of the text.  By default any window is too much.
    """
    shared = _shared_automaton(items, window)

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        kept = []
        for at in range(0, len(texts), 1000):
            kept += [longest <= max_longest or hit <= max_coverage * words
                     for words, hit, longest, _ in _judge(shared.value[0], texts.slice(at, 1000))]
        return pa.array(kept, pa.bool_())

    return docs.filter(clean(F.col("text")))


def _without_quotes(automaton: SuffixAutomaton, text: str, max_longest: int, max_coverage: float) -> str:
    """``text`` without the hit stretches beyond the limits, also those that a removal brings together."""
    data = text.encode()
    while True:
        words, _ = word_hashes(np.frombuffer(data, np.uint8), np.array([0, len(data)]), _WORDS)
        hit = np.zeros(len(words) + 2, bool)
        for a, b in automaton.candidates(words):
            for start, stop in automaton.hits(words[a:b])[0]:
                hit[a + start + 1:a + stop + 1] = True
        edges = np.flatnonzero(np.diff(hit))
        much = hit.sum() > max_coverage * len(words)
        beyond = [(a, b) for a, b in zip(edges[::2], edges[1::2], strict=True) if much or b - a > max_longest]
        if not beyond:
            return data.decode()
        places = [word.span() for word in _WORD.finditer(data)]
        kept, at = [], 0
        for a, b in beyond:
            kept.append(data[at:places[a][0]])
            at = places[b - 1][1]
        data = b"".join([*kept, data[at:]])


def remove_quotes(docs: DataFrame, items: DataFrame, window: int = 10,
                  max_longest: int = 0, max_coverage: float = 0.0) -> DataFrame:
    """``docs`` with the quotes of ``items`` cut out of ``text``; all rows and columns stay.

    A hit stretch is cut, from its first word to its last, if it is longer than
    ``max_longest`` words or if the hit words make up more than ``max_coverage`` of the text.
    By default all are cut; a ``max_coverage`` of 1 leaves the length to decide.  Null texts
    stay null, and what is not cut stays as it was.
    """
    shared = _shared_automaton(items, window)

    @F.arrow_udf("string")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), 1000):
            part = texts.slice(at, 1000)
            out += [_without_quotes(shared.value[0], text.as_py(), max_longest, max_coverage) if hit else text.as_py()
                    for text, (_, hit, _, _) in zip(part, _judge(shared.value[0], part), strict=True)]
        return pa.array(out, pa.string())

    return docs.withColumn("text", cut(F.col("text")))
