"""Exact token counts of texts and of all their prefixes, without encoding them.

For a tokenizer that cuts texts into words and merges the characters of each word (byte
pair encoding with an end-of-word mark), the encoding of a word is built up from the
encodings of its prefixes: the last token of a prefix is the one that byte pair encoding
would leave standing next to the last token of what comes before it.  One pass over a
word, with a table of its prefixes, so gives the token count of every prefix.  Words
repeat, so their tables are held; sums over the words of a text answer how long it is and
where it has to be cut to keep within a budget.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Characters whose classes and lower case are the same everywhere; others take the
# tokenizer's own normaliser and word splitter.
_LETTERS = "a-zß-öø-ÿāăą-ıĳ-ňŋ-ſ"
_OTHER_CHARACTER = re.compile("[^\t\n\r\x20-\x7eÀ-ÖØ-öø-įı-ňŊ-ſ]")
_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+")


class PrefixCounts(dict):
    """Token counts by word, worked out through the counts of its prefixes.

    About ``limit`` words are held, the first ones met, which includes the frequent ones.
    """

    def __init__(self, tokenizer_path: str, limit: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.limit = limit
        model = json.loads(self.tokenizer.to_str())["model"]
        self.mark = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.made_of = {a + b: (a, b, i) for i, (a, b) in enumerate(merges)}
        self.vocabulary = model["vocab"]
        self.longest = max(len(t.removesuffix(self.mark)) for t in self.vocabulary)
        self.beside: dict[tuple[str, str], bool] = {}
        self.text, self.last, self.counts = "", [""], [0]
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        # Byte-level vocabularies write visible bytes as themselves and the rest from U+0100 on.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = iter(range(256, 512))
        self.character = [chr(b if b in visible else next(hidden)) for b in range(256)]

    def _stand(self, left: str, right: str) -> bool:
        """Whether byte pair encoding leaves the two tokens as they are side by side.

        Their merges are undone from the latest one on.  If the two parts that meet in the
        middle have an earlier merge than the one just undone, that would have come first.
        """
        limit = len(self.rank)
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            a, b = self.made_of.get(left), self.made_of.get(right)
            if a and (not b or a[2] > b[2]):
                left, limit = a[1], a[2]
            elif b:
                right, limit = b[0], b[2] + 1
            else:
                return True

    def _fits(self, left: str, right: str) -> bool:
        pair = (left, right)
        if pair not in self.beside:
            if len(self.beside) >= self.limit:
                self.beside.clear()
            self.beside[pair] = self._stand(left, right)
        return self.beside[pair]

    def _characters(self, word: str) -> str:
        """The word as the merges see it, one character per byte."""
        plain = word.isascii() and word.isprintable()
        return word if plain else "".join(map(self.character.__getitem__, word.encode()))

    def _advance(self, text: str) -> None:
        """Bring the prefix table to ``text``; what it shares with the last text is kept."""
        same = 0
        for a, b in zip(text, self.text, strict=False):
            if a != b:
                break
            same += 1
        last, counts = self.last, self.counts
        del last[same + 1:], counts[same + 1:]
        vocabulary, beside = self.vocabulary, self.beside
        for end in range(same + 1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                token = text[start:end]
                if token in vocabulary:
                    fits = not start or beside.get((last[start], token))
                    if fits is None:
                        fits = self._fits(last[start], token)
                    if fits:
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
        self.text = text

    def _ended(self, end: int) -> int:
        """Tokens of the first ``end`` characters of the current text as a word of their own."""
        for start in range(max(0, end - self.longest), end):
            token = self.text[start:end] + self.mark
            if token in self.vocabulary and (not start or self._fits(self.last[start], token)):
                return self.counts[start] + 1
        raise ValueError("the vocabulary lacks single characters")

    def learn(self, words: set[str]) -> dict[str, int]:
        """Counts of new words, in order, so that neighbours share most of their prefixes."""
        found = {}
        for text, word in sorted((self._characters(word), word) for word in words):
            self._advance(text)
            found[word] = self._ended(len(text))
        if len(self) < self.limit:
            self.update(found)
        return found

    def __missing__(self, word: str) -> int:
        return self.learn({word})[word]

    def prefixes(self, word: str) -> list[int]:
        """The tokens of every prefix of ``word``, as a word of its own."""
        self._advance(self._characters(word))
        return [self._ended(end) for end in accumulate(len(self._characters(c)) for c in word)]

    def words(self, text: str) -> list[str]:
        """The words of a text without special strings, as the tokenizer cuts them."""
        if _OTHER_CHARACTER.search(text):
            text = self.tokenizer.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return _WORD.findall(text.lower())

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special string inside it is one token."""
        split = [self.special.split(text) if self.special.search(text) else [text] for text in texts]
        words = [[word for part in parts for word in self.words(part)] for parts in split]
        new = self.learn(set().union(*words).difference(self))
        if len(self) >= self.limit:
            return [len(p) - 1 + sum(new[w] if w in new else self[w] for w in ws)
                    for p, ws in zip(split, words, strict=True)]
        return [len(p) - 1 + sum(map(self.__getitem__, ws)) for p, ws in zip(split, words, strict=True)]

    def cut(self, text: str, budget: int) -> tuple[int, int]:
        """How many words of ``text`` keep within ``budget`` tokens, and characters of the next.

        Special strings count as ordinary text here.
        """
        words = self.words(text)
        ends = list(accumulate(map(self.__getitem__, words)))
        whole = bisect_right(ends, budget)
        if whole == len(words):
            return whole, 0
        left = budget - (ends[whole - 1] if whole else 0)
        fitting = [i for i, n in enumerate(self.prefixes(words[whole]), 1) if n <= left]
        return whole, max(fitting, default=0)


@lru_cache(maxsize=1)
def _prefix_counts(tokenizer_path: str) -> PrefixCounts:
    return PrefixCounts(tokenizer_path)


def token_counts(docs: DataFrame, tokenizer_path: str, budget: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, whole_words, next_characters`` for every row of ``docs``.

    The last two say where to cut a text of more than ``budget`` tokens: after that many
    words and that many characters of the following one; they are null for texts within
    the budget.  Null and empty texts have no tokens.  Repeated rows are counted one by one,
    an empty table gives no rows, other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _prefix_counts(tokenizer_path)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 1000):
                texts = [text or "" for text in batch.column(1).slice(at, 1000).to_pylist()]
                rows += [(len(text.encode()), n, *(counts.cut(text, budget) if n > budget else (None, None)))
                         for text, n in zip(texts, counts.count(texts), strict=True)]
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_bytes", "n_tokens", "whole_words", "next_characters"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, whole_words long, next_characters long")
