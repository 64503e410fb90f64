"""Counts of texts and prefixes against the tokenizer itself."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tagwise.llm.token_counts import PrefixCounts, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "A short text, it's 1234 WORDS!", None, "", " \n\t ", "aaaaaaaaaaaaa aaaa!!!!!!!???", "<|endoftext|> A<|startoftext|>b",
    "日本語 и Кириллица İstanbul Ŋ ŉ ǅ", "é \x1c \x85 \xa0 ΑΣ", "Éçou ÄÖÜSS ß ſ ĸ ĳ", "word " * 5000, "x" * 3000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def made_up_words(n):
    rng = random.Random(6)
    parts = ["th", "ing", "er", "on", "é", "ß", "tion", "a", "aa", "ou", "!", "?!", "'", "ed", "ly"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(n)]


def test_every_prefix_of_words(tokenizer):
    counts = PrefixCounts(PATH, limit=50)
    for text in made_up_words(300):
        for word in counts.words(text):
            assert counts.prefixes(word) == [count(tokenizer, word[:i + 1]) for i in range(len(word))]
            assert counts[word] == count(tokenizer, word)
    assert counts.count(made_up_words(300)) == [count(tokenizer, text) for text in made_up_words(300)]


def test_texts(spark, tokenizer):
    texts = [*TEXTS, " ".join(made_up_words(3000))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a", None)] * 2,
                                 "doc_id long, text string, n_tokens string")
    got = token_counts(docs, PATH, budget=700).collect()
    assert len(got) == len(texts) + 2
    counts = PrefixCounts(PATH)
    for r in got:
        text = "a" if r.doc_id is None else texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), count(tokenizer, text))
        if r.n_tokens > 700:
            words = counts.words(text)
            kept = words[:r.whole_words] + [words[r.whole_words][:r.next_characters]]
            longer = words[:r.whole_words] + [words[r.whole_words][:r.next_characters + 1]]
            assert count(tokenizer, " ".join(kept)) <= 700 < count(tokenizer, " ".join(longer))
        else:
            assert r.whole_words is None
    assert token_counts(docs.limit(0), PATH).collect() == []
