"""Token ids of texts under a byte-level BPE tokenizer file, several times faster.

Such a tokenizer cuts a text into pieces (a word with its leading space, a number, a run
of signs) and merges the bytes of each piece in the order of its merge list.  The same
vocabulary written as byte ranks gives the same ids.  Texts for which that is not
certain go to the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

# The characters whose classes are the same in every Unicode version and every
# regular-expression library.
_OTHER_CHARACTER = re.compile("[^\n\x20-\x7eA-Za-zÀ-ÖØ-öø-ſ]")
_SPACE_RUN = re.compile(r"\s\s")
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"


def byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """The vocabulary by bytes if ids follow the merge order, as ranks must; else None."""
    model = json.loads(tokenizer.to_str())["model"]
    vocab, merges = model["vocab"], model["merges"]
    made = [vocab.get("".join(m.split(" ") if isinstance(m, str) else m)) for m in merges]
    if made != list(range(256, 256 + len(made))) or model.get("end_of_word_suffix"):
        return None
    # Byte-level vocabularies write visible bytes as themselves and the rest from U+0100 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if i < 256 + len(made)}


class TokenIds:
    """Encodes texts to little-endian 32-bit ids, exactly as the tokenizer file says."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ranks = byte_ranks(self.tokenizer)
        if self.ranks:
            # Without runs of white space no look-ahead is needed, which is faster.
            self.even = tiktoken.Encoding("even", pat_str=_PIECES + r"|\s", mergeable_ranks=self.ranks,
                                          special_tokens={})
            self.any = tiktoken.Encoding("any", pat_str=_PIECES + r"|\s+(?!\S)|\s+", mergeable_ranks=self.ranks,
                                         special_tokens={})

    def encode(self, text: str) -> bytes:
        if not self.ranks or _OTHER_CHARACTER.search(text) or any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = (self.any if _SPACE_RUN.search(text) else self.even).encode_ordinary(text)
        return array("I", ids).tobytes()
