"""Licence recognition by sentences and rules.

Licence texts are made of few sentences, used again and again.  A text is normalised (lower
case, letters and digits only, one space between words), so line breaks, comment marks and
punctuation make no difference, and the known sentences are looked up in it wherever they
stand, the longest first.  What remains is a short sequence of sentence identifiers, which
is matched against rules in their order: a rule names the identifiers that must follow one
another, and takes them out of the sequence, so a shorter rule further down sees only what
the longer ones have left.

Everything is column functions within one scan; documents do not move.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence, the key of its sentences, and the names by which texts refer to it.
NAMES = [
    ("MIT", "mit", ["mit license", "mit", "expat license", "mit x11 license"]),
    ("Apache-2.0", "apache2", ["apache license version 2 0", "apache license 2 0", "apache software license version 2 0",
                               "apache version 2 0", "apache version 2 0 license", "apache 2 0", "apache 2 0 license",
                               "apache 2 license", "apache license version 2"]),
    ("BSD-2-Clause", "bsd2", ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause",
                              "bsd 2 clause simplified license"]),
    ("BSD-3-Clause", "bsd3", ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license",
                              "revised bsd license", "bsd 3 clause", "bsd 3 clause new or revised license"]),
    ("ISC", "isc", ["isc license", "isc"]),
    ("0BSD", "0bsd", ["bsd zero clause license", "zero clause bsd license", "0bsd license", "0bsd"]),
    ("Zlib", "zlib", ["zlib license", "zlib libpng license"]),
    ("BSL-1.0", "boost1", ["boost software license version 1 0", "boost software license 1 0", "boost software license"]),
    ("MPL-2.0", "mpl2", ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0", "mpl version 2 0"]),
    ("MPL-1.1", "mpl11", ["mozilla public license version 1 1", "mozilla public license 1 1", "mpl 1 1"]),
    ("EPL-2.0", "epl2", ["eclipse public license version 2 0", "eclipse public license 2 0", "epl 2 0"]),
    ("EPL-1.0", "epl1", ["eclipse public license version 1 0", "eclipse public license 1 0", "epl 1 0"]),
    ("Artistic-2.0", "artistic2", ["artistic license 2 0", "artistic license version 2 0"]),
    ("Unlicense", "unlicense", ["unlicense", "unlicense license"]),
    ("CC0-1.0", "cc0", ["cc0", "cc0 1 0", "cc0 1 0 universal", "cc0 license", "creative commons zero version 1 0 universal",
                        "creative commons cc0 1 0 universal", "creative commons zero", "creative commons cc0"]),
]
# Creative Commons licences: the short name and the long one.
CREATIVE_COMMONS = [
    ("by", "attribution"), ("by sa", "attribution sharealike"), ("by nc", "attribution noncommercial"),
    ("by nd", "attribution noderivatives"), ("by nd", "attribution noderivs"),
    ("by nc sa", "attribution noncommercial sharealike"), ("by nc nd", "attribution noncommercial noderivatives"),
    ("by nc nd", "attribution noncommercial noderivs"),
]
# GNU licences: name, full names, versions and dates of the texts.
GNU = [
    ("GPL", ["gnu general public license"], {"1.0": "february 1989", "2.0": "june 1991", "3.0": "29 june 2007"}),
    ("LGPL", ["gnu lesser general public license", "gnu library general public license"],
     {"2.0": "june 1991", "2.1": "february 1999", "3.0": "29 june 2007"}),
    ("AGPL", ["gnu affero general public license"], {"3.0": "19 november 2007"}),
]

# Identifier and normalised sentence.  Names of holders stand as "holder".
SENTENCES = [
    ("mit-title", "the mit license"),
    ("mit-title", "the mit license mit"),
    ("mit-title", "mit license"),
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"),
    ("mit-notice", "the above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the software"),
    ("mit-notice", "the above copyright notice and this permission notice including the next paragraph shall be "
                   "included in all copies or substantial portions of the software"),
    ("mit-as-is", "the software is provided as is without warranty of any kind express or implied including but not "
                  "limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("apache2-comply", "you may not use this file except in compliance with the license"),
    ("apache2-copy", "you may obtain a copy of the license at"),
    ("apache2-title", "apache license version 2 0 january 2004"),
    ("gpl-hope", "distributed in the hope that it will be useful but without any warranty without even the implied "
                 "warranty of merchantability or fitness for a particular purpose"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"),
    ("bsd-source", "redistributions of source code must retain the above copyright notice this list of conditions and "
                   "the following disclaimer"),
    ("bsd-binary", "redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution"),
    ("bsd-advert", "all advertising materials mentioning features or use of this software must display the following "
                   "acknowledgement"),
    ("bsd-name", "neither the name of holder nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission"),
    ("bsd-name", "neither the name of holder nor the names of contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission"),
    ("bsd-name", "may not be used to endorse or promote products derived from this software without specific prior "
                 "written permission"),
    *(("isc-grant", f"permission to use copy modify {also} distribute this software for any purpose with or without fee "
                    "is hereby granted provided that the above copyright notice and this permission notice appear in all "
                    "copies") for also in ("and", "and or")),
    *(("0bsd-grant", f"permission to use copy modify {also} distribute this software for any purpose with or without fee "
                     "is hereby granted the software is provided as is") for also in ("and", "and or")),
    ("zlib-grant", "permission is granted to anyone to use this software for any purpose including commercial "
                   "applications and to alter it and redistribute it freely subject to the following restrictions"),
    ("boost1-grant", "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
                     "software and accompanying documentation covered by this license the software to use reproduce "
                     "display distribute execute and transmit the software"),
    ("mpl2-notice", "this source code form is subject to the terms of the mozilla public license version 2 0"),
    ("mpl2-title", "mozilla public license version 2 0 1 definitions"),
    ("mpl11-notice", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl11-title", "mozilla public license version 1 1 1 definitions"),
    *((f"epl{v}-title", f"eclipse public license version {v} 0 the accompanying program is provided under the terms of "
                        "this eclipse public license") for v in (1, 2)),
    ("artistic2-title", "the artistic license 2 0 copyright c 2000 2006 the perl foundation"),
    ("unlicense-grant", "this is free and unencumbered software released into the public domain"),
    ("cc0-waiver", "waived all copyright and related or neighboring rights to"),
    ("cc0-title", "the laws of most jurisdictions throughout the world automatically confer exclusive copyright and "
                  "related rights"),
]
# Licence and the sentence identifiers that make it, the more specific rule first.
RULES = [
    ("MIT", ["mit-title", "mit-grant", "mit-notice", "mit-as-is"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-name"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache2-title", "apache2-ref", "apache2-comply", "apache2-copy"]),
    ("Apache-2.0", ["apache2-ref", "apache2-comply", "apache2-copy"]),
    ("Apache-2.0", ["apache2-title"]),
    ("ISC", ["isc-grant"]), ("0BSD", ["0bsd-grant"]), ("Zlib", ["zlib-grant"]), ("BSL-1.0", ["boost1-grant"]),
    ("MPL-2.0", ["mpl2-title", "mpl2-notice"]), ("MPL-2.0", ["mpl2-title"]), ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-1.1", ["mpl11-title", "mpl11-notice"]), ("MPL-1.1", ["mpl11-title"]), ("MPL-1.1", ["mpl11-notice"]),
    ("EPL-2.0", ["epl2-title"]), ("EPL-1.0", ["epl1-title"]), ("Artistic-2.0", ["artistic2-title"]),
    ("Unlicense", ["unlicense-grant"]), ("CC0-1.0", ["cc0-title"]), ("CC0-1.0", ["cc0-waiver"]),
]



def _plain(licence: str) -> str:
    return licence.lower().replace("-", " ").replace(".", " ")


def _add_references(licence: str, key: str, names: list[str]) -> None:
    """Sentences and rules for ``licence`` called by one of ``names`` or by its SPDX identifier."""
    spdx = _plain(licence)
    SENTENCES.extend((f"{key}-ref", f"licensed under {name}") for name in dict.fromkeys([*names, spdx]))
    SENTENCES.extend((f"spdx-{key}", f"spdx license identifier {name}")
                     for name in dict.fromkeys([spdx, spdx.removesuffix(" only")]))
    RULES.extend([(licence, [f"{key}-ref"]), (licence, [f"spdx-{key}"])])


def _add_creative_commons(short: str, long: str) -> None:
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        licence = f"CC-{short.replace(' ', '-').upper()}-{version}"
        key, number = licence.lower(), version.replace(".", " ")
        longs = [long, long.replace("share", "share ").replace("non", "non ")]
        if (licence, [f"{key}-ref"]) not in RULES:
            _add_references(licence, key, [f"creative commons {short} {number}"])
            SENTENCES.append((f"{key}-ref", f"creativecommons org licenses {short} {number}"))
            RULES.append((licence, [f"{key}-text"]))
        SENTENCES.extend((f"{key}-ref", f"licensed under creative commons {name} {number}") for name in dict.fromkeys(longs))
        SENTENCES.extend((f"{key}-ref", f"licensed under creative commons {name} {kind}{number}")
                         for name in dict.fromkeys(longs) for kind in ("license ", "version "))
        SENTENCES.extend([
            (f"{key}-text", f"terms and conditions of this creative commons {long} {number} international public license"),
            (f"{key}-text", f"creative commons legal code {long} {number}")])


def _add_gnu(family: str, full_names: list[str], texts: dict[str, str]) -> None:
    """A text allows its own version only, unless a notice or reference says "or later".

    A reference without a version allows every version that was published.
    """
    short = family.lower()
    free = "free software you can redistribute it and or modify it under the terms of"
    by = "as published by the free software foundation"
    SENTENCES.extend(("gpl-details", f"see the {full} for more details") for full in full_names)
    for version, date in texts.items():
        key, plain = f"{short}{version}", version.replace(".", " ")
        numbers = [plain, plain[0]] if version.endswith(".0") else [plain]
        called = [f"{short}v{n}" for n in numbers] + [f"{short}{n}" for n in numbers]
        for n in numbers:
            for name in (*full_names, short, f"gnu {short}"):
                called += [f"{name} {n}", f"{name} version {n}", f"version {n} of the {name}"]
            for full in full_names:
                SENTENCES.extend([
                    (f"{key}-title", f"{full} version {n} {date}"),
                    (f"{key}-later-notice", f"{free} the {full} {by} either version {n} of the license or later"),
                    (f"{key}-later-notice", f"{free} the {full} {by} either version {n} or later"),
                    (f"{key}-later-notice", f"{free} the {full} {by} version {n} of the license or later"),
                    (f"{key}-notice", f"{free} the {full} {by} version {n} of the license"),
                    (f"{key}-notice", f"{free} the {full} version {n} {by}"),
                    (f"{key}-notice", f"{free} version {n} of the {full} {by}")])
        only, later, rest = f"{family}-{version}-only", f"{family}-{version}-or-later", ["gpl-hope", "gpl-details"]
        # The full text ends with a notice to copy, which is not a grant.
        RULES.extend((only, [f"{key}-title", *between, f"{key}-later-notice", *rest])
                     for between in ([], [f"{other}3.0-ref" for other in ("gpl", "agpl") if other != short][:1]))
        RULES.extend([(later, [f"{key}-later-notice", *rest]), (only, [f"{key}-notice", *rest]), (only, [f"{key}-title"]),
                      (later, [f"{key}-later-notice"]), (only, [f"{key}-notice"])])
        unversioned = [*full_names, short, f"gnu {short}"] if version == min(texts) else []
        _add_references(later, f"{key}-later", [f"{name} or later" for name in called] + unversioned)
        _add_references(only, key, called)


for _family in GNU:
    _add_gnu(*_family)
for _licence in NAMES:
    _add_references(*_licence)
for _pair in CREATIVE_COMMONS:
    _add_creative_commons(*_pair)

# Every known sentence has one of these words, or refers to a licence by name only; other texts are not searched.
LICENCE_WORDS = ["licen", "permission", "redistribut", "warranty", "copyright", "commons", "unencumbered", "advertising"]
_REFERENCE = "(?i)(?:released|distributed|published|available)[^a-z0-9]+under"
# Differences that mean nothing, in normalised text, and what stands for them.
_NEUTRAL = [
    (r"\blicence", "license"),
    (r"\bv ?(?=[0-9])", "version "),
    (r"\bor (?:at your option )?(?:any )?(?:later|newer)(?: versions?)?\b", "or later"),
    (r"\b(?:licensed|released|distributed|published|available) under (?:the (?:terms(?: and conditions)?|conditions) of )?"
     r"(?:the |an? )?", "licensed under "),
    (r"\b(neither the name of) .{1,200}? (nor the names)\b", "$1 holder $2"),
]


def normalised(text: Column) -> Column:
    """Lower-case letters and digits with single spaces; equal wordings and the holder's name made neutral."""
    later = F.regexp_replace(F.lower(text), r"(?<=[0-9])\+(?![0-9+])", " or later ")
    plain = F.trim(F.regexp_replace(later, "[^a-z0-9]+", " "))
    for wording, neutral in _NEUTRAL:
        plain = F.regexp_replace(plain, wording, neutral)
    return plain


def _any_of(sentences: list[list[str]]) -> str:
    """A pattern for the longest of ``sentences``, lists of words, with common beginnings written once."""
    following: dict[str, list[list[str]]] = {}
    for first, *rest in filter(None, sentences):
        following.setdefault(first, []).append(rest)
    branches = [first + "".join(f"(?: {more})?" if [] in rest else f" {more}" for more in [_any_of(rest)] if more)
                for first, rest in following.items()]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})" if branches else ""


def license_sentences(text: Column) -> Column:
    """The identifiers of the known sentences of ``text``, in order."""
    known = F.str_to_map(F.lit("|".join({f"{sentence}={identifier}": 0 for identifier, sentence in SENTENCES})),
                         F.lit("[|]"), F.lit("="))
    pattern = rf"(?<!\bnot )\b{_any_of([sentence.split() for _, sentence in SENTENCES])}\b"
    lower = F.lower(text)
    worth = reduce(or_, [lower.contains(word) for word in LICENCE_WORDS]) | lower.contains("under") & text.rlike(_REFERENCE)
    searched = normalised(F.when(worth, text).otherwise(""))
    return F.transform(F.regexp_extract_all(searched, F.lit(pattern), F.lit(0)), lambda s: F.try_element_at(known, s))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, sentences, licenses, unmatched`` for every row of ``docs (doc_id, text)``.

    ``sentences`` are the identifiers found, ``licenses`` the distinct licences of the rules
    they fulfil, in rule order, ``unmatched`` the identifiers that no rule took.  All are
    empty for texts without known sentences, null texts included.  Repeated rows are
    scanned one by one, an empty table gives no rows, other columns are ignored.
    """
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in sequence)).alias("sequence"))
                      for name, sequence in RULES))
    start = F.struct(F.concat_ws("", F.transform("sentences", lambda i: F.concat(F.lit("<"), i, F.lit(">")))).alias("rest"),
                     F.array().cast("array<string>").alias("licenses"))

    def apply(state: Column, rule: Column) -> Column:
        found = F.contains(state.rest, rule.sequence)
        return F.struct(
            F.when(found, F.replace(state.rest, rule.sequence, F.lit("|"))).otherwise(state.rest).alias("rest"),
            F.when(found, F.array_union(state.licenses, F.array(rule["name"]))).otherwise(state.licenses).alias("licenses"))

    found = docs.select("doc_id", license_sentences(F.coalesce("text", F.lit(""))).alias("sentences"))
    matched = found.withColumn("matched", F.when(F.size("sentences") > 0, F.aggregate(rules, start, apply)))
    return matched.select(
        "doc_id", "sentences",
        F.coalesce("matched.licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce(F.regexp_extract_all("matched.rest", F.lit("<([^>]+)>")), F.array().cast("array<string>"))
        .alias("unmatched"))
