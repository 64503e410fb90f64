"""Licence sentences and rules on made-up documents."""

from tagwise.llm.licenses import LICENCE_WORDS, RULES, SENTENCES, normalised, scan_licenses

BSD = """Copyright (c) 2020, Some Body. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
"""
NAME = """* Neither the name of Some Body, Inc. nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
"""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
GPL = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
"""
ROWS = [
    (1, "Prose. Released under the MIT License.\nMore prose.", ["MIT"], []),
    (2, "Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], []),
    (3, BSD, ["BSD-2-Clause"], []),
    (4, BSD + NAME, ["BSD-3-Clause"], []),
    (5, "Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.", ["MIT", "Apache-2.0"], []),
    (6, "You may obtain a copy of the License at", [], ["apache2-copy"]),
    (7, "a licence to print money", [], []), (8, None, [], []), (9, "", [], []),
    (None, "This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"], []),
    (10, MIT, ["MIT"], []), (11, "MIT License\n\nCopyright (c) 2020 Some Body\n\n" + MIT, ["MIT"], []),
    (12, APACHE, ["Apache-2.0"], []), (13, GPL, ["GPL-3.0-or-later"], []),
    (14, "SPDX-License-Identifier: MIT\nimport os", ["MIT"], []), (15, "This is not released under the MIT License.", [], ["mit-title"]),
    (16, "This project is licensed under the MIT License - see the LICENSE file for details", ["MIT"], []),
    (17, "Released under GPLv2+", ["GPL-2.0-or-later"], []), (18, "distributed under the GNU LGPL", ["LGPL-2.0-or-later"], []),
    (19, "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n" + GPL.replace("3", "2"), ["GPL-2.0-only"], []),
    (20, GPL.replace("GNU General", "GNU Affero General"), ["AGPL-3.0-or-later"], []),
    (21, "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", ["MPL-2.0"], []),
    (22, "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
         "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"], []),
    (23, "This is free and unencumbered software released into the public domain.", ["Unlicense"], []),
    (24, "has waived all copyright and related or neighboring rights to it", ["CC0-1.0"], []),
    (25, "a Creative Commons Attribution-ShareAlike 4.0 International License", [], []),
    (26, "Available under a Creative Commons Attribution-ShareAlike 4.0 License.", ["CC-BY-SA-4.0"], []),
    (9, "word " * 200_000 + ". Released under the MIT License.", ["MIT"], []),
]


def test_rules(spark):
    docs = spark.createDataFrame([(d, t, "clash") for d, t, _, _ in ROWS], "doc_id long, text string, licenses string")
    got = [(r.doc_id, r.licenses, r.unmatched) for r in scan_licenses(docs).collect()]
    assert sorted(got, key=repr) == sorted(((d, x, u) for d, _, x, u in ROWS), key=repr)
    assert scan_licenses(docs.limit(0)).collect() == []


def test_sentences_are_normalised_and_rules_know_them(spark):
    known = spark.createDataFrame(SENTENCES, "identifier string, sentence string")
    assert known.filter(normalised(known.sentence) != known.sentence).count() == 0
    assert {i for _, sequence in RULES for i in sequence} <= {i for i, _ in SENTENCES}
    assert len({s for _, s in SENTENCES}) == len(set(SENTENCES))
    assert all(any(w in s for w in LICENCE_WORDS) or s.startswith("licensed under ") for _, s in SENTENCES)
