"""Licence statements recognised sentence by sentence.

A text is cut into sentences, each is normalised and looked up among known licence
sentences, and the resulting sequence of identifiers is matched against ordered rules. So a
licence is named by what it says, also where only its notice or a single sentence remains.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain, product, zip_longest

import pandas as pd
from pyspark.sql import DataFrame

#: GNU licences by name, with the start of their identifiers and their versions.
GNU = [
    ("GNU General Public License", "gpl", "2|3"),
    ("GNU Library General Public License", "lgpl", "2"),
    ("GNU Lesser General Public License", "lgpl", "2.1|3"),
    ("GNU Affero General Public License", "agpl", "3"),
]

#: Licences that a sentence like "Licensed under the MIT License." names in full.
NAMED = [
    ("the {MIT|ISC|BSD} License", "{}-named"),
    ("the BSD {2|3|4}-Clause License", "bsd-{}-named"),
    ("the {2|3|4}-Clause BSD License", "bsd-{}-named"),
    ("the Apache License, Version 2.0", "apache-named"),
    ("the Apache License 2.0", "apache-named"),
    ("the Apache 2.0 License", "apache-named"),
    ("the Mozilla Public License, version 2.0", "mpl-named"),
    ("the Mozilla Public License 2.0", "mpl-named"),
    ("the Unlicense", "unlicense-named"),
    *((f"the {name}{version} {{{versions}}}", f"{key}-{{}}-named")
      for name, key, versions in GNU for version in (", version", "")),
    *((f"the {name}{version} {{{versions}}} or later", f"{key}-{{}}-or-later-named")
      for name, key, versions in GNU for version in (", version", "")),
    ("CC0 {1|4}.0", "cc0-{}-named"),
    ("{CC BY|CC BY-SA|CC BY-NC|CC BY-ND|CC BY-NC-SA|CC BY-NC-ND} {1|2|3|4}.0", "{}-{}-named"),
    ("{CC BY|CC BY-SA|CC BY-NC|CC BY-ND|CC BY-NC-SA|CC BY-NC-ND} {2.5}", "{}-{}-named"),
    *((f"{article} Creative Commons {name} {version} License", f"cc-{key}-{{}}-named")
      for article in ("a", "the")
      for name, key in [("Attribution", "by"), ("Attribution-ShareAlike", "by-sa"),
                        ("Attribution-NonCommercial", "by-nc"),
                        ("Attribution-NoDerivatives", "by-nd"), ("Attribution-NoDerivs", "by-nd"),
                        ("Attribution-NonCommercial-ShareAlike", "by-nc-sa"),
                        ("Attribution-NonCommercial-NoDerivatives", "by-nc-nd"),
                        ("Attribution-NonCommercial-NoDerivs", "by-nc-nd")]
      for version in ("{1|2|3|4}.0", "{2.5}", "{4}.0 International", "{3}.0 Unported",
                      "{1|2}.0 Generic", "{2.5} Generic")),
]

#: What licensed works call themselves.
WORKS = ["program", "library", "software", "file"]

#: Licence sentences and their identifiers. ``{...}`` stands for one of the listed values,
#: which the identifier repeats, and ``<name>`` for any name. Case, punctuation and line breaks do not matter.
SENTENCES = [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:", "mit-grant"),
    ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", "mit-notice"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", "isc-grant"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "bsd-grant"),
    ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.", "bsd-source"),
    ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.", "bsd-binary"),
    ("All advertising materials mentioning features or use of this software must display the following acknowledgement:", "bsd-advertising"),
    *((f"Neither the {names} of <name> nor the {others} may be used to endorse or promote products derived from this software without specific prior written permission.", "bsd-names")
      for names in ("name", "names")
      for others in ("names of its contributors", "names of their contributors", "names of contributors")),
    *((f"The {names} of <name> may not be used to endorse or promote products derived from this software without specific prior written permission.", "bsd-names")
      for names in ("name", "names")),
    *((f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} {terms}", f"{key}-{{}}-{kind}")
      for work in WORKS for name, key, versions in GNU for terms, kind in [
          (f"as published by the Free Software Foundation, either version {{{versions}}} of the License, or (at your option) any later version.", "or-later-grant"),
          (f"as published by the Free Software Foundation; either version {{{versions}}}, or (at your option) any later version.", "or-later-grant"),
          (f"as published by the Free Software Foundation, version {{{versions}}} of the License.", "grant"),
          (f"as published by the Free Software Foundation, version {{{versions}}}.", "grant"),
          (f"version {{{versions}}} as published by the Free Software Foundation.", "grant")]),
    *((f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.", "gpl-warranty")
      for work in WORKS),
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", "apache-grant"),
    *((f"You may obtain a copy of the License at {http}://www.apache.org/licenses/LICENSE-2.0", "apache-copy")
      for http in ("http", "https")),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-grant"),
    *((f"If a copy of the MPL was not distributed with this file, You can obtain one at {http}://mozilla.org/MPL/2.0/.", "mpl-copy")
      for http in ("http", "https")),
    ("This is free and unencumbered software released into the public domain.", "unlicense-grant"),
    ("Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.", "unlicense-use"),
    *((f"{start} under {name}.", key) for name, key in NAMED
      for start in ("Licensed", "Released", "Distributed", "This work is licensed",
                    *(f"This {work} is {done}" for work in WORKS
                      for done in ("licensed", "released", "distributed")))),
]

#: Sequences of sentence identifiers and the licence they state. The first that fits decides.
RULES = [
    (("mit-grant", "mit-notice"), "MIT"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"), "BSD-4-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("apache-grant", "apache-copy"), "Apache-2.0"),
    (("mpl-grant", "mpl-copy"), "MPL-2.0"),
    (("unlicense-grant", "unlicense-use"), "Unlicense"),
    *((names, f"{key.upper()}-{version if '.' in version else version + '.0'}-{kind}")
      for _, key, versions in GNU for version in versions.split("|")
      for start in [f"{key}-{version.replace('.', '-')}"]
      for names, kind in [((f"{start}-or-later-grant", "gpl-warranty"), "or-later"),
                          ((f"{start}-or-later-grant",), "or-later"),
                          ((f"{start}-or-later-named",), "or-later"),
                          ((f"{start}-grant",), "only"), ((f"{start}-named",), "only")]),
    (("apache-grant",), "Apache-2.0"),
    (("apache-named",), "Apache-2.0"),
    (("mpl-grant",), "MPL-2.0"),
    (("mpl-named",), "MPL-2.0"),
    (("unlicense-grant",), "Unlicense"),
    (("unlicense-named",), "Unlicense"),
    (("isc-grant",), "ISC"),
    (("mit-grant",), "MIT"),
    (("mit-named",), "MIT"),
    (("isc-named",), "ISC"),
    (("bsd-named",), "BSD"),
    *(((f"bsd-{n}-named",), f"BSD-{n}-Clause") for n in (2, 3, 4)),
    (("cc0-1-named",), "CC0-1.0"),
    (("cc0-4-named",), "CC0"),
    *(((f"cc-{kind}-{version.removesuffix('.0').replace('.', '-')}-named",), f"CC-{kind.upper()}-{version}")
      for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
      for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
]

SCHEMA = "doc_id long, licence string, start long, end long, statement string, sentences array<string>"

#: A part of a sentence: up to a line break, or to a mark that white space or the end follows.
_PART = re.compile(r"[^\n]*?(?:[.!?:](?=\s|$)|(?=\n)|$)\s*")
#: The number, letter or ``o`` that begins a list item, and what may stand before it.
_ITEM = re.compile(r"(?:(?:\d{1,2}|[ivxIVX]{2,5}|[^\W\d_])[.)\]]|o)(?=\s)\s*")
_MARKS = re.compile(r"[^\w\n]*")
_VALUES = re.compile(r"\{(.*?)\}")
_NORMAL = re.compile(r"[^\W_]+")

#: A line that states its licence as an SPDX expression, such as ``MIT OR Apache-2.0``.
_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\)*"
_SPDX = re.compile(rf"(?i:SPDX-License-Identifier):[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)")


def normalise(sentence: str) -> str:
    """Lower-case letters and digits, with one space between words."""
    return " ".join(_NORMAL.findall(sentence.lower()))


def sentence_table(sentences: list[tuple[str, str]]) -> dict[str, str]:
    """Normalised sentences and their identifiers, one entry per choice of listed values."""
    table = {}
    for text, name in sentences:
        parts = _VALUES.split(text)
        fixed, lists = parts[::2], parts[1::2]
        for values in product(*(v.split("|") for v in lists)):
            whole = "".join(chain(*zip_longest(fixed, values, fillvalue="")))
            table[normalise(whole)] = name.format(*(normalise(v).replace(" ", "-") for v in values))
    return table


def text_parts(text: str) -> Iterator[tuple[int, int, bool]]:
    """``(start, end, is_item)`` of the parts of a text; list numbers are parts of their own."""
    at = word = 0
    while at < len(text):
        if at >= word:
            word = _MARKS.match(text, at).end()
        item = _ITEM.match(text, word)
        end = (item or _PART.match(text, at)).end()
        yield at, end, item is not None
        at = end


def named_clauses(words: str, starts: dict[int, int], before: str, after: str) -> dict[int, int]:
    """Clauses ``before <name> after``: the part that each begins with, and the one that follows it.

    ``words`` are the joined parts of a text and ``starts`` tells which part begins where. A name
    may have any length: it reaches to the next known ending, from the last beginning before it.
    """
    if before not in words or after not in words:
        return {}
    begins = ((m.start(), False) for m in re.finditer(rf"\b{before} ", words) if m.start() in starts)
    ends = ((m.end() + 1, True) for m in re.finditer(rf" {after}\b", words) if m.end() + 1 in starts)
    clauses, begin = {}, None
    for at, is_end in sorted(chain(begins, ends)):
        if not is_end:
            begin = at
        elif begin is not None and at - begin > len(before) + len(after) + 3:
            clauses[starts[begin]] = starts[at]
            begin = None
    return clauses


def spdx_statements(text: str) -> Iterator[tuple]:
    """``(licence, start, end, statement, sentences)`` of each line with an SPDX expression."""
    for match in _SPDX.finditer(text):
        licence = match[1]
        while licence.endswith(")") and licence.count(")") > licence.count("("):
            licence = licence[:-1]
        if licence not in ("NONE", "NOASSERTION"):
            end = match.start(1) + len(licence)
            yield licence, match.start(), end, text[match.start():end], ["spdx-expression"]


class LicenceRules:
    def __init__(self, sentences=SENTENCES, rules=RULES) -> None:
        self.table = sentence_table([s for s in sentences if "<name>" not in s[0]])
        self.with_names = [(*(normalise(part) for part in text.split("<name>")), name)
                           for text, name in sentences if "<name>" in text]
        self.rules = rules
        self.longest_rule = max((len(names) for names, _ in rules), default=0)
        self.beginnings = sorted(self.table)

    def known_sentences(self, text: str) -> Iterator[tuple[int, int, int, int, str]]:
        """``(part, after, start, end, identifier)`` of each known sentence, in text order.

        ``part`` counts parts that hold words; ``after`` is the part that follows, not counting
        the numbers and letters of list items. A sentence may run over several lines, so parts
        are joined for as long as a known sentence begins with them. The longest one is taken.
        """
        parts = [(start, end, words, item) for start, end, item in text_parts(text)
                 if (words := normalise(text[start:end]))]
        starts = {start: i for i, start in enumerate(
            accumulate((len(part[2]) + 1 for part in parts), initial=0))}
        joined = " ".join(part[2] for part in parts)
        named = [(named_clauses(joined, starts, before, after), name) for before, after, name in self.with_names]
        at = 0
        while at < len(parts):
            found = next(((clauses[at], name) for clauses, name in named if at in clauses), None)
            words = ""
            for end in range(at, len(parts)):
                words = f"{words} {parts[end][2]}".lstrip()
                if words in self.table and not (found and found[0] > end):
                    found = (end + 1, self.table[words])
                next_one = bisect_right(self.beginnings, words)
                if next_one == len(self.beginnings) or not self.beginnings[next_one].startswith(words):
                    break
            if found:
                after = found[0]
                while after < len(parts) and parts[after][3]:
                    after += 1
                yield at, after, parts[at][0], parts[found[0] - 1][1], found[1]
                at = found[0]
            else:
                at += 1

    def statements(self, text: str) -> list[tuple]:
        """All licence statements of a text in order: sentences that a rule names, and SPDX lines."""
        return sorted([*self.sentence_statements(text), *spdx_statements(text)], key=lambda s: s[1])

    def sentence_statements(self, text: str) -> Iterator[tuple]:
        """``(licence, start, end, statement, sentences)`` of each licence that a rule names.

        A rule's sentences must follow one another with nothing but list numbers between them.
        Known sentences that no rule fits are passed over.
        """
        known = list(self.known_sentences(text))
        at = 0
        while at < len(known):
            run = [known[at][4]]
            for i in range(at + 1, min(at + self.longest_rule, len(known))):
                if known[i - 1][1] != known[i][0]:
                    break
                run.append(known[i][4])
            for names, licence in self.rules:
                if tuple(run[:len(names)]) == names:
                    start, end = known[at][2], known[at + len(names) - 1][3]
                    statement = text[start:end].rstrip()
                    yield licence, start, start + len(statement), statement, list(names)
                    at += len(names)
                    break
            else:
                at += 1


def find_licences(docs: DataFrame, rules: LicenceRules | None = None) -> DataFrame:
    """One row per licence statement in the whole texts of ``docs``.

    ``start`` and ``end`` are code points, ``statement`` the text between them and
    ``sentences`` the identifiers that named the licence. Documents without a statement,
    NULL and empty texts among them, have no row; a repeated row has its statements repeated.
    """
    rules = rules or LicenceRules()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            found = [(doc_id, *statement) for doc_id, text in zip(batch["doc_id"], batch["text"])
                     for statement in rules.statements(text or "")]
            yield pd.DataFrame(found, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(scan, SCHEMA)
