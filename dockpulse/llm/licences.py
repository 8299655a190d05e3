"""Recognising licence notices by the order of their sentences.

Each sentence of a text is normalised (letters and digits only, lower case, no articles)
and compared with the known licence sentences, which are split in the same
way. A licence rule is a sequence of them; it is found where its sentences
occur in that order with at most a few other sentences in between. Of
overlapping finds the rule with the most sentences wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.textscan import in_parts

#: Well-known sentences of public licences and licence notices, by identifier.
SENTENCES = {
    "reserved": "All rights reserved.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-old": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "gnu-program": "This program is free software:",
    "gnu-library": "This library is free software:",
    "gnu-library-warranty": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
}
#: Licence and the ordered sentences that show it.
RULES = [
    ("proprietary", ["reserved"]),
    ("MIT", ["mit-grant", "mit-notice"]), ("Apache-2.0", ["apache-header", "apache-copy"]), ("Apache-2.0", ["apache-header"]),
    ("ISC", ["isc-grant"]), ("ISC", ["isc-grant-old"]), ("MPL-2.0", ["mpl2-header", "mpl2-copy"]), ("MPL-2.0", ["mpl2-header"]),
    ("Unlicense", ["unlicense"]), ("BSL-1.0", ["boost-grant"]), ("Zlib", ["zlib-grant"]),
]
# "All rights reserved." is the first line of the BSD licences, where it reserves nothing.
for _first in ([], ["reserved"]):
    RULES += [("BSD-2-Clause", [*_first, "bsd-grant", "bsd-source", "bsd-binary"]),
              *(("BSD-3-Clause", [*_first, "bsd-grant", "bsd-source", "bsd-binary", last]) for last in ("bsd-names", "bsd-endorse"))]

#: Names by which a notice may call a licence.
NAMES = {
    "MIT": ["MIT License", "Expat License", "MIT/X11 License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2.0 License", "Apache Software License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
for _licence, _name, _short in (("MPL", "Mozilla Public License", "MPL"), ("EPL", "Eclipse Public License", "EPL")):
    for _version in ("1.0", "1.1", "2.0"):
        if (_licence, _version) != ("EPL", "1.1"):
            NAMES[f"{_licence}-{_version}"] = [f"{n}{v}{_version}" for n in (_name, _short) for v in (" ", ", version ", ", v. ", " v")]
for _licence, _name, _versions in (("GPL", "General", ("2.0", "3.0")), ("LGPL", "Library General", ("2.0",)),
                                   ("LGPL", "Lesser General", ("2.1", "3.0")), ("AGPL", "Affero General", ("3.0",))):
    _name = f"GNU {_name} Public License"
    for _version in _versions:
        _as_written = sorted({_version, _version.removesuffix(".0")})
        NAMES[f"{_licence}-{_version}"] = [
            *(f"{n}{v}{w}" for n in (_name, f"{_name} ({_licence})", _licence, f"GNU {_licence}") for v in (" ", ", version ", " v", " v. ") for w in _as_written),
            *(f"{_licence}v{w}" for w in _as_written), *(f"version {w} of the {n}" for n in (_name, _licence, f"GNU {_licence}") for w in _as_written)]
        _terms, _by = f"you can redistribute it and/or modify it under the terms of the {_name}", "as published by the Free Software Foundation"
        for _n, _text in enumerate((f"{_terms} {_by}, either version {_as_written[0]} of the License, or (at your option) any later version.",
                                    f"{_terms} {_by}, version {_as_written[0]} of the License.", f"{_terms} version {_as_written[0]} {_by}.",
                                    f"{_terms}, version {_as_written[0]}, {_by}.")):
            _key = f"{_licence}-{_version}-terms-{_n}"
            SENTENCES[_key] = _text
            RULES += [(f"{_licence}-{_version}", [*_first, _key, *_last]) for _first in ([], ["gnu-program"], ["gnu-library"])
                      for _last in ([], ["gpl-warranty"], ["gnu-library-warranty"])]
for _code, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}", *(
            f"Creative Commons {n} {_version}{kind}" for n in {_name, _name.replace("NoDerivatives", "NoDerivs")}
            for kind in ("", " License", " Generic License", " Unported License", " International License"))]
#: What stands before the name.
LEADS = ["This work is licensed under", "subject to the terms of", *(
    f"{verb} under{terms}" for verb in ("licensed", "released", "distributed", "available", "published", "provided") for terms in ("", " the terms of"))]
for _licence, _names in NAMES.items():
    for _text in (f"{lead} {name}" for lead in LEADS for name in _names):
        SENTENCES[_text] = _text
        RULES.append((_licence, [_text]))
#: Other sentences that may stand between two sentences of a rule (headings, list numbers).
GAP = 3

# The point of "v. 2" ends no sentence.
_SENTENCE = re.compile(r"[^\s](?:[^.!?:\n]|[.!?:](?!\s|$)|(?<=\b[vV])\.(?=\s\d)|\n(?!\s*\n))*[.!?:]*")
_WORD = re.compile(r"[^\W_]+")
#: Notices put them before a licence's name or leave them out.
_ARTICLES = {"a", "an", "the"}


def normalise(sentence: str) -> str:
    return " ".join(w for w in _WORD.findall(sentence.lower()) if w not in _ARTICLES)


class Recogniser:
    """Matches texts against licence sentences and rules."""

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: Iterable[tuple[str, list[str]]] = tuple(RULES), gap: int = GAP) -> None:
        # Texts are split at colons too, so a known sentence may be several parts, each asked for in turn.
        parts = {name: [normalise(m[0]) for m in _SENTENCE.finditer(text)] for name, text in sentences.items()}
        self.known = {part for found in parts.values() for part in found}
        #: Numbers of words of the known sentences by their first word, largest first.
        self.sizes: dict[str, list[int]] = {}
        for first, size in sorted({(part.split()[0], part.count(" ") + 1) for part in self.known}, reverse=True):
            self.sizes.setdefault(first, []).append(size)
        self.gap = gap
        #: Rules by their first sentence.
        self.rules: dict[str, list[tuple[str, list[str]]]] = {}
        for licence, names in rules:
            wanted = [part for name in names for part in parts[name]]
            self.rules.setdefault(wanted[0], []).append((licence, wanted))
        # A text without any sentence's rarest word, taken as its longest, can't hold that sentence.
        self.hints = sorted({max(part.split(), key=len) for part in self.known})

    def may_hold(self, text: str) -> bool:
        lower = text.lower()
        return any(hint in lower for hint in self.hints)

    def sentences(self, text: str) -> list[tuple[int, str, int, int]]:
        """(number, normalised text, start, end) of the known sentences. Notices may
        stand anywhere in a line of other text, and several in one sentence."""
        found = []
        for number, m in enumerate(_SENTENCE.finditer(text)):
            if not self.may_hold(m[0]):
                continue
            words = [w for w in _WORD.finditer(m[0]) if w[0].lower() not in _ARTICLES]
            plain = [w[0].lower() for w in words]
            i = 0
            while i < len(plain):
                ends = (i + size for size in self.sizes.get(plain[i], ()) if i + size <= len(plain))
                j = next((j for j in ends if " ".join(plain[i:j]) in self.known), None)
                if j:
                    found.append((number, " ".join(plain[i:j]), m.start() + words[i].start(), m.start() + words[j - 1].end()))
                i = j or i + 1
        return found

    def find(self, text: str) -> list[tuple[str, int, int, int]]:
        """(licence, sentences matched, start, end), without overlaps."""
        if not self.may_hold(text):
            return []
        known = self.sentences(text)
        finds = []
        for i, first in enumerate(known):
            for licence, wanted in self.rules.get(first[1], ()):
                at, last = 1, first
                for s in known[i + 1:]:
                    if at == len(wanted) or s[0] - last[0] > self.gap + 1:
                        break
                    if s[1] == wanted[at]:
                        at, last = at + 1, s
                if at == len(wanted):
                    finds.append((licence, at, first[2], last[3]))
        out = []
        for f in sorted(finds, key=lambda f: (-f[1], f[2], f[0])):
            if all(f[3] <= o[2] or o[3] <= f[2] for o in out):
                out.append(f)
        return sorted(out, key=lambda f: f[2])


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", recogniser: Recogniser | None = None) -> DataFrame:
    """One row per notice found: doc_id, licence, n_sentences, start, end (code points).

    Null, empty and licence-free texts give no row; repeated rows give their notices again.
    """
    recogniser = recogniser or Recogniser()

    def run(batches):
        for batch in batches:
            for part in in_parts(batch):
                found = [(i, *f) for i, text in enumerate(part.column(1).to_pylist()) if text for f in recogniser.find(text)]
                if found:
                    at, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at)), *map(pa.array, rest)], ["doc_id", "licence", "n_sentences", "start", "end"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, licence string, n_sentences long, start long, end long")
