"""Licences stated in documents, recognised sentence by sentence.

Known licence sentences are looked up in the normalised words of a text, so
case, punctuation, comment signs and line breaks make no difference. Each hit
is an identifier; a licence rule is an ordered sequence of identifiers, with
few other words between them. A rule inside a longer match is not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from clickwatch.llm.tables import documents

GAP_WORDS = 40

#: Sentences that licences are made of, by identifier.
SENTENCES = {
    "mit-name": "MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit-rights": "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "isc-as-is": 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-2-name": "Licensed under the Apache License, Version 2.0",
    "apache-2-comply": "you may not use this file except in compliance with the License",
    "apache-2-copy": "You may obtain a copy of the License at",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "gpl-2-later": "either version 2 of the License, or (at your option) any later version",
    "gpl-3-later": "either version 3 of the License, or (at your option) any later version",
    "gpl-2-name": "GNU General Public License, version 2",
    "gpl-3-name": "GNU General Public License, version 3",
    "lgpl-3-name": "GNU Lesser General Public License, version 3",
    "agpl-3-name": "GNU Affero General Public License, version 3",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0": "CC0 1.0 Universal",
    "cc-by": "licensed under CC BY 4.0",
    "cc-by-long": "Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "licensed under CC BY-SA 4.0",
    "cc-by-sa-long": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc": "licensed under CC BY-NC 4.0",
    "cc-by-nc-long": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nd": "licensed under CC BY-ND 4.0",
    "reserved": "All rights reserved",
    "spdx-mit": "SPDX-License-Identifier: MIT",
    "spdx-apache-2": "SPDX-License-Identifier: Apache-2.0",
    "spdx-bsd-2": "SPDX-License-Identifier: BSD-2-Clause",
    "spdx-bsd-3": "SPDX-License-Identifier: BSD-3-Clause",
    "spdx-gpl-2": "SPDX-License-Identifier: GPL-2.0",
    "spdx-gpl-3": "SPDX-License-Identifier: GPL-3.0",
    "spdx-mpl-2": "SPDX-License-Identifier: MPL-2.0",
}

#: Licences and the sentences that state them, in order.
RULES = (
    ("MIT", ("mit-grant", "mit-rights", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-name",)),
    ("MIT", ("spdx-mit",)),
    ("ISC", ("isc-grant", "isc-as-is")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("spdx-bsd-3",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-2-Clause", ("spdx-bsd-2",)),
    ("Apache-2.0", ("apache-2-name", "apache-2-comply", "apache-2-copy")),
    ("Apache-2.0", ("apache-2-name",)),
    ("Apache-2.0", ("spdx-apache-2",)),
    ("GPL-2.0-or-later", ("gpl-free", "gpl-2-later")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-3-later")),
    ("GPL-2.0", ("gpl-2-name",)),
    ("GPL-2.0", ("spdx-gpl-2",)),
    ("GPL-3.0", ("gpl-3-name",)),
    ("GPL-3.0", ("spdx-gpl-3",)),
    ("LGPL-3.0", ("lgpl-3-name",)),
    ("AGPL-3.0", ("agpl-3-name",)),
    ("MPL-2.0", ("mpl-2",)),
    ("MPL-2.0", ("spdx-mpl-2",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-4.0", ("cc-by-long",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-long",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-long",)),
    ("CC-BY-ND-4.0", ("cc-by-nd",)),
    ("all-rights-reserved", ("reserved",)),
)

_WORD = re.compile(r"[^\W_]+")


class LicenceRules:
    """Finds licences in texts by identified sentences and ordered rules."""

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: tuple = RULES, gap: int = GAP_WORDS):
        import ahocorasick

        self.rules, self.gap = rules, gap
        self.sentences = ahocorasick.Automaton()
        for name, sentence in sentences.items():
            words = _WORD.findall(sentence.lower())
            self.sentences.add_word(f" {' '.join(words)} ", (name, len(words)))
        self.sentences.make_automaton()

    def identify(self, text: str) -> list[tuple[str, int, int]]:
        """Known sentences of ``text`` in order: (identifier, first word, word after the last)."""
        plain = f" {' '.join(_WORD.findall(text.lower()))} "
        found, counted, words = [], 0, 0
        for at, (name, size) in self.sentences.iter(plain):
            words += plain.count(" ", counted, at)
            counted = at
            found.append((name, words - size, words))
        return sorted(found, key=lambda hit: hit[1:])

    def match(self, text: str | None) -> list[tuple[str, int, int, int]]:
        """Licences of ``text``: (licence, start and length in characters, sentences matched)."""
        hits = self.identify(text or "")
        if not hits:
            return []
        matches = []
        for order, (licence, sequence) in enumerate(self.rules):
            for i, hit in enumerate(hits):
                if hit[0] != sequence[0]:
                    continue
                end, need = hit[2], 1
                for name, first, last in hits[i + 1 :]:
                    if need == len(sequence) or first > end + self.gap:
                        break
                    if name == sequence[need] and first >= end:
                        end, need = last, need + 1
                if need == len(sequence):
                    matches.append((-need, -(end - hit[1]), order, hit[1], end, licence))
        kept: list[tuple] = []
        for match in sorted(matches):
            if all(match[4] <= k[3] or match[3] >= k[4] for k in kept):
                kept.append(match)
        spans = [m.span() for m in _WORD.finditer(text)]
        return [(k[5], spans[k[3]][0], spans[k[4] - 1][1] - spans[k[3]][0], -k[0]) for k in sorted(kept, key=lambda k: k[3])]


def licence_scan(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: tuple = RULES) -> DataFrame:
    """Every licence statement in the whole texts of ``docs`` (doc_id, text).

    Returns one row per statement: doc_id, licence, start and length in
    characters, n_sentences, and matched (the words as the document has
    them). Texts without one, null and empty texts have no row.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = LicenceRules(sentences, rules)
        for batch in batches:
            rows = [(i, *m, t[m[1] : m[1] + m[2]]) for i, t in zip(batch["doc_id"], batch["text"]) for m in finder.match(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "licence", "start", "length", "n_sentences", "matched"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, licence string, start long, length long, n_sentences int, matched string"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of all documents: doc_id, licence, start, length, n_sentences, matched."""
    return licence_scan(documents(spark, data_dir))
