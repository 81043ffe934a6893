"""Finding licence notices in documents.

Two findings per document: where the words of a licence's name stand
consecutively, and which blocks of text hold most words of a licence's text,
of its standard file header or of a usual one-line notice.  The second is an
exact set-similarity join between the blocks of all documents and these
notices.  Words are ordered by how often the whole corpus uses them, rarest
first.  A block can only reach the containment threshold if it holds one of a
notice's rarest words (prefix filter), has enough words (length filter), and
still can reach it with the words not yet compared (positional filter), so
common words are hardly ever looked at.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Names of licences, and the label each one gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Notice(NamedTuple):
    """A text that puts a document under a licence.

    ``mark`` are consecutive words that tell it from the notices of other
    licences.  Short notices need one, as they differ in a word or two.
    """

    label: str
    text: str
    mark: str = ""


#: Labels of the whole texts in ``license_texts``, with their marks.  Licences
#: of a family share nearly all words, so one text stands for several of them.
TEXTS = {
    "apache-2.0": {"apache": ""},
    "artistic-1.0": {"artistic": ""},
    "bsd-2-clause": {"bsd": ""},
    "bsd-3-clause": {"bsd": ""},
    "cc-by-sa-4.0": {
        "cc-by": "attribution 4 0 international public license",
        "cc-by-nc": "attribution noncommercial 4 0 international public license",
        "cc-by-nc-nd": "attribution noncommercial noderivatives 4 0 international public license",
        "cc-by-nc-sa": "attribution noncommercial sharealike 4 0 international public license",
        "cc-by-nd": "attribution noderivatives 4 0 international public license",
        "cc-by-sa": "attribution sharealike 4 0 international public license",
    },
    "cc0-1.0": {"cc0": ""},
    "gfdl-1.3": {"gfdl": ""},
    "gpl-1": {"gpl": ""},
    "gpl-2": {"gpl": ""},
    "gpl-3": {"gpl": "", "agpl": "remote network interaction"},
    "isc": {"isc": ""},
    "lgpl-2": {"lgpl": "work that uses the library"},
    "lgpl-2.1": {"lgpl": "work that uses the library"},
    "lgpl-3": {"lgpl": "combined work"},
    "mit": {"mit": ""},
    "mpl-1.1": {"mpl": ""},
    "mpl-2.0": {"mpl": ""},
    "unlicense": {"unlicense": ""},
    "zlib": {"zlib": ""},
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
    "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details."
)
_GNU = {
    "agpl": "GNU Affero General Public License",
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}

#: Standard file headers and usual one-line notices.
HEADERS = [
    Notice("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    Notice(
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS "
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
        "and limitations under the License.",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "source and binary forms",
    ),
    Notice("bsd", "Use of this source code is governed by a BSD-style license", "bsd"),
    Notice("bsd", "Released under the BSD license", "bsd"),
    Notice("isc", "Released under the ISC license", "isc"),
    Notice("mit", "Released under the MIT license", "the mit"),
    Notice("mpl", "Subject to the terms of the Mozilla Public License, version 2.0", "mozilla"),
    Notice("mpl", "Licensed under the Mozilla Public License, version 2.0", "mozilla"),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "mozilla",
    ),
    Notice("cc-by", "Licensed under a Creative Commons Attribution license", "attribution license"),
    *(Notice(x, f"This work is licensed under the {name} version 3", f"under the {name}") for x, name in _GNU.items()),
    *(Notice(x, _GNU_HEADER.format(name), f"terms of the {name}") for x, name in _GNU.items()),
    *(
        Notice(x, f"{start} {name} {version}", f"{name} {version}")
        for x, long_name in _CREATIVE_COMMONS.items()
        for start, name in (
            ("Licensed under", x),
            ("This work is licensed under a Creative Commons", long_name),
        )
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    ),
]


def known_notices() -> list[Notice]:
    """The headers, and the whole licence texts that come with the library."""
    folder = resources.files("freightflow.llm") / "license_texts"
    texts = {name: (folder / f"{name}.txt").read_text(encoding="utf-8") for name in TEXTS}
    return HEADERS + [Notice(label, texts[name], mark) for name in TEXTS for label, mark in TEXTS[name].items()]


# Lower-cases A-Z, keeps digits, letters and all bytes of other characters,
# and turns the rest into spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased."""
    return (text or "").encode().translate(WORD_BYTES).split()


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often the corpus uses each of ``words``, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                own = Counter(words_of(text.as_py()))
                for word in own.keys() & words:
                    total[word] += own[word]
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"]
        )

    counts = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return dict.fromkeys(words, 0) | {bytes(r["word"]): r["n"] for r in counts.collect()}


class _Sought(NamedTuple):
    """A notice with its distinct words in ascending order of corpus frequency."""

    label: str
    words: list[bytes]
    #: How many of the words a block must hold.
    least: int
    #: The rarest words; a block with enough words holds one of them.
    prefix: list[bytes]
    mark: bytes
    #: Blocks are twice as long and overlap by half, so that the notice lies whole in one.
    step: int

    def containment(self, held: set[bytes]) -> float:
        """Share of the words in ``held``, or 0 if there are too few."""
        if len(held) < self.least:
            return 0.0
        missing = 0
        for word in self.words:
            missing += word not in held
            if len(self.words) - missing < self.least:
                return 0.0
        return (len(self.words) - missing) / len(self.words)


class NoticeIndex:
    """Notices by their rarest words."""

    def __init__(self, notices: list[Notice], frequency: dict[bytes, int], threshold: float) -> None:
        self.notices: list[_Sought] = []
        self.prefixes: dict[bytes, list[int]] = {}
        for i, notice in enumerate(notices):
            words = words_of(notice.text)
            ordered = sorted(set(words), key=lambda w: (frequency[w], w))
            least = max(1, math.ceil(threshold * len(ordered) - 1e-9))
            prefix = ordered[: len(ordered) - least + 1]
            mark = b" ".join(words_of(notice.mark))
            self.notices.append(_Sought(notice.label, ordered, least, prefix, mark, max(len(words), 1)))
            for word in prefix:
                self.prefixes.setdefault(word, []).append(i)

    def matches(self, words: list[bytes]) -> list[tuple[int, str, float]]:
        """First word, label and containment of every matching block."""
        seen = set(words)
        near = {i for word in self.prefixes.keys() & seen for i in self.prefixes[word]}
        # What the whole document does not hold, none of its blocks does.
        sought = [self.notices[i] for i in near if self.notices[i].containment(seen)]
        if not sought:
            return []
        places: dict[bytes, list[int]] = {word: [] for notice in sought for word in notice.prefix}
        for at, word in enumerate(words):
            if word in places:
                places[word].append(at)
        found: dict[tuple[int, str], float] = {}
        for notice in sought:
            blocks = {at // notice.step for word in notice.prefix for at in places[word]}
            for block in blocks | {max(block - 1, 0) for block in blocks}:
                start = block * notice.step
                own = words[start : start + 2 * notice.step]
                share = notice.containment(set(own))
                if share and (not notice.mark or b" %b " % notice.mark in b" %b " % b" ".join(own)):
                    found[start, notice.label] = max(share, found.get((start, notice.label), 0.0))
        return [(start, label, share) for (start, label), share in sorted(found.items())]


FOUND = (
    "struct<n_words: bigint, names: array<struct<label: string, start: bigint>>, "
    "blocks: array<struct<label: string, start: bigint, containment: double>>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    notices: list[Notice] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Licence names and notices in every whole document.

    Returns ``doc_id, n_words``, ``names`` (label and first word of every
    place where a licence's name stands) and ``blocks`` (label, first word
    and containment of every block that holds at least ``threshold`` of a
    notice's distinct words, and its mark).  A null or empty text has no words and no
    findings; repeated rows give repeated results; other columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = known_notices() if notices is None else notices
    frequency = word_frequencies(docs, {word for notice in notices for word in words_of(notice.text)})
    index = NoticeIndex(notices, frequency, threshold)
    names = [([w.encode() for w in phrase.split()], label) for phrase, label in phrases.items()]

    def places(words: list[bytes]) -> list[dict]:
        found = []
        for name, label in names:
            at = -1
            for _ in range(words.count(name[0])):
                at = words.index(name[0], at + 1)
                if words[at : at + len(name)] == name:
                    found.append({"label": label, "start": at})
        return sorted(found, key=lambda place: (place["start"], place["label"]))

    @arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        n_words, all_names, all_blocks = [], [], []
        for text in texts.to_pylist():
            words = words_of(text)
            n_words.append(len(words))
            all_names.append(places(words))
            all_blocks.append(
                [{"label": x, "start": s, "containment": c} for s, x, c in index.matches(words)]
            )
        label, start = pa.field("label", pa.string()), pa.field("start", pa.int64())
        contained = pa.field("containment", pa.float64())
        return pa.StructArray.from_arrays(
            [
                pa.array(n_words, pa.int64()),
                pa.array(all_names, pa.list_(pa.struct([label, start]))),
                pa.array(all_blocks, pa.list_(pa.struct([label, start, contained]))),
            ],
            ["n_words", "names", "blocks"],
        )

    return docs.select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*")
