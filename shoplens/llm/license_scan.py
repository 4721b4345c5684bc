"""Licences that texts state, by phrase, header or whole notice, and where.

Each template (a phrase or a notice) is indexed by word and position. A text is looked up by
its rarest licence words first: the places of the rarest word of a template's key phrase
give possible starts, and each further word, from rare to common, keeps those starts at which
it stands in its own place. What remains are all places of the phrase. A notice must then also
have its other key phrases and most of its words about where the template has them.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import text_slices
from shoplens.llm.tokens import arrow_schema

# Letters a-z, digits and everything beyond ASCII make words; A-Z are read as a-z.
_WORD_BYTES = (string.ascii_lowercase + string.digits).encode()
_TO_WORDS = bytes(b + 32 if chr(b) in string.ascii_uppercase else b if b >= 0x80 or b in _WORD_BYTES else 32
                  for b in range(256))
# Share of a notice's words that must stand near their place, and how far off they may be
# as a share of the notice's length.
MIN_SHARE, SLACK = 0.8, 0.1


def text_words(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Template:
    """A phrase or notice that states the licence ``label``.

    ``keys`` are phrases of it that must occur word for word; by default the whole text.
    """
    name: str
    label: str
    text: str
    keys: tuple[str, ...] = ()

    @cached_property
    def words(self) -> list[bytes]:
        return text_words(self.text.encode())

    @cached_property
    def key_phrases(self) -> list[tuple[int, list[bytes]]]:
        """Each key phrase's place in the template and its words."""
        phrases = [text_words(key.encode()) for key in self.keys or (self.text,)]
        return [(next(i for i in range(len(self.words)) if self.words[i:i + len(p)] == p), p) for p in phrases]

    @cached_property
    def required(self) -> frozenset[bytes]:
        return frozenset(word for _, phrase in self.key_phrases for word in phrase)


def phrase(text: str, label: str) -> Template:
    return Template(text, label, text)


# Public licence notices and the usual ways of naming a licence.
NOTICES = [
    phrase("gnu general public license version 3", "gpl-3"),
    phrase("gnu general public license version 2", "gpl-2"),
    phrase("gnu lesser general public license", "lgpl"),
    phrase("gnu affero general public license", "agpl"),
    phrase("mozilla public license", "mpl"),
    phrase("spdx license identifier mit", "mit"),
    phrase("spdx license identifier apache 2 0", "apache-2"),
    phrase("spdx license identifier gpl 3 0", "gpl-3"),
    phrase("spdx license identifier gpl 2 0", "gpl-2"),
    phrase("spdx license identifier bsd 3 clause", "bsd"),
    phrase("creative commons attribution noncommercial", "cc-by-nc"),
    phrase("creative commons attribution sharealike", "cc-by-sa"),
    Template("MIT notice", "mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
             ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Template("Apache header", "apache-2", """
        you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""", ("www apache org licenses license 2 0",)),
    Template("BSD conditions", "bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""",
             ("redistribution and use in source and binary forms", "with or without modification")),
    Template("ISC notice", "isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
             ("for any purpose with or without fee is hereby granted",)),
]


def _count_files(batches, vocabulary: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    files = Counter()
    for _, texts in text_slices(batches):
        for text in texts:
            files.update(vocabulary.intersection(text_words(text)))
    yield pa.record_batch([pa.array(list(files), pa.binary()), pa.array(list(files.values()), pa.int64())], names=["word", "files"])


def word_rarity(docs: DataFrame, vocabulary: frozenset[bytes], id_col: str = "doc_id", text_col: str = "text") -> list[bytes]:
    """The licence words from rare to common, by how many of all texts hold them."""
    counts = (docs.select(id_col, text_col).mapInArrow(partial(_count_files, vocabulary=vocabulary), "word binary, files long")
              .groupBy("word").agg(F.sum("files").alias("files")))
    files = {bytes(row["word"]): row["files"] for row in counts.collect()}  # as many as licence words
    return sorted(vocabulary, key=lambda word: (files.get(word, 0), word))


class _Matcher:
    def __init__(self, templates: list[Template], by_rarity: list[bytes]):
        self.templates = templates
        self.vocabulary = frozenset(by_rarity)
        rank = {word: i for i, word in enumerate(by_rarity)}
        # Postings of each key phrase: its words with their positions, the rarest first.
        self.postings = {t.name: [(offset, sorted(enumerate(p), key=lambda posting: rank[posting[1]]))
                                  for offset, p in t.key_phrases] for t in templates}

    def places(self, words: list[bytes]) -> list[tuple[str, str, int, float]]:
        """(template, label, start, share of the template's words in place) of each place."""
        held = self.vocabulary.intersection(words)
        likely = [t for t in self.templates if t.required <= held]
        if not likely:
            return []
        found = {word: [] for t in likely for word in t.words}
        for i, word in enumerate(words):
            if word in found:
                found[word].append(i)
        at = {word: np.array(places, np.int64) for word, places in found.items()}
        return [place for t in likely for place in self._template_places(t, at)]

    def _template_places(self, template: Template, at: dict[bytes, np.ndarray]) -> Iterator[tuple[str, str, int, float]]:
        slack = int(SLACK * len(template.words))
        (first, postings), *others = self.postings[template.name]
        starts = self._phrase_starts(postings, at) - first
        for offset, postings in others:
            starts = starts[_near(self._phrase_starts(postings, at), starts + offset, slack)]
        if len(starts):
            share = sum(_near(at[word], starts + i, slack).astype(float) for i, word in enumerate(template.words))
            share /= len(template.words)
            for start, part in zip(starts.tolist(), share.tolist()):
                if part >= MIN_SHARE:
                    yield template.name, template.label, max(start, 0), part

    @staticmethod
    def _phrase_starts(postings: list[tuple[int, bytes]], at: dict[bytes, np.ndarray]) -> np.ndarray:
        """Where all words of a phrase stand in a row."""
        (position, rarest), *others = postings
        starts = at[rarest] - position
        for position, word in others:
            starts = starts[_near(at[word], starts + position, 0)]
        return starts


def _near(places: np.ndarray, wanted: np.ndarray, slack: int) -> np.ndarray:
    """Whether each wanted place has one of ``places`` (sorted) at most ``slack`` away."""
    after = np.searchsorted(places, wanted - slack)
    found = np.append(places, np.iinfo(np.int64).max)[after]
    return found <= wanted + slack


def _scan(batches, matcher: _Matcher, out: pa.Schema) -> Iterator[pa.RecordBatch]:
    names = [field.name for field in out.field(2).type.value_type]
    for ids, texts in text_slices(batches):
        words = list(map(text_words, texts))
        places = [[dict(zip(names, place)) for place in matcher.places(each)] for each in words]
        yield pa.record_batch([pa.array(ids, out.field(0).type), pa.array(list(map(len, words)), pa.int64()),
                               pa.array(places, out.field(2).type)], schema=out)


def license_places(docs: DataFrame, templates: list[Template], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, n_words and places of every row; null and empty texts have none.

    ``places`` lists template, label, start (a word, from 0) and share (of the template's words
    in place). Every place of a phrase is listed, repeated and overlapping ones too.
    """
    vocabulary = frozenset(word for t in templates for word in t.words)
    matcher = _Matcher(templates, word_rarity(docs, vocabulary, id_col, text_col))
    picked = docs.select(id_col, text_col)
    place = F.struct(F.lit("").alias("template"), F.lit("").alias("label"), F.lit(0).cast("long").alias("start"),
                     F.lit(0.0).alias("share"))
    schema = picked.select(id_col, F.lit(0).cast("long").alias("n_words"), F.array(place).alias("places")).schema
    return picked.mapInArrow(partial(_scan, matcher=matcher, out=arrow_schema(schema)), schema)
