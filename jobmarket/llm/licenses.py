"""License scan: an exact set-similarity join of text blocks with license templates.

The words of all templates are ordered by how often the whole corpus uses them.  A
block that holds enough of a template must hold one of the template's rarest words
(prefix filter), be long enough (length filter) and, counted from there in the common
order, still have enough words to come (positional filter).  Few blocks are left to
verify.  Short phrases must stand word by word; notices count by containment.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm.arrow import slices

#: Phrases that state a license, word by word, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: More names of licenses.
NAMED_LICENSES = {
    "mit license": "mit", "apache license": "apache", "bsd license": "bsd", "mozilla public license": "mpl",
    "creative commons attribution": "cc-by", "creative commons zero": "cc0",
}
#: Paragraphs of common notices, each found when a block holds most of its words.
NOTICES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files to deal in the software without restriction",
        "the software is provided as is without warranty of any kind express or implied including but not limited to "
        "the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the "
        "authors or copyright holders be liable for any claim damages or other liability whether in an action of "
        "contract tort or otherwise arising from out of or in connection with the software or the use or other "
        "dealings in the software",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met",
        "this software is provided by the copyright holders and contributors as is and any express or implied "
        "warranties including but not limited to the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed in no event shall the copyright holder or contributors be liable for any "
        "direct indirect incidental special exemplary or consequential damages including but not limited to "
        "procurement of substitute goods or services loss of use data or profits or business interruption however "
        "caused and on any theory of liability whether in contract strict liability or tort including negligence or "
        "otherwise arising in any way out of the use of this software even if advised of the possibility of such damage",
    ],
    "gpl": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation",
        "this program is distributed in the hope that it will be useful but without any warranty without even the "
        "implied warranty of merchantability or fitness for a particular purpose",
    ],
    "apache": [
        "you may not use this file except in compliance with the license you may obtain a copy of the "
        "license at http www apache org licenses",
        "unless required by applicable law or agreed to in writing software distributed under the license is "
        "distributed on an as is basis without warranties or conditions of any kind either express or implied",
    ],
}
CONTAINMENT = 0.8
#: Bytes of words stay (A-Z lower-cased), all others become blanks; bytes above 0x7F belong to words.
_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


def word_order(docs: DataFrame, words: set[str], text_column: str = "text") -> list[bytes]:
    """The given words from rarest to most frequent over all texts of ``docs``."""
    wanted = {w.encode() for w in words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for part in slices(batch.column(0), 1 << 22):
                for text in part.to_pylist():
                    total.update(filter(wanted.__contains__, split_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"]
        )

    rows = docs.select(text_column).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    uses = {bytes(r.word): r.n for r in rows.collect()}  # one row for each template word at most
    return sorted(wanted, key=lambda w: (uses.get(w, 0), w))


def scan(
    text: Column, order: list[bytes], spark: SparkSession, phrases: dict[str, str], notices: dict[str, list[str]],
    containment: float = CONTAINMENT,
) -> Column:
    """License marks of a text: a struct of ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` lists every place where a phrase's words stand consecutively: ``phrase``
    and ``start`` (word number from 0).  ``notices`` lists every block that holds at least
    ``containment`` of the distinct words of one of a label's paragraphs: ``label``, ``start``
    and ``share``.  Blocks are twice as long as the paragraph and overlap by half, so a
    paragraph of any length lies whole within one.  A null or empty text has no words.
    """
    number = {w: i + 1 for i, w in enumerate(order)}
    exact = [(p, [number[w.encode()] for w in p.split()]) for p in phrases]
    loose = [
        (label, len(t.split()), sorted({number[w.encode()] for w in t.split()}))
        for label, paragraphs in notices.items() for t in paragraphs
    ]

    def places(ids: np.ndarray, first: np.ndarray, last: np.ndarray, phrase: list[int]) -> np.ndarray:
        rarest = phrase.index(min(phrase))
        starts = np.flatnonzero(ids == phrase[rarest]) - rarest
        owner = np.searchsorted(first, starts + rarest, side="right") - 1
        starts = starts[(starts >= first[owner]) & (starts + len(phrase) <= last[owner])]
        for i, word in enumerate(phrase):
            starts = starts[ids[starts + i] == word]
        return starts

    def blocks(
        ids: np.ndarray, first: np.ndarray, last: np.ndarray, step: int, notice: list[int]
    ) -> list[tuple[int, int, float]]:
        need = math.ceil(containment * len(notice) - 1e-9)
        hits = np.flatnonzero(np.isin(ids, notice[: len(notice) - need + 1]))
        owner = np.searchsorted(first, hits, side="right") - 1
        block = (hits - first[owner]) // step
        found = []
        for doc, at in sorted({(d, b) for d, k in zip(owner.tolist(), block.tolist()) for b in (k - 1, k) if b >= 0}):
            begin = int(first[doc]) + at * step
            end = min(begin + 2 * step, int(last[doc]))
            if end - begin < need:
                continue
            held = np.unique(ids[begin:end])
            held = held[held > 0]
            common = 0
            for i, word in enumerate(notice):
                rest = len(held) - int(np.searchsorted(held, word))
                if common + min(rest, len(notice) - i) < need:
                    break
                common += bool(rest) and held[len(held) - rest] == word
            if common >= need:
                found.append((doc, at * step, common / len(notice)))
        return found

    def scanned(texts: list[str | None]) -> list[dict]:
        words = [split_words(t) for t in texts]
        sizes = np.array([len(w) for w in words])
        last = np.cumsum(sizes)
        first = last - sizes
        look = number.get
        ids = np.fromiter((look(w, 0) for row in words for w in row), np.int32, int(last[-1]))
        rows = [{"n_words": n, "phrases": [], "notices": []} for n in sizes.tolist()]
        for phrase, codes in exact:
            for start in places(ids, first, last, codes).tolist():
                doc = int(np.searchsorted(first, start, side="right")) - 1
                rows[doc]["phrases"].append({"phrase": phrase, "start": start - int(first[doc])})
        for label, length, codes in loose:
            for doc, start, share in blocks(ids, first, last, length, codes):
                rows[doc]["notices"].append({"label": label, "start": start, "share": share})
        return rows

    kind = pa.struct([
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("phrase", pa.string()), ("start", pa.int64())]))),
        ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())]))),
    ])

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([row for part in slices(texts, 1 << 21) for row in scanned(part.to_pylist())], kind)

    batches.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    returned = (
        "struct<n_words: bigint, phrases: array<struct<phrase: string, start: bigint>>, "
        "notices: array<struct<label: string, start: bigint, share: double>>>"
    )
    return F.arrow_udf(batches, returned).asNondeterministic()(text)
