"""Language identification of whole texts and of the spans of mixed-language texts.

Training counts letter trigrams per language over all labelled texts.  For a new
text every word gets a log-likelihood under each language that is written in the
word's script; Viterbi decoding with a penalty for every switch then labels the
words, so single odd words do not break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.arrow import slices

UNDETERMINED = "und"
#: First code points of runs of one script, up to the next entry; 0 is any other script.
SCRIPT_STARTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
    (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB10, "other"), (0xFF21, "latin"),
    (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"), (0x323B0, "other"),
)
BUCKETS = 1 << 15
#: What a change of language costs, in nats: about two clear words of evidence.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script that holds at least this share of its training letters.
SCRIPT_SHARE = 0.01
_TOP = 0x323B0
_SLICE = 1 << 20
#: Bytes of text times languages that are decoded at once: about 150 MB of scores.
_TOGETHER = 40 << 20
_SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("language", pa.string())])
_ANSWER = pa.struct([("language", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN))])


def letter_table() -> np.ndarray:
    """The lower-case code point of every letter, 0 for every other character."""
    table = np.zeros(_TOP + 1, np.uint32)
    for code in range(_TOP):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _script_table() -> tuple[np.ndarray, np.ndarray]:
    names = sorted({name for _, name in SCRIPT_STARTS})
    return np.array([s for s, _ in SCRIPT_STARTS]), np.array([names.index(n) for _, n in SCRIPT_STARTS])


def _letters(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded letters of all texts, with a gap around each, and the offset of each text."""
    lengths = np.array([len(t) + 1 if t else 1 for t in texts], np.int64)
    joined = "\n" + "\n".join(t or "" for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    return table[np.minimum(codes, _TOP)], np.cumsum(lengths) - lengths + 1


def _trigrams(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Buckets of the trigrams around the letters at ``at``; a gap marks the edge of a word."""
    before, here, after = letters[at - 1], letters[at], letters[at + 1]
    key = before * np.uint32(0x85EBCA77) ^ here * np.uint32(0x9E3779B1) ^ after * np.uint32(0xC2B2AE3D)
    return ((key ^ key >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(17)).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # trigram bucket x language: log-likelihood
    allowed: np.ndarray  # script x language: whether the language is written in it


def fit(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count trigrams and scripts per language over every labelled text of ``docs``.

    Each task sends one row for each language and bucket it met; what reaches the
    driver is at most ``BUCKETS`` plus the number of scripts for each language.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(letter_table())
    starts, scripts = _script_table()
    width = BUCKETS + scripts.max() + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for texts, languages in _aligned(batch):
                letters, at = _letters(texts.to_pylist(), table.value)
                where = np.flatnonzero(letters)
                owner = np.searchsorted(at, where, side="right") - 1
                names = np.array(languages.to_pylist(), object)
                buckets = _trigrams(letters, where)
                script = BUCKETS + scripts[np.searchsorted(starts, letters[where], side="right") - 1]
                for name in set(names):
                    mine = (names == name)[owner]
                    total = counts.setdefault(name, np.zeros(width, np.int64))
                    total += np.bincount(buckets[mine], minlength=width)
                    total += np.bincount(script[mine], minlength=width)
        for name, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used])],
                ["language", "bucket", "n"],
            )

    rows = (
        docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
        .dropna()
        .mapInArrow(count, "language string, bucket bigint, n bigint")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(set(rows["language"]))
    counts = np.zeros((width, len(languages)))
    counts[rows["bucket"], rows["language"].map({n: i for i, n in enumerate(languages)})] = rows["n"]
    grams, letters = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=0)).astype(np.float32),
        letters >= np.maximum(1, SCRIPT_SHARE * letters.sum(axis=0)),
    )


def _aligned(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    at = 0
    for texts in slices(batch.column(0), _SLICE):
        yield texts, batch.column(1).slice(at, len(texts))
        at += len(texts)


def decode(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word: Viterbi over all texts side by side.

    ``scores`` holds the words of all texts one after the other, ``lengths`` how
    many words each text has.  A label costs ``penalty`` where it differs from the
    word before.  Ties go to staying, then to the first label.
    """
    labels = np.zeros(len(scores), np.uint8)
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1 if len(sizes) else 1), side="right")
    if not len(active) or not active[0]:
        return labels
    came = np.zeros(scores.shape, np.uint8)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    total = scores[starts[: active[0]]].copy()
    last = np.zeros(active[0], np.uint8)
    for step in range(1, len(active) + 1):
        n = active[step] if step < len(active) else 0
        last[n : len(total)] = total[n:].argmax(axis=1)
        if not n:
            break
        total = total[:n]
        best = total.argmax(axis=1)
        entered = (total[np.arange(n), best] - penalty)[:, None]
        at = starts[:n] + step
        came[at] = np.where(entered > total, best[:, None].astype(np.uint8), own)
        total = np.maximum(total, entered) + scores[at]
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = last[:n]
        last[:n] = came[at, last[:n]]
    return labels


def identify(text: Column, model: LanguageModel, spark, penalty: float = SWITCH_PENALTY) -> Column:
    """A struct of ``language``, ``score`` and ``spans`` for each text.

    ``spans`` lists ``start`` and ``stop`` (in characters) and ``language`` of each
    run of words with one label; ``language`` is the one with the most letters, ties
    to the first by name, and ``score`` its share of the letters.  A null text, a text
    without letters, and any text when there was nothing to learn from are
    ``und`` with score 0 and no spans.  Words in a script that no learned language
    uses say nothing and join their neighbours.
    """
    shared = spark.sparkContext.broadcast((letter_table(), model.languages, model.scores, model.allowed))
    starts, scripts = _script_table()

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, languages, *known = shared.value
        names = pa.array([*languages, UNDETERMINED], pa.string())
        for texts in columns:
            parts = []
            # Texts decoded side by side share the steps of the longest; their scores take memory for every language.
            for group in slices(texts, max(_SLICE, _TOGETHER // max(len(languages), 4))):
                words = [_words(part.to_pylist(), table, *known, starts, scripts) for part in slices(group, _SLICE)]
                parts.append(_answers(*map(np.concatenate, zip(*words)), names, penalty))
            yield pa.concat_arrays(parts) if parts else pa.array([], _ANSWER)

    batches.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = "struct<language: string, score: double, spans: array<struct<start: int, stop: int, language: string>>>"
    return F.arrow_udf(batches, kind).asNondeterministic()(text)


def _words(texts, table, likelihood, written_in, starts, scripts):
    """Words per text, and of each word its start, end, letters and scores."""
    letters, offsets = _letters(texts, table)
    inside = letters != 0
    where = np.flatnonzero(inside)
    n = likelihood.shape[1]
    if not len(where) or not n:
        return np.zeros(len(texts), np.int64), *(np.zeros(0, np.int32) for _ in range(2)), np.zeros((0, n), np.float32)
    first = np.flatnonzero(np.diff(where, prepend=-2) > 1)
    begin = where[first]
    size = np.diff(first, append=len(where))
    scores = np.add.reduceat(likelihood[_trigrams(letters, where)], first, axis=0)
    script = scripts[np.searchsorted(starts, letters[begin], side="right") - 1]
    allowed = written_in[script]
    some = allowed.any(axis=1)
    scores = np.where(allowed, scores, np.where(some, -1e6, 0.0)[:, None]).astype(np.float32)
    owner = np.searchsorted(offsets, begin, side="right") - 1
    return np.bincount(owner, minlength=len(texts)), (begin - offsets[owner]).astype(np.int32), size.astype(np.int32), scores


def _answers(counts, begin, size, scores, names: pa.Array, penalty: float) -> pa.Array:
    none = len(names) - 1
    labels = decode(scores - scores.max(axis=1, keepdims=True) if len(scores) else scores, counts, penalty)
    owner = np.repeat(np.arange(len(counts)), counts)
    letters = np.bincount(owner * max(none, 1) + labels, size, minlength=len(counts) * max(none, 1)).reshape(-1, max(none, 1))
    total = letters.sum(axis=1)
    language = np.where(total > 0, letters.argmax(axis=1), none)
    score = np.divide(letters.max(axis=1), total, out=np.zeros(len(counts)), where=total > 0)
    change = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels.astype(int), prepend=-1) != 0))
    ends = np.append(change[1:], len(labels)).astype(np.int64) - 1 if len(change) else change
    spans = pa.StructArray.from_arrays(
        [pa.array(begin[change]), pa.array((begin + size)[ends]), names.take(pa.array(labels[change]))],
        ["start", "stop", "language"],
    )
    edges = np.searchsorted(owner[change], np.arange(len(counts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [names.take(pa.array(language)), pa.array(score), pa.ListArray.from_arrays(pa.array(edges), spans)],
        ["language", "score", "spans"],
    )
