"""Token ids of a corpus as flat binary files for memory-mapped reading.

A corpus folder holds, for each shard, ``<shard>.ids`` (token ids of its documents one
after the other, unsigned 16-bit if the vocabulary fits, else 32-bit, little-endian),
``<shard>.offsets`` (signed 64-bit: where each document starts, and the end) and
``<shard>.docs`` (signed 64-bit document ids).  The shards follow each other in order
of document id; the manifest gives each shard's ``base``, the number of tokens before it.
"""

from __future__ import annotations

import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.arrow import Remembered, ranges, slices
from jobmarket.session import checkpoint_root

_SLICE = 8 << 20
#: Distinct words whose ids a task remembers before it starts anew.
REMEMBERED = 500_000
#: Words of letters that the tokenizer gets as one text.
_GROUP = 64
#: How the vocabulary marks tokens that end a word.
_WORD_END = "</w>"
_MANIFEST = "shard int, name string, documents bigint, tokens bigint, width int"


def _parts(word: str) -> list[str]:
    """A word without the stops and commas after it, and those: tokens never span the two.

    The tokenizer ignores case, so plain words are looked up in lower case.
    """
    core = word.rstrip(".,")
    if core.isascii():
        core = last = core.lower()
    else:  # normalizing can split the last letter into a letter and a mark, which joins the stop after it
        last = unicodedata.normalize("NFC", core[-1]).lower()
    return [core, word[len(core) :]] if last[-1:].isalnum() else [word]


@lru_cache(maxsize=1)  # the tasks of one worker process share what they remember
def _encoder(tokenizer: str):
    """A function from a text column to its ids, one after the other, and where each text ends.

    Words between blanks are encoded by themselves and remembered, which needs a
    tokenizer that ignores case, drops white space and merges letters or digits with nothing else.
    """
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True  # their names in a text are ordinary text
    vocabulary = model.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[number for token, number in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def batch(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of letters go to the tokenizer many at a time, and are told apart by the tokens that end a word."""
        letters = [i for i, word in enumerate(words) if word.isalpha()]
        single = [i for i, word in enumerate(words) if not word.isalpha()]
        groups = [letters[at : at + _GROUP] for at in range(0, len(letters), _GROUP)]
        order, flat, sizes = [], [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for group, ids in zip(groups, batch([" ".join([words[i] for i in group]) for group in groups])):
            stops = np.flatnonzero(ends_word[ids]) + 1
            if len(stops) == len(group):
                order.extend(group)
                flat.append(ids)
                sizes.append(np.diff(stops, prepend=0))
            else:  # normalizing split a letter into a letter and a mark
                single.extend(group)
        rest = batch([words[i] for i in single])
        flat = np.concatenate(flat + rest)
        sizes = np.concatenate([*sizes, np.array([len(ids) for ids in rest], np.int64)])
        place = np.argsort(np.array(order + single, np.int64))
        return flat[ranges((np.cumsum(sizes) - sizes)[place], sizes[place])], sizes[place]

    parts = Remembered(encode, REMEMBERED)

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found, ends = parts.ids(map(_parts, words))
        return found, np.diff(ends, prepend=0)

    remembered = Remembered(encode_words, REMEMBERED)

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = rows.flatten().dictionary_encode()
        remembered.start()
        numbers = remembered.numbers(words.dictionary.to_pylist())
        return remembered.gather(numbers[words.indices.to_numpy()], pc.list_value_length(rows).to_numpy())

    return encode_texts


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, vocabulary: int,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Encode ``docs`` in order of id into shards under ``folder``; returns the manifest.

    ``tokenizer`` is the JSON text of a tokenizer that ignores case, drops white space and
    merges letters or digits with nothing else.  Every
    document ends with ``end_id``; a null text has only that.  Rows with equal ids
    follow each other in any order; rows without an id come first and are stored as
    the smallest 64-bit integer.  Each attempt of a task writes files of its own name
    and the manifest lists those of the attempt that succeeded, so a lost executor
    leaves at most unlisted files.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    model = spark.sparkContext.broadcast(tokenizer)
    width = 2 if vocabulary <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(model.value)
        target, path = fs.FileSystem.from_uri(folder)
        target.create_dir(path)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex[:8]}"
        documents, tokens = 0, 0
        with (
            target.open_output_stream(f"{path}/{name}.ids") as ids,
            target.open_output_stream(f"{path}/{name}.offsets") as offsets,
            target.open_output_stream(f"{path}/{name}.docs") as keys,
        ):
            offsets.write(np.zeros(1, "<i8"))
            for batch in batches:
                keys.write(batch.column(0).fill_null(-(2**63)).to_numpy().astype("<i8"))
                for part in slices(batch.column(1), _SLICE):
                    found, ends = encode(part)
                    ids.write(np.insert(found, ends, end_id).astype(f"<u{width}"))
                    ends = tokens + ends + np.arange(1, len(part) + 1)
                    offsets.write(ends.astype("<i8"))
                    documents, tokens = documents + len(part), int(ends[-1])
        if documents:
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "name": name, "documents": documents, "tokens": tokens, "width": width}],
                pa.schema([("shard", pa.int32()), ("name", pa.string()), ("documents", pa.int64()),
                           ("tokens", pa.int64()), ("width", pa.int32())]),
            )

    written = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(write, _MANIFEST)
        .checkpoint()
    )
    # One row for each shard, so one task can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _mapped(source: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file as an array: memory-mapped where the file system is local, else read."""
    if isinstance(source, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with source.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed shards: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` counts the tokens of all documents before it; ``ids`` are packed
    little-endian unsigned 32-bit integers and ``ids_crc32`` their checksum.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                name = f"{path}/{shard['name']}"
                ids = _mapped(source, f"{name}.ids", f"<u{shard['width']}")
                offsets, keys = _mapped(source, f"{name}.offsets", "<i8"), _mapped(source, f"{name}.docs", "<i8")
                for at in range(0, len(keys), 1000):
                    ends = offsets[at : at + 1001]
                    rows = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([None if k == -(2**63) else int(k) for k in keys[at : at + 1000]], pa.int64()),
                         pa.array(shard["base"] + ends[:-1]), pa.array(np.diff(ends)),
                         pa.array([zlib.crc32(r) for r in rows], pa.int64()), pa.array(rows, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                    )

    # A task for each shard: the manifest is so small that Spark would give it all to one.
    shards = manifest.repartitionByRange(max(1, manifest.count()), "shard")
    return shards.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary")
