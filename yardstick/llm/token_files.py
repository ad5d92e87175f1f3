"""Token ids of a corpus in compressed binary files with access to single documents.

A data file holds one zstandard frame per document, each the document's ids as little-endian
unsigned numbers (16 bits if the vocabulary allows it, else 32). All frames share one dictionary,
which makes short documents small; it lies beside the data under the SHA-1 of its bytes. The index,
a table, has for each document its file, offset, length, dictionary and number of ids, so any
document can be read without its neighbours.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yardstick.llm.storage import add_earlier_totals, hash_share, new_file, new_folder, open_file, small_batches, store

# Letters whose class no version of Unicode has changed: Latin, Greek and Cyrillic.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώА-я"
PLAIN = rf"[\t-\r -~{LETTERS}]*"
# How a byte-level tokenizer splits plain text into words before it merges bytes within each.
SPLIT = rf" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s0-9{LETTERS}]+|\s+(?!\S)|\s+"


class WordEncoder:
    """Encodes texts with a tokenizer file, keeping the ids of words that it has met.

    Byte-level tokenizers treat words apart, so a text's ids are those of its words in turn. Texts
    with other than plain characters, and all texts of other kinds of tokenizer, go to the
    tokenizer whole."""

    def __init__(self, definition: str, most_words: int = 900_000):
        self.definition, self.most_words = definition, most_words

    def __getstate__(self):
        return {"definition": self.definition, "most_words": self.most_words}

    @cached_property
    def _tools(self):
        tokenizer, known = Tokenizer.from_str(self.definition), json.loads(self.definition)
        tokenizer.encode_special_tokens = True
        split = known["pre_tokenizer"] or {}
        apart = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
                 and not known["normalizer"] and not known["truncation"] and not known["padding"])
        return tokenizer, re.compile(SPLIT), re.compile(PLAIN) if apart else None

    @cached_property
    def _words(self) -> dict[str, bytes]:
        return {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tools[0].encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    @cached_property
    def _sizes(self) -> np.ndarray:
        """Bytes of text behind each id."""
        sizes = np.ones(self._tools[0].get_vocab_size(), np.int64)
        for token, i in self._tools[0].get_vocab(with_added_tokens=False).items():
            sizes[i] = len(token)  # a byte-level vocabulary writes each byte as one character
        return sizes

    def _one_by_one(self, words: list[str]) -> list[bytes]:
        """The ids of each word of letters, from one call of the tokenizer for all: line ends keep the words
        apart, and the bytes behind the ids tell where each word ends."""
        if not words:
            return []
        joined = self._tools[0].encode_batch_fast(["\n" + "\n".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, "<u4")
        ends = np.cumsum([1 + len(w.encode()) for w in words])
        after = (4 * (np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1)).tolist()
        data = ids.tobytes()
        return [data[a + 4:b] for a, b in zip([0, *after], after, strict=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text as little-endian unsigned 32-bit integers."""
        _, split, plain = self._tools
        words = [split.findall(t) if plain and plain.fullmatch(t) else None for t in texts]
        distinct, known = set().union(*filter(None, words)), self._words
        if len(known) > self.most_words:
            known.clear()
        missing = distinct.difference(known)
        letters = [w for w in missing if w.lstrip(" ").isalpha()]
        known.update(zip(letters, self._one_by_one(letters), strict=True))
        others = list(missing.difference(letters))
        known.update(zip(others, self._whole(others), strict=True))
        return [self._whole([t])[0] if w is None else b"".join(map(known.__getitem__, w)) for t, w in zip(texts, words, strict=True)]


def _dictionary(documents: DataFrame, encoder, width: str, size: int, samples: int) -> bytes:
    """A dictionary trained on the serialised ids of about ``samples`` texts of at most 8 kB."""
    share = samples / max(1, documents.count())

    @F.arrow_udf("binary")
    def serialise(texts: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(x, "<u4").astype(width).tobytes() for x in encoder.value.encode(texts.to_pylist())],
                        pa.binary())

    short = documents.where((F.octet_length("text") <= 8000) & (hash_share(F.struct("key", "text"), 9) < share))
    ids = [bytes(r[0]) for r in short.select(serialise("text")).limit(2 * samples).collect()]
    try:
        return zstandard.train_dictionary(size, ids).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few texts to train on: their bytes serve as they are
        return b"".join(ids)[:size]


@lru_cache(4)
def _unpacker(dictionary: str) -> zstandard.ZstdDecompressor:
    with open_file(dictionary) as file:
        data = file.read()
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)


def write_tokens(documents: DataFrame, key: str, text: str, tokenizer: str, end_id: int,
                 dictionary_size: int = 65_536, samples: int = 1000) -> DataFrame:
    """Encode every whole text, write the ids in ascending order of ``key``, and return the index.

    ``tokenizer`` is the path of a tokenizer file; ``end_id`` follows each document's ids. Null
    texts count as empty. Index columns: ``key``, ``file``, ``offset``, ``length``, ``width``,
    ``dictionary``, ``start`` (ids of all documents before) and ``n_tokens``. Rows with equal keys
    keep their own entries, in any order; null keys come first."""
    spark = documents.sparkSession
    small_batches(spark)
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    width = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    encoder = spark.sparkContext.broadcast(WordEncoder(definition))  # the size of the tokenizer file
    dictionary = _dictionary(rows, encoder, width, dictionary_size, samples)
    folder = new_folder(spark, "token-files")
    with new_file(folder, f"{hashlib.sha1(dictionary).hexdigest()}.dictionary") as (dictionary_file, stream):
        stream.write(dictionary)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        part, offset, before = TaskContext.get().partitionId(), 0, 0
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if shared:
            shared.precompute_compress(level=3)  # else every document would prepare it anew
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared)
        with new_file(folder, f"{part:06d}.tokens") as (address, stream):
            for batch in batches:
                places = []
                for data in encoder.value.encode(batch.column("text").to_pylist()):
                    ids = np.frombuffer(data + end, "<u4")
                    frame = packer.compress(ids.astype(width).tobytes())
                    stream.write(frame)
                    places.append((offset, len(frame), before, len(ids), before + len(ids)))
                    offset, before = offset + len(frame), before + len(ids)
                columns = np.array(places, np.int64).reshape(-1, 5).T
                n = len(places)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array([address] * n, pa.string()), pa.array([width] * n, pa.string()),
                     pa.array([dictionary_file] * n, pa.string()), pa.array(np.full(n, part, np.int32)),
                     *map(pa.array, columns)],
                    names=["key", "file", "width", "dictionary", "part", "offset", "length", "start", "n_tokens", "end"])

    order = F.col("key").asc_nulls_first()
    kind = rows.schema["key"].dataType.simpleString()
    index = store(rows.repartitionByRange(order).sortWithinPartitions(order).mapInArrow(
        write, f"key {kind}, file string, width string, dictionary string, part int, offset long, length long, "
               "start long, n_tokens long, end long"), "token-index")
    return add_earlier_totals(index, "part", {"start": "end"}).drop("part", "end").withColumnRenamed("key", key)


def read_tokens(index: DataFrame) -> DataFrame:
    """The rows of ``index`` (all, or any choice of documents) with column ``ids`` added: the
    document's ids as little-endian unsigned 32-bit integers, read from the files."""
    small_batches(index.sparkSession)

    @F.arrow_udf("binary")
    def read(files: pa.Array, offsets: pa.Array, lengths: pa.Array, widths: pa.Array, dictionaries: pa.Array) -> pa.Array:
        out, opened, now = [], None, ""
        for file, offset, length, width, dictionary in zip(*(c.to_pylist() for c in (
                files, offsets, lengths, widths, dictionaries)), strict=True):
            if file != now:
                opened, now = open_file(file), file
            opened.seek(offset)
            out.append(np.frombuffer(_unpacker(dictionary).decompress(opened.read(length)), width).astype("<u4").tobytes())
        return pa.array(out, pa.binary())

    return index.withColumn("ids", read("file", "offset", "length", "width", "dictionary"))

