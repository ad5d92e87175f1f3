"""Find test items of a benchmark inside documents, however long the documents are.

An item is found where a document has at least ``share`` of the item's five-word shingles; an item of
three or four words, where the document has these words in a row. Documents
are cut into overlapping windows whose length suits the items of one size class, so a short item
fills a good part of some window; windows and items that agree in any of 64 MinHash values are
candidates, and each candidate is verified on the words themselves, over the whole document.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from yardstick.llm.storage import hash_share, small_batches, store

WORDS, FEWEST, HASHES, FINEST = 5, 3, 64, 16
_BASE, _JOIN = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_random = np.random.default_rng(2718)
_FACTORS = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]


@lru_cache(1)
def _is_word_char() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(0x110000)])


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for ``n`` places at least."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


class Words:
    """The words (runs of letters and digits, lower case) of one text and their shingles."""

    def __init__(self, text: str | None):
        self.text = (text or "").lower()
        self.codes = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), "<u4")
        inside = np.concatenate([[False], _is_word_char()[self.codes], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]

    def run_length(self) -> int:
        """How many words in a row to compare if this text is an item."""
        return len(self.starts) if FEWEST <= len(self.starts) < WORDS else WORDS

    def shingle_hashes(self, size: int = WORDS) -> np.ndarray:
        """A 32-bit hash of every run of ``size`` words; of the whole sequence if there are fewer."""
        if not len(self.starts):
            return np.zeros(0, np.uint32)
        up, down = _power_tables(len(self.codes))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((self.codes + np.uint64(1)) * up[:len(self.codes)])])
        words = (sums[self.ends] - sums[self.starts]) * down[self.starts]
        words = (words ^ (words >> np.uint64(29))) * _JOIN
        size = min(size, len(words))
        joined = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            joined = joined * _JOIN + words[k:len(words) - size + 1 + k]
        return ((joined ^ (joined >> np.uint64(31))) * _JOIN >> np.uint64(32)).astype(np.uint32)

    def shingles(self, size: int = WORDS) -> set[tuple[str, ...]]:
        words = [self.text[a:b] for a, b in zip(self.starts, self.ends, strict=True)]
        size = min(size, len(words))
        return set(zip(*(words[k:] for k in range(size)), strict=False)) if size else set()


def _block_minima(hashes: np.ndarray, part: int = 1 << 14) -> np.ndarray:
    """The 64 MinHash values of every run of ``FINEST`` shingles, as columns."""
    out = []
    for at in range(0, len(hashes), part):
        mixed = hashes[at:at + part] * _FACTORS + _OFFSETS
        out.append(np.minimum.reduceat(mixed, np.arange(0, mixed.shape[1], FINEST), axis=1))
    return np.concatenate(out, axis=1)


@dataclass
class ItemIndex:
    """A bounded number of benchmark items, by run length and size class.

    ``stride`` 1 holds items of fewer than eight shingles, which are looked up shingle by shingle;
    others have the least stride (16, 32, 64 ...) that is 1.25 times their size or more, and
    windows twice as long."""

    ids: list
    texts: list[str]
    share: float
    _values: dict = field(default_factory=dict)

    def __getstate__(self):
        return {"ids": self.ids, "texts": self.texts, "share": self.share, "_values": {}}

    @cached_property
    def shingles(self) -> list[set]:
        return [Words(t).shingles() for t in self.texts]

    @cached_property
    def run_lengths(self) -> list[int]:
        return [Words(t).run_length() for t in self.texts]

    @cached_property
    def classes(self) -> dict[tuple[int, int], tuple[np.ndarray, dict]]:
        """By stride and run length: a table of which hash values occur at all, and the items of each value."""
        found: dict[tuple[int, int], dict] = {}
        for i, text in enumerate(self.texts):
            hashes, stride = np.unique(Words(text).shingle_hashes()), 1
            if len(hashes) >= 8:
                stride = FINEST
                while stride < 1.25 * len(hashes):
                    stride *= 2
            values = enumerate((hashes * _FACTORS + _OFFSETS).min(axis=1)) if stride > 1 else ((0, h) for h in hashes)
            for k, value in values:
                found.setdefault((stride, self.run_lengths[i]), {}).setdefault((k, int(value)), []).append(i)
        out = {}
        for kind, items in found.items():
            table = np.zeros(1 << 22, bool)
            table[[self._cell(np.uint32(v), k) for k, v in items]] = True
            out[kind] = table, items
        return out

    @staticmethod
    def _cell(value, k):
        return (value ^ (np.uint32(40503) * np.uint32(k) << np.uint32(10))) >> np.uint32(10)

    def search(self, text: str | None) -> list[tuple]:
        """(item id, share of its shingles) of every item that the text contains, by item order."""
        words = Words(text)
        hashes = words.shingle_hashes()
        if not len(hashes) or not self.classes:
            return []
        near: set[int] = set()
        minima = _block_minima(hashes) if max(self.classes)[0] > 1 else None
        for stride, size in sorted(self.classes):
            table, items = self.classes[stride, size]
            if stride == 1:
                values = (hashes if size == WORDS else words.shingle_hashes(size))[None, :]
            else:
                steps = np.arange(0, minima.shape[1], stride // FINEST)
                parts = np.minimum.reduceat(minima, steps, axis=1)
                values = np.minimum(parts[:, :-1], parts[:, 1:]) if parts.shape[1] > 1 else parts
            hits = table[self._cell(values, np.arange(len(values), dtype=np.uint32)[:, None])]
            for k, at in zip(*np.nonzero(hits), strict=True):
                near.update(items.get((int(k), int(values[k, at])), ()))
        if not near:
            return []
        own = {size: words.shingles(size) for size in {self.run_lengths[i] for i in near}}
        shares = [(i, len(self.shingles[i] & own[self.run_lengths[i]]) / len(self.shingles[i])) for i in sorted(near)]
        return [(self.ids[i], share) for i, share in shares if share >= self.share]


def item_blocks(items: DataFrame, item: str, text: str, share: float = 0.8, most: int = 4000,
                most_bytes: int = 16_000_000) -> list[ItemIndex]:
    """The benchmark as indexes of about ``most`` items or ``most_bytes`` bytes each, so that none
    outgrows an executor however large the benchmark is. Items without a word are left out."""
    rows = items.select(F.col(item).alias("item"), F.col(text).alias("text")).where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // most), -(-size // most_bytes))
    place = F.floor(hash_share(F.struct("item", "text"), 5) * blocks)
    found = []
    for block in range(blocks):
        part = rows.where(place == block).orderBy("item", "text").collect()
        found.append(ItemIndex([r["item"] for r in part], [r["text"] for r in part], share))
    return found


def contained_items(documents: DataFrame, text: str, items: DataFrame, item: str, index: ItemIndex) -> Column:
    """An array of (``item``, ``share``) of the items of ``index`` that column ``text`` contains."""
    kind = items.schema[item].dataType
    shared = documents.sparkSession.sparkContext.broadcast(index)  # bounded by item_blocks
    arrow = pa.list_(pa.struct([("item", to_arrow_type(kind)), ("share", pa.float64())]))

    @F.arrow_udf(f"array<struct<item: {kind.simpleString()}, share: double>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([[{"item": i, "share": s} for i, s in shared.value.search(t)] for t in texts.to_pylist()], arrow)

    return search(F.col(text))


def find_contained(documents: DataFrame, key: str, text: str, items: DataFrame, item: str = "item_id",
                   item_text: str = "text", share: float = 0.8) -> DataFrame:
    """One row (``key``, ``item``, ``share``) for each document and item that it contains.

    Null and empty texts contain nothing. An item of one or two words, which ordinary texts
    have by chance, is found only in a text that has exactly its words. Equal items are all reported, repeated documents once each."""
    small_batches(documents.sparkSession)
    found = None
    for index in item_blocks(items, item, item_text, share):
        part = documents.select(F.col(key), F.explode(contained_items(documents, text, items, item, index)).alias("found"))
        part = part.select(key, F.col("found.item").alias("item"), F.col("found.share").alias("share"))
        found = part if found is None else found.unionAll(part)
    return found


def drop_contaminated(documents: DataFrame, text: str, items: DataFrame, item: str = "item_id",
                      item_text: str = "text", share: float = 0.8) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text contains no item."""
    small_batches(documents.sparkSession)
    blocks = item_blocks(items, item, item_text, share)
    for n, index in enumerate(blocks):
        documents = documents.where(F.size(contained_items(documents, text, items, item, index)) == 0)
        if n < len(blocks) - 1:
            documents = store(documents, "decontaminated")
    return documents
