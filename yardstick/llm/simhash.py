"""SimHash fingerprints of texts and groups of documents whose fingerprints nearly agree.

Every fingerprint is sent to all 64-bit values within half the allowed distance of it, so two
fingerprints within the whole distance meet at some value in between.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from yardstick.llm.components import least_keys
from yardstick.llm.storage import small_batches, store

SEED = 42


def text_fingerprint(text: str | None, words: int, part: int = 1 << 16) -> int:
    """The 64-bit fingerprint (as a signed number) of the text's runs of ``words`` words.

    Words are separated by ASCII white space, with A to Z in lower case. A text with fewer words
    counts as one run, and one without words has fingerprint 0."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined, count = b" ".join(parts), max(1, len(parts) - words + 1)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])[:count].tolist()
    ends = np.concatenate([spaces, [len(joined)]])[-count:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, count, part):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + part], ends[at:at + part], strict=True)],
                          np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: str, words: int) -> Column:
    """``text_fingerprint`` of column ``text`` as a long."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, words) for t in texts.to_pylist()], pa.int64())

    return compute(F.col(text))


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all values of column ``fingerprint`` at most ``distance`` bits apart.

    For an even distance any two fingerprints that meet are close enough, so each is linked to the
    least one it meets; for an odd one all pairs that meet are compared, of which a value has no
    more than there are fingerprints around it."""
    half = (distance + 1) // 2
    masks = [sum(1 << b for b in chosen) for n in range(half + 1) for chosen in combinations(range(64), n)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    changes = F.array(*map(F.lit, signed)) if len(signed) < 5000 else F.from_json(F.lit(str(signed)), "array<bigint>")
    variants = (prints.select("fingerprint").distinct()
                .select("fingerprint", F.explode(changes).alias("change"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("variant")))
    if distance % 2:
        pairs = variants.withColumnRenamed("fingerprint", "a").join(variants.withColumnRenamed("fingerprint", "b"), "variant")
        met = pairs.where("a > b").select("a", "b")
    else:
        met = variants.select(F.col("fingerprint").alias("a"),
                              F.min("fingerprint").over(W.partitionBy("variant")).alias("b")).where("a != b")
    return met.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_duplicates(documents: DataFrame, key: str, text: str, words: int = 3, distance: int = 2) -> DataFrame:
    """(``key``, ``fingerprint`` as 16 hexadecimal digits, ``component_id``) of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; the component is
    the least key reachable over links. Null texts count as empty, and all texts without words have
    fingerprint 0. Rows with a null key are members, but their component is the least key that is
    not null; if there is none, it is null."""
    small_batches(documents.sparkSession)
    rows = store(documents.select(F.col(key).alias("key"), fingerprint(text, words).alias("fingerprint")), "fingerprints")
    nodes = store(rows.groupBy(F.col("fingerprint").alias("node")).agg(F.min("key").alias("low")), "distinct-fingerprints")
    links = near_fingerprints(nodes.select(F.col("node").alias("fingerprint")), distance)
    final = least_keys(nodes, links).withColumnRenamed("node", "fingerprint")
    return rows.join(final, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))
