"""Near copies of texts and vectors, and balanced shards, against direct computations on small made-up rows."""

import random

import numpy as np
import pytest
import xxhash

from yardstick.llm.components import connected_components, local_roots
from yardstick.llm.sharding import balanced_shards
from yardstick.llm.simhash import near_duplicates, near_fingerprints, text_fingerprint
from yardstick.llm.vectors import near_vectors


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000), 60)
    links = [*zip(chain, chain[1:]), *((2000, n) for n in range(2001, 2200)), (5000, 5001), (5001, 5000), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.root for r in got} == components(nodes, [(a, b) for a, b in links if a != b]) and len(got) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_local_roots():
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 200, (2, 120))
    want = components(range(200), zip(a.tolist(), b.tolist(), strict=True))
    assert local_roots(200, a, b).tolist() == [want[n] for n in range(200)]


def slow_fingerprint(text, size):
    parts = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    parts = [p for p in parts if p]
    runs = [" ".join(parts[i:i + size]) for i in range(len(parts) - size + 1)] or ([" ".join(parts)] if parts else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ("A b  c d É", "one", "x x x x x x", "", None, "a b c d e f g " * 300):
        assert text_fingerprint(text, 3) % (1 << 64) == slow_fingerprint(text, 3)
    assert text_fingerprint("a b\xa0c d\te " * 50, 3, part=7) == text_fingerprint("a b\xa0c d\te " * 50, 3)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_between_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        prints.add(value)
        for _ in range(4):
            value ^= 1 << rng.randrange(64)
            prints.add(value ^ (1 << rng.randrange(64)))
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    close = {(a, b) for a in signed for b in signed if a != b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
    got = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance).collect()
    assert all((r.a, r.b) in close for r in got)
    assert components(signed, [(r.a, r.b) for r in got]) == components(signed, close)


def test_near_duplicates_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(200))
    rows = [(5, base), (3, base), (3, base), (None, base.upper()), (9, None), (8, ""), (7, " \n"), (2, "something else entirely")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, text string, component_id string")
    got = near_duplicates(table, "id", "text").collect()
    assert sorted((str(r.id), r.component_id) for r in got) == sorted(
        [("5", 3), ("3", 3), ("3", 3), ("None", 3), ("9", 7), ("8", 7), ("7", 7), ("2", 2)])
    assert {r.fingerprint for r in got if r.id in (7, 8, 9)} == {"0" * 16}
    assert near_duplicates(table.limit(0), "id", "text").count() == 0


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 8))
    near = base[rng.integers(0, 60, 240)] + rng.normal(scale=0.12, size=(240, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([base, near, base[:20], 3 * base[:5]]))]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None]), (904, [float("nan")] * 8), (905, [float("inf")] * 8),
           (None, base[0].tolist()), (906, [1.0, 1.0]), (907, [2.0, 2.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "id long, v array<double>, n_links int")
    for size in (4096, 25):  # one cell, and many with several blocks
        got = {r.id: r for r in near_vectors(table, "id", "v", 0.95, cell=size).collect()}
        unit = np.array([v for _, v in rows])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        close = unit @ unit.T >= 0.95
        want = components(range(len(rows)), np.argwhere(close).tolist())
        assert [got[i].n_links for i, _ in rows] == (close.sum(axis=1) - 1).tolist()
        assert [got[i].component_id for i, _ in rows] == [want[i] for i, _ in rows]
        assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 906))
        assert (got[906].n_links, got[907].component_id, got[907].kept) == (1, 906, False)
        assert (got[None].n_links, got[None].component_id, len(got)) == (0, None, len(rows) + len(odd))
    assert near_vectors(table.limit(0), "id", "v").count() == 0


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, *range(400)]), rng.choice([1, 5, 80]), "t") for _ in range(1000)]
    table = spark.createDataFrame([*rows, (401, None, "t")], "id long, size int, slot string").repartition(7)
    got = balanced_shards(table, "id", "size", 6).collect()
    assert len(got) == 1001
    ranges = []
    for shard in range(6):
        part = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in part) == list(range(len(part)))
        assert abs(sum(r["size"] or 0 for r in part) - sum(s for _, s, _ in rows) / 6) <= 80
        keys = [-1 if r.id is None else r.id for r in part]
        ranges.append((min(keys), max(keys)))
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert balanced_shards(table.limit(0), "id", "size", 6).count() == 0
