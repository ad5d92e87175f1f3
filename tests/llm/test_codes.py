"""Vector codes against the same rule in Python's own whole numbers, on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from yardstick.llm.jobs import embedding_codes
from yardstick.llm.vector_codes import encode_vectors, exact_products, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def slow_codes(rows, parts=8, entries=16, rounds=6):
    """(codes and errors in row order, codebooks) for (key, vector) rows of usable vectors."""
    whole = [[math.floor(4096 * x) for x in v] for _, v in rows]
    width = len(whole[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in whole]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, whole[i]))[:entries]
    books = [[cut[i][p] for i in order] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else e for m, e in zip(members, book, strict=True)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return [([k for _, k in f], sum(d for d, _ in f)) for f in found], books


def made_up(rng, count, spread=1.0):
    centres = [[rng.gauss(0, spread) for _ in range(16)] for _ in range(9)]
    vectors = [[float(np.float32(c + rng.gauss(0, 0.1))) for c in rng.choice(centres)] for _ in range(count)]
    return [(100 - i, v, rng.choice([None, 0, 1, 2]), "x", "y") for i, v in enumerate(vectors)]


def test_products_of_large_numbers_are_exact():
    rng = random.Random(1)
    for size in (3, 20, 33, 62):
        a, b = ([[rng.randint(-1 << size // 2, 1 << size // 2) for _ in range(2)] for _ in range(5)] for _ in range(2))
        a[0][0] = -(1 << size // 2)
        want = [[sum(x * y for x, y in zip(r, s, strict=True)) for s in b] for r in a]
        assert exact_products(np.array(a), np.array(b)).tolist() == [[int(np.int64(v)) for v in r] for r in want]
    wide = np.full((2, 300), (1 << 26) - 1)
    assert exact_products(wide, -wide).tolist() == [[-300 * ((1 << 26) - 1) ** 2] * 2] * 2


def test_ties_go_to_the_first_entry():
    best, error = nearest_entries(np.array([[0, 0], [5, 5]]), np.array([[1, 0], [0, 1], [0, -1], [5, 5], [5, 5]]))
    assert best.tolist() == [0, 3] and error.tolist() == [1, 0]


@pytest.mark.parametrize("spread", [1.0, 5000.0])
def test_codes_agree_with_plain_arithmetic(spark, spread):
    rng = random.Random(3)
    rows = made_up(rng, 80, spread)
    rows += [rows[5], rows[5], (None, rows[7][1], 1, "x", "y")]  # repeated rows, no key
    odd = [(1, None, 1), (2, [], 1), (3, [1.0] * 15, 0), (4, [math.nan] + [0.0] * 15, 0), (5, [math.inf] + [0.0] * 15, 0),
           (6, [None] + [0.0] * 15, 0), (500, [1.0] * 24, 2), (7, [1e30] * 16, 2)]
    got = encode_vectors(spark.createDataFrame(rows + [(*r, "x", "y") for r in odd], SCHEMA).repartition(5), "vec_id", "embedding")
    want, books = slow_codes([r[:2] for r in rows])
    assert got.codebooks.tolist() == books
    found = sorted(((r.vec_id or 0, r.label if r.label is not None else -1, r.code, r.error) for r in got.rows.collect()))
    assert found == sorted((r[0] or 0, r[2] if r[2] is not None else -1, *w) for r, w in zip(rows, want, strict=True))


def test_job_reports_codes_and_label_errors(spark, tmp_path):
    rows = made_up(random.Random(5), 50)
    spark.createDataFrame(rows, SCHEMA).select("vec_id", "embedding", "label").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    want, books = slow_codes([r[:2] for r in rows])
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    errors = {}
    for row, (_, error) in zip(rows, want, strict=True):
        errors[row[2]] = errors.get(row[2], 0) + error
    assert len(got) == len(rows)
    for row, (code, error) in zip(rows, want, strict=True):
        assert tuple(got[row[0]]) == (row[0], "".join(f"{c:02x}" for c in code), error, errors[row[2]],
                                      hashlib.sha256(numbers.encode()).hexdigest())


def test_few_and_no_vectors(spark, tmp_path):
    few = spark.createDataFrame([(2, [0.5] * 8, 1), (1, [0.25] * 8, None)], "vec_id long, embedding array<double>, label int")
    got = encode_vectors(few, "vec_id", "embedding")
    assert got.codebooks.shape == (8, 2, 1) and {r.vec_id: r.code[0] for r in got.rows.collect()} == {1: 0, 2: 1}
    few.where("vec_id > 5").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert embedding_codes(spark, str(tmp_path)).count() == 0
