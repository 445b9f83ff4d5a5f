"""Vector codes against a search of every entry, in plain Python numbers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, parts int"


def plain(vectors, rounds=vector_codes.ROUNDS):
    """Codes, errors and codebooks of (vec_id, vector), every distance computed."""
    parts = {k: np.array([math.floor(1024 * c) for c in v]).reshape(4, -1) for k, v in sorted(vectors)}
    books = [[p[i] for p in list(parts.values())[:256]] for i in range(4)]
    find = lambda i, p: min((int(((p[i] - e) ** 2).sum()), n) for n, e in enumerate(books[i]))
    for _ in range(rounds):
        used = [[find(i, p)[1] for p in parts.values()] for i in range(4)]
        for i in range(4):
            for n in set(used[i]):
                mine = [p[i] for p, u in zip(parts.values(), used[i], strict=True) if u == n]
                books[i][n] = np.array([int(sum(c)) // len(mine) for c in zip(*mine, strict=True)])
    found = {k: [find(i, p) for i in range(4)] for k, p in parts.items()}
    return {k: (bytes(n for _, n in f), sum(e for e, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("count", [5, 280])
def test_codes_equal_a_full_search(spark, count):
    rng = np.random.default_rng(3)
    rows = [(int(k) * 7 - 50, [float(c) for c in np.float32(rng.choice(5) + rng.normal(size=8))], int(k % 3) or None, "x", 1)
            for k in rng.permutation(count)]
    rows.append((10_001, rows[0][1], 1, "x", 1))  # a repeated vector
    rows += [(10_002, None, 1, "x", 1), (10_003, [1.0, None] * 4, 1, "x", 1), (10_004, [float("nan")] * 8, 1, "x", 1),
             (10_005, [float("-inf")] * 8, 1, "x", 1), (10_006, [], 1, "x", 1), (10_007, [1.0] * 4, 1, "x", 1)]
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(7))
    expected, expected_books = plain([(k, v) for k, v, *_ in rows[:count + 1]])
    assert (books == np.array(expected_books)).all()
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    labels = {k: y for k, _, y, *_ in rows}
    for r in vector_codes.label_errors(coded).collect():
        assert r.label_error == sum(e for k, (_, e) in expected.items() if labels[k] == r.label)


def test_large_small_and_missing_numbers(spark):
    rows = [(1, [3e38, -3e38, 1e-40, 0.0, 5.0], 1, "x", 1), (None, [0.0] * 5, None, "x", 1), (1, [3e38, -3e38, 1e-40, 0.0, 5.0], 1, "x", 1)]
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA))
    assert [r.error for r in coded.collect()] == [0, 0, 0]
    assert books.shape == (4, 3, 2)


def test_no_vectors(spark):
    coded, books = vector_codes.encode_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.size == 0
    assert vector_codes.label_errors(coded).columns == ["vec_id", "label", "code", "error", "label_error"]


def test_codes_stand_for_their_vectors(spark):
    x = np.random.default_rng(5).normal(size=(200, 8)).astype(np.float32)
    df = spark.createDataFrame([(k, [float(c) for c in v], 0, "x", 1) for k, v in enumerate(x)], SCHEMA)
    coded, books = vector_codes.encode_vectors(df)
    rows = coded.orderBy("vec_id").select(F.col("code")).collect()
    back = vector_codes.decode_vectors(np.array([list(r.code) for r in rows]), books)
    assert np.abs(back - x).max() <= 1 / 1024  # each of few vectors has an entry of its own
