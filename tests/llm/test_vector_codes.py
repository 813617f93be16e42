"""Vector codes against a plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from turnstile.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string, code string"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and books of all usable rows, comparing every part with every entry in every round."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def nearest():
        return {i: [min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e)) for p in range(parts)] for i, v in cut.items()}

    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut[i][p] for i in cut if codes[i][p] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    codes = nearest()
    errors = {i: sum(distance(cut[i][p], books[p][codes[i][p]]) for p in range(parts)) for i in cut}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in cut}, hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (9, 16))
    rows = [(i, (centres[i % 9] + rng.normal(0, 0.1, 16)).astype(np.float32).tolist(), None if i % 5 == 0 else str(i % 3)) for i in range(700)]
    rows += [(900 + i, rows[3][1], "same") for i in range(40)]
    odd = [None, [], [None] * 16, [float("nan")] + [0.0] * 15, [float("inf")] + [0.0] * 15]
    rows += [(-1 - i, vector, "odd") for i, vector in enumerate(odd)]
    table = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(5)
    found = vector_codes.compress_vectors(table).collect()
    expected, digest = plain_codes([row[:2] for row in rows])
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and len(found) == len(expected)
    assert {r.codebooks_sha256 for r in found} == {digest}
    label = {row[0]: row[2] for row in rows}
    total = {name: sum(e for i, (_, e) in expected.items() if label[i] == name) for name in set(label.values())}
    assert all(r.label_error == total[label[r.vec_id]] for r in found)


def test_few_repeated_or_no_vectors(spark):
    one = [(1, [0.5] * 8, None, ""), (1, [0.5] * 8, None, ""), (2, [-0.25] * 8, "x", "")]
    found = vector_codes.compress_vectors(spark.createDataFrame(one, SCHEMA)).collect()
    assert sorted((r.vec_id, r.error) for r in found) == [(1, 0), (1, 0), (2, 0)]
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 9, "", "")], SCHEMA))


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(0)
    points = rng.integers(-500, 500, (400, 2, 4))
    history = [rng.integers(-500, 500, (2, 16, 4))]
    code, other = np.zeros((400, 2), np.uint8), np.zeros((400, 2))
    stamp = np.full_like(code, 255)
    for step in range(1, 6):
        own = vector_codes.assign(points, history, code, stamp, other)
        every = ((points[:, :, None] - history[-1]) ** 2).sum(3)
        assert (own == every.min(2)).all() and (code == every.argmin(2)).all()
        history.append(history[-1] + rng.integers(-4, 5, (2, 16, 4)))
    assert (stamp == 0).mean() > 0.7
