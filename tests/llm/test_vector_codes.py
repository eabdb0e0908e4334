"""Vector codes against plain rounds over all entries, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from adspark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, parts string"


def plain(vectors: dict[int, list[float]], rounds: int = 4):
    ids = sorted(vectors)
    x = np.floor(1024 * np.array([vectors[i] for i in ids], np.float64)).astype(np.int64)
    x = x.reshape(len(ids), 4, -1)
    books = x[:256].copy()
    for turn in range(rounds + 1):
        apart = np.stack([np.square(x[:, p, None] - books[None, :, p]).sum(axis=2) for p in range(4)], 1)
        code = apart.argmin(axis=2)
        if turn < rounds:
            for p in range(4):
                for e in range(len(books)):
                    mine = x[code[:, p] == e, p]
                    if len(mine):
                        books[e, p] = mine.sum(axis=0) // len(mine)
    return dict(zip(ids, zip(code.tolist(), apart.min(axis=2).sum(axis=1).tolist()))), books.transpose(1, 0, 2)


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, i % 3 or None, "clash") for i, v in vectors.items()], SCHEMA).repartition(3)


@pytest.mark.parametrize(("count", "spread"), [(1500, 0.4), (700, 0.003), (90, 1.0), (1, 1.0)])
def test_codes_match_plain_rounds(spark, count, spread):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(40, 16))
    vectors = {int(i): (centres[i % 40] + spread * rng.normal(size=16)).astype(np.float32).tolist() for i in rng.permutation(count)}
    codes, books = vector_codes.compress(frame(spark, vectors))
    want, want_books = plain(vectors)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == want
    assert np.array_equal(books, want_books)


def test_odd_vectors_take_no_part(spark):
    odd = {100: None, 101: [1.0, None, 0.0, 0.0], 102: [float("nan")] * 4, 103: [float("inf")] * 4, 104: [], 105: [1.0] * 7}
    whole = {i: [float(i % 5), 0.0, -0.5, 1.0] for i in range(20)}
    codes, _ = vector_codes.compress(frame(spark, whole | odd))
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == plain(whole)[0]
    assert vector_codes.compress(frame(spark, odd).limit(0))[0].count() == 0


def test_lengths_without_equal_parts_are_filled_up(spark):
    vectors = {i: [float(i % 7), 0.25 * i, 1.0, -2.0, float(i % 2)] for i in range(300)}
    codes, _ = vector_codes.compress(frame(spark, vectors))
    want, _ = plain({i: [*v, 0.0, 0.0, 0.0] for i, v in vectors.items()})
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == want


def test_most_distances_are_ruled_out():
    rng = np.random.default_rng(2)
    x = rng.integers(-2000, 2000, (2000, 8))
    book = x[:128].copy()
    bounds = vector_codes.Bounds.fresh(x, book, 32)
    moved = book + rng.integers(-40, 40, book.shape)
    needed = bounds.moved(x, moved, np.sqrt(np.square(moved - book).sum(axis=1)), 16)
    assert np.array_equal(bounds.code, np.square(x[:, None] - moved[None]).sum(axis=2).argmin(axis=1))
    assert needed.mean() < 16 and bounds.near.shape[1] == 16
