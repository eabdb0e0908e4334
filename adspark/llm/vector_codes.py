"""Compression of vectors to one code byte per part, with codebooks learned over all vectors.

Codebooks come from rounds of assigning every part to its nearest entry and moving
the entries to the mean of their parts. Between rounds each part keeps its b
closest other entries with lower bounds on their distances, in order, and one
bound for all entries beyond them. Entries whose bound exceeds the distance to the
part's own entry can't be nearer, so most distances are never computed again. b
shrinks to what the parts needed. Bounds only rule entries out; what they leave
open is decided in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.storage import discard, table, written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Entries a part first keeps bounds for, and the share of parts that the next number of them must serve.
CLOSEST = 32
SERVED = 0.99
#: Covers the rounding of bounds, which are kept in single precision.
SLACK = 1e-6


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances, pair by pair."""
    return np.square(x - entries).sum(axis=1)


def nearest(x: np.ndarray, book: np.ndarray, rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the pairs (rows, entries): each row's nearest entry, its squared distance, and all distances. Ties go to the lower entry."""
    apart = squared(x[rows], book[entries])
    order = np.lexsort((entries, apart, rows))
    first = order[np.flatnonzero(np.diff(rows[order], prepend=-1))]
    return entries[first], apart[first], apart


class Bounds:
    """Per part of a batch: ``code``, the ``near`` entries with their ``low`` bounds, and ``outer`` for all others."""

    def __init__(self, code: np.ndarray, near: np.ndarray, low: np.ndarray, outer: np.ndarray):
        self.code, self.near, self.low, self.outer = code, near, low, outer

    @classmethod
    def fresh(cls, x: np.ndarray, book: np.ndarray, keep: int) -> Bounds:
        """Bounds from the distances to all entries."""
        wide, entries = x.astype(np.float64), book.astype(np.float64)
        norms, sizes = np.square(wide).sum(axis=1)[:, None], np.square(entries).sum(axis=1)
        about = norms + sizes - 2 * wide @ entries.T
        error = 1e-13 * (norms + sizes.max())
        code = nearest(x, book, *np.nonzero(about <= about.min(axis=1, keepdims=True) + 2 * error))[0]
        low = np.sqrt(np.maximum(about - error, 0))
        low[np.arange(len(x)), code] = np.inf
        near = np.argsort(low, axis=1)[:, : keep + 1]
        low = np.take_along_axis(low, near, axis=1)
        return cls(code, near[:, :keep], low[:, :keep], low[:, -1] if len(book) > keep + 1 else np.full(len(x), np.inf))

    def moved(self, x: np.ndarray, book: np.ndarray, moves: np.ndarray, keep: int) -> np.ndarray:
        """Assign anew after the entries have moved; returns how many kept entries each part needed."""
        self.low -= moves[self.near]
        self.outer -= moves.max()
        every = np.arange(len(x))
        own = squared(x, book[self.code])
        limit = np.sqrt(own) * (1 + SLACK) + SLACK
        open_ = self.low <= limit[:, None]
        beyond = self.outer <= limit
        open_[beyond] = False
        rows, slots = np.nonzero(open_)
        entries = self.near[rows, slots]
        code, _, apart = nearest(x, book, np.concatenate([every, rows]), np.concatenate([self.code, entries]))
        self.low[rows, slots] = np.sqrt(apart[len(x) :])
        swapped = entries == code[rows]  # the entry that won leaves its place to the one it replaces
        self.near[rows[swapped], slots[swapped]], self.low[rows[swapped], slots[swapped]] = self.code[rows[swapped]], np.sqrt(own[rows[swapped]])
        self.code = code
        order = np.argsort(self.low, axis=1, kind="stable")
        self.near, self.low = np.take_along_axis(self.near, order, axis=1), np.take_along_axis(self.low, order, axis=1)
        if keep < self.low.shape[1]:
            self.outer = np.minimum(self.outer, self.low[:, keep])
            self.near, self.low = self.near[:, :keep], self.low[:, :keep]
        if beyond.any():
            again = Bounds.fresh(x[beyond], book, keep)
            self.code[beyond], self.near[beyond], self.low[beyond], self.outer[beyond] = again.code, again.near, again.low, again.outer
        return np.where(beyond, open_.shape[1] + 1, open_.sum(axis=1))


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of equally long arrays as (rows, parts, values)."""
    return batch[name].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, PARTS, -1)


def _arrays(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = values.reshape(len(values), -1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel(), kind))


def assign(books: np.ndarray, moves: np.ndarray | None, keep: int) -> Callable:
    """A pass that assigns all parts; ``moves`` is how far each entry went since the last pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, kept, needed, error = _column(batch, "parts"), [], [], 0
            old = None if moves is None else [_column(batch, c) for c in ("code", "near", "low", "outer")]
            for p in range(PARTS):
                if old is None:
                    bounds, used = Bounds.fresh(x[:, p], books[p], keep), np.zeros(len(x), int)
                else:
                    bounds = Bounds(old[0][:, p, 0], *(c[:, p].astype(t) for c, t in zip(old[1:3], (np.int64, np.float64))), old[3][:, p, 0].astype(np.float64))
                    used = bounds.moved(x[:, p], books[p], moves[p], keep)
                error = error + squared(x[:, p], books[p][bounds.code])
                kept.append(bounds)
                needed.append(used)
            stack = lambda name, kind: _arrays(np.stack([getattr(b, name) for b in kept], 1), kind)
            new = [stack("code", pa.int32()), stack("near", pa.int32()), stack("low", pa.float32()), stack("outer", pa.float32())]
            new += [_arrays(np.stack(needed, 1), pa.int32()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["parts"], *new], STATE)

    return run


STATE = ["vec_id", "label", "parts", "code", "near", "low", "outer", "needed", "error"]


def _totals(size: int, entries: int) -> Callable:
    """Per task: number and sum of the parts of every entry, and how many parts needed how many kept entries (entry -1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count, needed = np.zeros((PARTS, entries, size), np.int64), np.zeros((PARTS, entries), np.int64), np.zeros(ENTRIES + 2, np.int64)
        for batch in batches:
            x, code = _column(batch, "parts"), _column(batch, "code")[:, :, 0]
            needed += np.bincount(_column(batch, "needed").ravel(), minlength=len(needed))
            for p in range(PARTS):
                order = np.argsort(code[:, p], kind="stable")
                found, at = np.unique(code[order, p], return_index=True)
                if len(found):
                    total[p, found] += np.add.reduceat(x[order, p], at)
                    count[p] += np.bincount(code[:, p], minlength=entries)
        part, entry = np.nonzero(count)
        used = np.flatnonzero(needed)
        columns = [np.concatenate([part, used]), np.concatenate([entry, np.full(len(used), -1)]), np.concatenate([count[part, entry], needed[used]])]
        sums = _arrays(np.concatenate([total[part, entry], np.zeros((len(used), size), np.int64)]), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2]), sums], ["part", "entry", "n", "total"])

    return run


def whole_parts(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, parts) of the vectors that can be coded, scaled to whole numbers.

    Vectors that are null or empty, hold null or non-finite components, or differ in
    length from most take no part. A length that does not divide into equal parts
    is filled up with zeros, which change no distance.
    """
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    good = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).filter(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    common = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    size = common["n"] if common else 0
    scaled = F.transform("embedding", lambda v: F.floor(v * SCALE))
    parts = F.concat(scaled, F.array_repeat(F.lit(0).cast("long"), -size % PARTS))
    return good.filter(F.size("embedding") == size).select("vec_id", "label", parts.alias("parts"))


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (vec_id, label, code, error), and the codebooks as (part, entry, position).

    Codebooks start from the vectors with the smallest ids, rows without an id
    last; with fewer than 256 vectors they have as many entries. Components must stay within some
    260,000 of zero, so that squared distances fit a whole number of 64 bits.
    Only codebooks and sums per entry reach the driver.
    """
    spark, state, path = vectors.sparkSession, whole_parts(vectors), None
    first = np.array([r["parts"] for r in state.orderBy(F.col("vec_id").asc_nulls_last(), "parts").limit(ENTRIES).collect()], np.int64)
    head = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.schema)
    schema = f"{head}, code array<int>, near array<int>, low array<float>, outer array<float>, needed array<int>, error long"
    if not len(first):
        return spark.createDataFrame([], schema).select("vec_id", "label", "code", "error"), np.zeros((PARTS, 0, 0), np.int64)
    books, moves = np.ascontiguousarray(first.reshape(len(first), PARTS, -1).transpose(1, 0, 2)), None
    keep = min(CLOSEST, len(first) - 1)
    for turn in range(rounds + 1):
        past = path
        state, path = written(state.mapInArrow(assign(books, moves, keep), schema), "vector-codes")
        if past:
            discard(spark, past)
        if turn == rounds:
            break
        size = books.shape[2]
        sums = state.select("parts", "code", "needed").mapInArrow(_totals(size, books.shape[1]), "part int, entry int, n long, total array<long>")
        found = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(size)]).collect()
        fresh, needed = books.copy(), np.zeros(ENTRIES + 2)
        for row in found:
            if row["entry"] < 0:
                needed[row["part"]] = row["n"]
            else:
                fresh[row["part"], row["entry"]] = [row[f"t{i}"] // row["n"] for i in range(size)]
        moves, books = np.sqrt(np.square((fresh - books).astype(np.float64)).sum(axis=2)), fresh
        if turn:  # the first pass has computed all distances and says nothing about need
            keep = min(keep, max(1, int(np.searchsorted(np.cumsum(needed), SERVED * needed.sum()))))
    return state.select("vec_id", "label", "code", "error"), books


def coded_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Code, error and the error summed over its label for every embedding, with a digest of the codebooks."""
    codes, books = compress(table(spark, base, "embeddings"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    text = F.lower(F.concat_ws("", F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0"))))
    return codes.join(labels, codes["label"].eqNullSafe(labels["_label"])).select("vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
