"""Removal of passages that already occur in an earlier document, by seed and extend.

Seeds are short word runs picked by winnowing: every window of the threshold
length contains one, and equal windows pick the same. Windows around seeds that
several documents share are compared as a whole, which extends each match to
both sides, and overlapping matches join into maximal repeats.

Documents are dealt into shelves of bounded size. A shelf sums up its own seeds
and windows before they are exchanged, so a passage that very many documents
share costs one entry per shelf. Entries travel as packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.storage import table

WINDOW = 13
SEED = 5
SHELF_CHARS = 16_000_000
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
STEP = 0x9E3779B97F4A7C15
PACKED = "bucket long, shelf long, hashes binary, docs binary, several binary"
LAST = np.iinfo(np.int64).max


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of STEP and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, base, np.uint64)]) for base in (STEP, pow(STEP, -1, 1 << 64)))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each run, wherever it stands."""
    up, down = _powers(max(18, len(values).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)])]
    mixed = (sums[ends] - sums[starts]) * down[starts]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xFF51AFD7ED558CCD)


def word_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, SPACE[data], True]))
    return run_hashes(data, edges[::2], edges[1::2])


def _windows(words: np.ndarray, size: int) -> np.ndarray:
    at = np.arange(len(words) - size + 1)
    return run_hashes(words, at, at + size)


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values, width = best(values[:-width], values[width:]), width * 2
    return best(values[: len(values) - size + width], values[size - width :]) if width < size else values


def seeds(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the winnowed runs of SEED words: the smallest of each window."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs, span = _windows(words, SEED), window - SEED + 1
    least = _sliding(runs, span, np.minimum)
    pad = np.zeros(span - 1, np.uint64)
    picked = np.flatnonzero(_sliding(np.r_[pad, least, pad], span, np.maximum) == runs)
    return picked, runs[picked]


def _summed(hashes: np.ndarray, docs: np.ndarray, several: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with their smallest document, and whether they occur in more than one."""
    order = np.lexsort((docs, hashes))
    hashes, docs, several = hashes[order], docs[order], several[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
    if not len(first):
        return hashes, docs, several
    return hashes[first], docs[first], np.logical_or.reduceat(several, first) | (np.maximum.reduceat(docs, first) != docs[first])


def _pack(shelf: int, hashes: np.ndarray, docs: np.ndarray, several: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket of hashes."""
    place = (hashes >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(place, kind="stable")
    ends = np.searchsorted(place[order], np.arange(buckets + 1))
    rows = [(b, order[s:e]) for b, (s, e) in enumerate(zip(ends, ends[1:])) if e > s]
    columns = [[b for b, _ in rows], [shelf] * len(rows), *([a[o].tobytes() for _, o in rows] for a in (hashes, docs, several))]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["bucket", "shelf", "hashes", "docs", "several"])


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, documents, flags, and the number of the row each came from."""
    parts = [[np.frombuffer(v, t) for v in rows[c].to_pylist()] for c, t in (("hashes", np.uint64), ("docs", np.int64), ("several", bool))]
    joined = [np.concatenate([np.empty(0, t), *p]) for p, t in zip(parts, (np.uint64, np.int64, bool))]
    return *joined, np.repeat(np.arange(len(parts[0])), [len(p) for p in parts[0]])


def _texts(docs: pa.Table) -> Iterator[tuple[int, bytes]]:
    """(doc_id, text) pairs; a missing id counts as the largest, a missing text as empty."""
    for i, text in zip(docs["doc_id"], docs["text"].cast(pa.binary())):
        yield i.as_py() if i.is_valid else LAST, text.as_py() or b""


def _shelf_of(key: tuple) -> int:
    return key[0].as_py()


def _find_seeds(window: int, buckets: int):
    def run(key: tuple, docs: pa.Table) -> pa.Table:
        found = [(i, np.unique(seeds(word_hashes(t), window)[1])) for i, t in _texts(docs)]
        hashes = np.concatenate([h for _, h in found])
        ids = np.repeat(np.array([i for i, _ in found], np.int64), [len(h) for _, h in found])
        return _pack(_shelf_of(key), *_summed(hashes, ids, np.zeros(len(ids), bool)), buckets)

    return run


def _shared(rows: pa.Table) -> pa.Table:
    """Give each shelf back the hashes it sent that occur in several documents anywhere, with the first of these."""
    hashes, docs, several, row = _unpack(rows)
    known, first, many = _summed(hashes, docs, several)
    at = np.searchsorted(known, hashes)
    keep = many[at]
    cuts = np.searchsorted(row[keep], np.arange(len(rows) + 1))
    slices = [(hashes[keep][s:e].tobytes(), first[at][keep][s:e].tobytes(), many[at][keep][s:e].tobytes()) for s, e in zip(cuts, cuts[1:])]
    return pa.table([rows["bucket"], rows["shelf"], *(pa.array(c, pa.binary()) for c in zip(*slices))], ["bucket", "shelf", "hashes", "docs", "several"])


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Position of each value in the sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _extend(window: int, buckets: int):
    def run(key: tuple, docs: pa.Table, shared: pa.Table) -> pa.Table:
        known, found = np.sort(_unpack(shared)[0]), []
        for i, text in _texts(docs):
            words = word_hashes(text)
            at, hashes = seeds(words, window)
            at = at[_member(hashes, known) >= 0]
            if len(at):
                near = np.zeros(len(words) + 1, np.int64)
                np.add.at(near, np.maximum(at - (window - SEED), 0), 1)
                np.add.at(near, at + 1, -1)
                found.append((i, np.unique(_windows(words, window)[np.cumsum(near)[: len(words) - window + 1] > 0])))
        hashes = np.concatenate([np.empty(0, np.uint64), *(h for _, h in found)])
        ids = np.repeat(np.array([i for i, _ in found], np.int64), [len(h) for _, h in found])
        return _pack(_shelf_of(key), *_summed(hashes, ids, np.zeros(len(ids), bool)), buckets)

    return run


def _repeats(window: int):
    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        hashes, first, _, _ = _unpack(shared)
        order = np.argsort(hashes)
        known, first, out = hashes[order], first[order], []
        for i, text in _texts(docs):
            words = word_hashes(text)
            covered = np.zeros(len(words) + 1, np.int64)
            if len(words) >= window:
                at = _member(_windows(words, window), known)
                starts = np.flatnonzero((at >= 0) & (first[at] < i)) if len(known) else np.empty(0, np.int64)
                covered[starts] += 1
                covered[starts + window] -= 1
            inside = np.diff(np.r_[0, np.cumsum(covered)[:-1] > 0, 0])
            kept = b" ".join(compress(text.split(), np.cumsum(inside)[:-1] == 0)) if len(words) else b""
            out.append((len(words), np.flatnonzero(inside > 0).tolist(), np.flatnonzero(inside < 0).tolist(), kept.decode()))
        columns = list(zip(*out))
        types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string())
        return pa.table([docs["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "n_words", "starts", "ends", "kept"])

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, shelf_chars: int = SHELF_CHARS) -> DataFrame:
    """(doc_id, n_words, starts, ends, kept) for every document.

    ``starts`` and ``ends`` bound the maximal repeats: the words covered by a
    run of ``window`` words that also occurs in a document with a smaller
    doc_id. ``kept`` is the text without them, its words joined by one space.
    Null and empty texts have no words. Rows that repeat a doc_id do not count
    as earlier than each other, and a null doc_id counts as the largest. Words
    are compared by 64-bit hashes of whole windows.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shelves = max(int(chars) // shelf_chars + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(shelves)).alias("shelf")).repartition(shelves, "shelf")
    found = dealt.groupBy("shelf").applyInArrow(_find_seeds(window, shelves), PACKED)
    shared = found.groupBy("bucket").applyInArrow(_shared, PACKED)
    wider = dealt.groupBy("shelf").cogroup(shared.groupBy("shelf")).applyInArrow(_extend(window, shelves), PACKED)
    owned = wider.groupBy("bucket").applyInArrow(_shared, PACKED)
    result = "doc_id long, n_words long, starts array<long>, ends array<long>, kept string"
    return dealt.groupBy("shelf").cogroup(owned.groupBy("shelf")).applyInArrow(_repeats(window), result)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document of a corpus repeat an earlier document, and a digest of the words kept."""
    found = remove_repeats(table(spark, base, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda s, e: e - s), F.lit(0).cast("long"), lambda x, y: x + y)
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
