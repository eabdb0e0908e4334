"""Near-duplicate groups from SimHash fingerprints and a Gray-order hierarchical index.

Distinct fingerprints are placed under upper nodes, each of which stands for a
bit pattern that all its members share under a mask. The masks are chosen so
that any two fingerprints within the distance meet under at least one node. A
node with too many members is split by masks over its remaining bits, so no
task ever gathers an unbounded group. Below a node, members lie in Gray order,
in which neighbours differ in few bits; runs of them are summarised by the bits
they share, and two runs whose shared bits already differ too much are skipped
whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.graph import components
from adspark.llm.storage import saved, table

BITS = 64
LEAF = 2048
RUN = 32


def simhash(text: str | None, width: int = 3) -> int:
    """Majority bits over the hashes of all ``width``-word shingles, as a signed 64-bit number; no words give zero."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """SimHash of a text column; A-Z count as a-z and ASCII white space separates words."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return of(text)


def _gray_rank(code: Column) -> Column:
    for step in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, step))
    return code


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _split(bits: list[int], parts: int) -> list[int]:
    """Masks of ``parts`` contiguous, nearly equal shares of the given bit positions."""
    return [sum(1 << int(b) for b in share) for share in np.array_split(bits, parts)]


def _first_masks(distance: int) -> list[int]:
    blocks = _split(list(range(BITS)), distance + 2)
    return [x | y for x, y in combinations(blocks, 2)]


def _finer_masks(mask: int, distance: int) -> list[int]:
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | share for share in _split(free, distance + 1)]


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable position for each of ``size`` positions linked by (a, b)."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def node_links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of all pairs of the Gray-ordered ``codes`` within ``distance`` bits."""
    starts = np.arange(0, len(codes), RUN)
    low, high = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
    shared = ~(low ^ high)
    found = []
    for i, start in enumerate(starts):
        apart = np.bitwise_count((low[i] ^ low[i:]) & shared[i] & shared[i:])
        left = np.arange(start, min(start + RUN, len(codes)))
        right = np.concatenate([np.arange(s, min(s + RUN, len(codes))) for s in starts[i:][apart <= distance]])
        x, y = np.nonzero(np.bitwise_count(codes[left][:, None] ^ codes[right][None, :]) <= distance)
        keep = left[x] < right[y]
        found.append((left[x][keep], right[y][keep]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _search(distance: int):
    """Links under each node of a stream that holds whole nodes one after the other."""

    def links(mask: np.ndarray, pattern: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero((mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(codes)]
        a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            own = codes[s:e]
            root = local_components(e - s, *node_links(own, distance))
            moved = root != np.arange(e - s)
            a.append(own[moved])
            b.append(own[root[moved]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).view(np.uint64)
            rest = now if rest is None else np.concatenate([rest, now], axis=1)
            if not rest.shape[1]:
                continue
            same = (rest[0] == rest[0, -1]) & (rest[1] == rest[1, -1])
            last = int(np.argmax(same))
            if last:
                yield links(*rest[:, :last])
                rest = rest[:, last:]
        if rest is not None and rest.shape[1]:
            yield links(*rest)

    return run


def link_fingerprints(prints: DataFrame, distance: int = 2, leaf: int = LEAF) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within ``distance`` differing bits.

    Pairs that are already connected through other links under the same node are not repeated.
    """
    masks = _first_masks(distance)
    nodes = prints.select("fingerprint", F.explode(F.array(*map(F.lit, map(_signed, masks)))).alias("mask"))
    found = None
    while True:
        nodes = nodes.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("pattern"), "fingerprint")
        large = saved(nodes.groupBy("mask", "pattern").count().filter(F.col("count") > leaf).select("mask", "pattern"))
        some = not large.isEmpty()
        small = nodes.join(large, ["mask", "pattern"], "left_anti") if some else nodes
        links = (
            small.repartition("mask", "pattern")
            .sortWithinPartitions("mask", "pattern", _gray_rank(F.col("fingerprint")))
            .select("mask", "pattern", "fingerprint")
            .mapInArrow(_search(distance), "a long, b long")
        )
        found = links if found is None else found.union(links)
        if not some:
            return found
        finer = {m: _finer_masks(m, distance) for m in masks}
        masks = sorted({x for new in finer.values() for x in new})
        to = F.create_map(*(F.lit(x) if isinstance(x, int) else F.array(*(F.lit(_signed(m)) for m in x)) for k, v in finer.items() for x in (_signed(k), v)))
        nodes = saved(nodes.join(large, ["mask", "pattern"], "left_semi").select("fingerprint", F.explode(to[F.col("mask")]).alias("mask")))


def near_duplicates(docs: DataFrame, distance: int = 2, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest doc_id that links reach. Texts
    that are null, empty or white space have fingerprint zero and are linked
    like any other. Repeated rows stay repeated; a null doc_id is never the
    smallest; other columns are not read. An empty table gives an empty result.
    """
    marked = saved(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fingerprint")))
    prints = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    group = components(link_fingerprints(prints.select("fingerprint"), distance))
    joined = prints.join(group, prints.fingerprint == group.node, "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = joined.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, distance: int = 2, width: int = 3) -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller doc_id; all columns stay.

    Rows without a doc_id stay, and rows that repeat a doc_id stay or go together.
    """
    later = near_duplicates(docs, distance, width).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document of a corpus, with its fingerprint as 16 hex digits."""
    found = near_duplicates(table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
