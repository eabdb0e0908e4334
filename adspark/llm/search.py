"""Ranked lexical search over an inverted index in shards.

Every task indexes its own documents: per term a list of compressed blocks, each
with the most occurrences and the shortest document in it. A search goes through
a shard in ranges of documents. Terms whose bounds together can't reach the tenth
best score so far are non-essential: they add no candidates, and their blocks'
own bounds reject candidates before the blocks are decompressed. The best
documents of all shards are merged last.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from adspark.llm.storage import saved, table, written

BEST = 10
BLOCK = 128
#: A shard ends with the document that reaches either bound, so it fits a worker's memory.
SHARD_DOCUMENTS = 32_768
SHARD_POSTINGS = 4 << 20
RANGE = 4096
ITEMS_AT_ONCE = 4096
#: Terms consist of ASCII letters and digits and of all other characters beyond ASCII; only A-Z become lower case.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: One row per shard and term, and one without a term that holds the shard's document ids and lengths.
INDEX = "shard long, term binary, documents long, words long, firsts binary, starts binary, most binary, shortest binary, postings binary"


def terms_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(LETTERS).split() if text else []


def packed(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2^35 in bytes of seven bits each, lowest first, and where each number starts."""
    sizes = 1 + sum((numbers >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    data = np.empty(starts[-1], np.uint8)
    for byte in range(5):
        has = sizes > byte
        data[starts[:-1][has] + byte] = (numbers[has] >> 7 * byte & 127) | (sizes[has] > byte + 1) * 128
    return data, starts


def unpacked(data: np.ndarray) -> np.ndarray:
    last = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], last[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, last - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts) if len(data) else np.zeros(0, np.int64)


class Shard:
    """Documents being indexed by one task."""

    def __init__(self):
        self.names, self.ids, self.lengths, self.terms, self.counts, self.sizes = {}, [], [], [], [], []

    def add(self, doc: int, words: list[bytes]) -> None:
        found = Counter(words)
        self.ids.append(doc)
        self.lengths.append(len(words))
        self.sizes.append(len(found))
        self.terms.extend(self.names.setdefault(w, len(self.names)) for w in found)
        self.counts.extend(found.values())

    def full(self) -> bool:
        return len(self.ids) >= SHARD_DOCUMENTS or len(self.terms) >= SHARD_POSTINGS

    def batch(self, shard: int) -> pa.RecordBatch:
        """The shard's rows. Gaps between documents restart in every block; counts follow the gaps one by one."""
        term, count = np.array(self.terms, np.int32), np.array(self.counts, np.int64)
        order = np.argsort(term, kind="stable")
        doc = np.repeat(np.arange(len(self.ids)), self.sizes)[order]
        total, held = np.bincount(term, count, len(self.names)).astype(np.int64), np.bincount(term, minlength=len(self.names))
        count = count[order]
        ends = np.cumsum(held)
        place = np.arange(len(doc)) - np.repeat(ends - held, held)
        opens = np.flatnonzero(place % BLOCK == 0)
        gaps = np.diff(doc, prepend=0)
        gaps[opens] = 0
        data, at = packed(np.stack([gaps, count], 1).ravel())
        blocks = np.concatenate([[0], np.cumsum(-(-held // BLOCK))])  # blocks of each term
        first = at[2 * (ends - held)]
        starts = at[2 * opens] - np.repeat(first, np.diff(blocks))
        lengths = np.array(self.lengths, np.int64)
        per_block = (doc[opens], starts, np.maximum.reduceat(count, opens), np.minimum.reduceat(lengths[doc], opens)) if len(opens) else [doc] * 4
        rows = [_slices(np.asarray(v, np.int64), blocks) for v in per_block] + [_slices(data, np.concatenate([first, at[-1:]]))]
        words = pa.RecordBatch.from_arrays([pa.array(np.full(len(held), shard)), pa.array(list(self.names), pa.binary()), pa.array(held.astype(np.int64)), pa.array(total), *rows], _NAMES)
        own = [shard, None, len(lengths), int(lengths.sum()), np.array(self.ids, np.int64).tobytes(), lengths.tobytes(), None, None, None]
        return pa.Table.from_batches([words, pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(own, words.schema.types)], _NAMES)]).combine_chunks().to_batches()[0]


_NAMES = [c.split()[0] for c in INDEX.split(", ")]


def _slices(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary array whose items are the stretches of ``values`` between ``ends``."""
    offsets = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def index(docs: DataFrame) -> DataFrame:
    """The inverted index of all ``docs`` (doc_id, text), kept in the shared checkpoint folder.

    Texts without terms, null texts and rows without a doc_id are left out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = Shard(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = terms_of(text.as_py())
                if words:
                    shard.add(doc, words)
                if shard.full():
                    yield shard.batch(number)
                    shard, number = Shard(), number + 1
        if shard.ids:
            yield shard.batch(number)

    return saved(docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(build, INDEX))


class Postings:
    """One query term's list in a shard. ``impact`` gives the score part of counts and document lengths."""

    def __init__(self, row: dict, lengths: np.ndarray, impact: Callable):
        self.firsts, self.starts, most, shortest = (np.frombuffer(row[c], np.int64) for c in _NAMES[4:8])
        self.data, self.lengths, self.impact = np.frombuffer(row["postings"], np.uint8), lengths, impact
        self.weight, self.blocks = row["weight"], {}
        self.bounds = self.weight * impact(most, shortest)
        self.bound = int(self.bounds.max())

    def _block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and score parts of a block, decompressed once for all queries."""
        if i not in self.blocks:
            end = self.starts[i + 1] if i + 1 < len(self.starts) else len(self.data)
            gap, count = unpacked(self.data[self.starts[i] : end]).reshape(-1, 2).T
            doc = self.firsts[i] + np.cumsum(gap)
            self.blocks[i] = doc, self.weight * self.impact(count, self.lengths[doc])
        return self.blocks[i]

    def span(self, low: int, high: int) -> range:
        """Blocks that may hold documents from ``low`` to below ``high``."""
        return range(max(0, int(np.searchsorted(self.firsts, low, "right")) - 1), int(np.searchsorted(self.firsts, high)))

    def add_to(self, scores: np.ndarray, low: int, blocks: Iterator[int]) -> None:
        """Add the score parts of ``blocks`` to ``scores``, which starts at document ``low``."""
        for i in blocks:
            doc, part = self._block(i)
            inside = slice(*np.searchsorted(doc, (low, low + len(scores))))
            scores[doc[inside] - low] += part[inside]


def best_of(lists: list[Postings], size: int, ids: np.ndarray, best: int = BEST) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``best`` documents for one query; equal scores go to smaller ids."""
    lists = sorted((p for p in lists if p.bound), key=lambda p: p.bound)
    reach = np.cumsum([p.bound for p in lists])
    top, score, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for low in range(0, size, RANGE):
        high = min(size, low + RANGE)
        essential = int(np.searchsorted(reach, least))  # all lists before it together stay below the least score
        scores = np.zeros(high - low, np.int64)
        for p in lists[essential:]:
            p.add_to(scores, low, p.span(low, high))
        open_ = np.flatnonzero(scores)
        for i in range(essential - 1, -1, -1):  # the strongest first; candidates fall away between the lists
            rest = int(reach[i - 1]) if i else 0
            spans = lists[i].span(low, high)
            if not len(spans) or not len(open_):
                continue
            block = np.searchsorted(lists[i].firsts, open_ + low, "right") - 1
            hope = np.where(block >= 0, lists[i].bounds[block], 0)
            open_, block = (v[scores[open_] + hope + rest >= least] for v in (open_, block))
            lists[i].add_to(scores, low, np.unique(block[block >= 0]).tolist())
        open_ = open_[scores[open_] >= least]
        top, score = np.concatenate([top, open_ + low]), np.concatenate([score, scores[open_]])
        order = np.lexsort((ids[top], -score))[:best]
        top, score = top[order], score[order]
        least = int(score[-1]) if len(score) == best else 1
    return top, score


def searched(index_rows: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of an index for each of ``items`` (item_id, text).

    A score sums, over the item's distinct terms, weight times impact: rare terms
    weigh more, and occurrences count less in longer documents. Rows that share an
    item_id are one item with the terms of all. Items without terms, and terms that
    no document has, find nothing; fewer matches than ``best`` are all returned.
    """
    whole = index_rows.filter("term IS NULL").agg(F.sum("documents").alias("n"), F.sum("words").alias("words")).first()
    n, words = whole["n"] or 0, whole["words"] or 1
    turns = -(-items.count() // ITEMS_AT_ONCE) or 1

    def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + 8 * (10 + 90 * length * n // words))

    @F.arrow_udf("array<binary>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(terms_of(t.as_py()))) for t in texts], pa.list_(pa.binary()))

    wanted = items.select("item_id", F.explode(split("text")).alias("term")).distinct()
    turn = F.pmod(F.xxhash64("item_id"), F.lit(turns)).alias("turn")
    wanted = wanted.groupBy("term", turn).agg(F.collect_list(F.struct("item_id")).alias("items"))
    held = index_rows.filter("term IS NOT NULL").join(wanted.select("term").distinct(), "term", "left_semi")
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2.0 * F.sum("documents") + 1))).alias("weight")
    # Written out, the terms have a known size, and Spark sends them to the index wherever they are small.
    wanted, _ = written(wanted.join(held.groupBy("term").agg(weight), "term"), "search-terms")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))).alias("turn")
    lengths = index_rows.filter("term IS NULL").select("*", every)
    rows = index_rows.join(wanted, "term").unionByName(lengths, allowMissingColumns=True)
    id_type = items.schema["item_id"].dataType.simpleString()

    def search(group: pa.Table) -> pa.Table:
        rows, lists = group.to_pylist(), {}
        own = next(r for r in rows if r["term"] is None)
        ids, sizes = np.frombuffer(own["firsts"], np.int64), np.frombuffer(own["starts"], np.int64)
        for row in rows:
            if row["term"] is not None:
                postings = Postings(row, sizes, impact)
                for item in row["items"]:
                    lists.setdefault(item["item_id"], []).append(postings)
        found = [(item, *best_of(named, len(ids), ids, best)) for item, named in lists.items()]
        repeated = [item for item, top, _ in found for _ in top]
        tops, scores = (np.concatenate([np.zeros(0, np.int64), *c]) for c in ([f[1] for f in found], [f[2] for f in found]))
        item_ids = pa.array(repeated, group.schema.field("items").type.value_type.field("item_id").type)
        return pa.table([item_ids, pa.array(ids[tops]), pa.array(scores)], ["item_id", "doc_id", "score"])

    found = rows.groupBy("shard", "turn").applyInArrow(search, f"item_id {id_type}, doc_id long, score long")
    rank = F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return searched(index(table(spark, base, "documents")), table(spark, base, "benchmark"))
