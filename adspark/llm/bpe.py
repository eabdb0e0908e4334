"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

The most frequent words of the corpus are encoded once and compiled into a
minimal transducer, which every executor maps into memory. Words outside it are
merged exactly by the rules of the vocabulary. Results equal those of the
``tokenizers`` library for byte-level vocabularies without a normalizer.
"""

from __future__ import annotations

import gc
import hashlib
import heapq
import json
import os
import uuid
import weakref
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.lexicon import Lexicon, compile_lexicon, padded
from adspark.llm.storage import saved, table
from adspark.session import scratch_dir

#: Splits a text into the runs within which bytes may merge, as byte-level vocabularies of this kind define it.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SIGNS = ".,;:!?)"
LEXICON_WORDS = 65_536
CACHED_WORDS = 250_000
#: Words of this many characters or more are not in the lexicon.
LONG_WORD = 100
#: Characters whose new words are coded together.
TOGETHER = 1 << 20
#: Longest run of bytes, and number of runs, that are merged together.
SHORT, MERGED_AT_ONCE = 24, 16_384
ID_BITS = 20
NEVER = 1 << 62


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _runs(word: str) -> list[str]:
    """The runs of a space followed by ``word``; letters with signs behind them, the usual case, need no search."""
    core = word.rstrip(SIGNS)
    if core.isascii() and core.isalpha():
        return [f" {core}", word[len(core) :]] if len(core) < len(word) else [f" {word}"]
    return PIECES.findall(f" {word}")


@contextmanager
def _no_collection() -> Iterator[None]:
    """Pause the search for reference cycles, which would go over all cached words again and again."""
    on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if on:
            gc.enable()


def _packed(ids: Iterable[int]) -> bytes:
    """Ids as 32-bit integers in one object, as words are kept: far smaller than a tuple of numbers."""
    return array("i", ids).tobytes()


class _Words(dict):
    """Packed ids of a space followed by the key, computed on first use.

    The coder is held weakly, so that it and its words are freed as soon as nothing else holds it.
    """

    def __init__(self, coder: Coder):
        super().__init__()
        self.coder = weakref.proxy(coder)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise KeyError(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.coder.packed_word(" " + word)
        return found


class Coder:
    """Encodes and decodes with the vocabulary file ``path``; ``lexicon`` is a compiled file of frequent words."""

    def __init__(self, path: str, lexicon: str | None = None):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        names, vocab = _byte_names(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.bytes[i] = bytes(names[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.names = [str(i) for i in range(len(self.bytes))]
        self.single = [vocab[c] for c, _ in sorted(names.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(vocab[a], vocab[b]): rank << ID_BITS | vocab[a + b] for rank, (a, b) in enumerate(pairs)}
        rules = sorted((a << ID_BITS | b, rule) for (a, b), rule in self.merges.items())
        self.pairs, self.rules = (np.array(c, np.int64) for c in zip(*rules, (NEVER, NEVER)))
        self.first = np.array([*self.single, -1])  # the last stands for the end of a run
        self.first_rules = self._rules(self.first[:, None], self.first[None, :])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.lexicon = Lexicon(lexicon) if lexicon else None
        self.words = _Words(self)
        self.pieces: dict[str, bytes] = {}

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Ids of one run of bytes: the earliest rule applies first, leftmost first."""
        ids, rule = [self.single[b] for b in data], self.merges.get
        if len(ids) > 200:
            return self._merge_long(ids)
        ranks = [rule(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            i = ranks.index(best)
            ids[i : i + 2] = (best & (1 << ID_BITS) - 1,)
            del ranks[i]
            if i:
                ranks[i - 1] = rule((ids[i - 1], ids[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rule((ids[i], ids[i + 1]), NEVER)
        return tuple(ids)

    def _merge_long(self, ids: list[int]) -> tuple[int, ...]:
        """As ``merge``, with a heap of possible merges, so that time stays near the length."""
        rule, size = self.merges.get, len(ids)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(best, i) for i in range(size - 1) if (best := rule((ids[i], ids[i + 1]), NEVER)) != NEVER]
        heapq.heapify(heap)
        while heap:
            best, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= size or rule((ids[i], ids[j]), NEVER) != best:
                continue
            ids[i], ids[j] = best & (1 << ID_BITS) - 1, -1
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < size and (new := rule((ids[left], ids[after[left]]), NEVER)) != NEVER:
                    heapq.heappush(heap, (new, left))
        return tuple(i for i in ids if i >= 0)

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rule of each pair of ids; NEVER where there is none or where a side is missing (-1)."""
        pair = left << ID_BITS | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[np.minimum(at, len(self.pairs) - 1)] == pair, self.rules[np.minimum(at, len(self.pairs) - 1)], NEVER)

    def merge_all(self, runs: list[bytes]) -> list[bytes]:
        """Packed ids of many runs of bytes, merged as by ``merge``, one merge in every run at a time."""
        found: list = [None if len(r) <= SHORT else _packed(self.merge(r)) for r in runs]
        short = sorted((i for i, ids in enumerate(found) if ids is None), key=lambda i: len(runs[i]))
        for at in range(0, len(short), MERGED_AT_ONCE):
            some = np.array(short[at : at + MERGED_AT_ONCE])
            data, sizes = padded([runs[i] for i in some])
            data = np.pad(np.where(np.arange(data.shape[1]) < sizes[:, None], data, 256), ((0, 0), (0, 1)), constant_values=256)
            ids, rules = self.first[data], self.first_rules[data[:, :-1], data[:, 1:]]
            while len(some):
                place = rules.argmin(axis=1)
                best = np.take_along_axis(rules, place[:, None], axis=1)[:, 0]
                done = best == NEVER
                rows, width = ids[done].astype(np.int32).tobytes(), 4 * ids.shape[1]
                for i, start, size in zip(some[done].tolist(), range(0, len(rows), width), sizes[done].tolist()):
                    found[i] = rows[start : start + 4 * size]
                go = ~done
                some, ids, rules, sizes, place, best = some[go], ids[go], rules[go], sizes[go] - 1, place[go], best[go]
                if not len(some):
                    break
                every, columns = np.arange(len(some)), np.arange(rules.shape[1])
                ids[every, place] = best & (1 << ID_BITS) - 1
                ids[:, :-1] = np.where(columns > place[:, None], ids[:, 1:], ids[:, :-1])
                ids[:, -1] = -1
                rules[:, :-1] = np.where(columns[:-1] > place[:, None], rules[:, 1:], rules[:, :-1])
                rules[:, -1] = NEVER
                rules[every, place] = self._rules(ids[every, place], ids[every, place + 1])
                before = np.maximum(place - 1, 0)
                rules[every, before] = self._rules(ids[every, before], ids[every, before + 1])
        return found

    @_no_collection()
    def learn(self, texts: list[str | None]) -> None:
        """Code all words of ``texts`` that are not at hand, together: from the lexicon, or merged run by run.

        Where the cache is full, the words that ``texts`` use stay in it.
        """
        words = set(chain.from_iterable(t.split(" ") for t in texts if t))
        new = [w for w in words.difference(self.words) if w and not w[0].isspace()]
        if len(self.words) + len(new) > CACHED_WORDS:
            still = [(w, self.words[w]) for w in words.intersection(self.words)]
            self.words.clear()
            self.words.update(still)
        if self.lexicon and new:
            usual = [w for w in new if len(w) < LONG_WORD]
            known = self.lexicon.get_all([f" {w}".encode("utf-8", "replace") for w in usual])
            self.words.update((w, _packed(ids)) for w, ids in zip(usual, known) if ids is not None)
            new = [w for w in new if w not in self.words]
        runs = list(map(_runs, new))
        each = list(set(chain.from_iterable(runs)))
        merged = dict(zip(each, self.merge_all([r.encode("utf-8", "replace") for r in each])))
        self.words.update((w, merged[found[0]] if len(found) == 1 else b"".join(map(merged.__getitem__, found))) for w, found in zip(new, runs))

    def packed_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; the new words of several texts are coded together."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text or "")
            if size >= TOGETHER:
                self.learn(group)
                yield from map(self.packed, group)
                group, size = [], 0
        self.learn(group)
        yield from map(self.packed, group)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """As ``encode`` for each text, in less time."""
        return (array("i", found).tolist() for found in self.packed_all(texts))

    def word(self, word: str) -> tuple[int, ...]:
        """Ids of a text that no merge crosses at either end: from the lexicon, or merged run by run."""
        return tuple(array("i", self.packed_word(word)))

    def packed_word(self, word: str) -> bytes:
        if self.lexicon and (found := self.lexicon.get(word.encode("utf-8", "replace"))) is not None:
            return _packed(found)
        return b"".join(map(self._piece, PIECES.findall(word)))

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            if len(self.pieces) >= CACHED_WORDS:
                self.pieces.clear()
            found = _packed(self.merge(piece.encode("utf-8", "replace")))
            if len(piece) < 100:
                self.pieces[piece] = found
        return found

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; strings of special tokens become their ids; null and empty texts give none."""
        return array("i", self.packed(text)).tolist()

    def packed(self, text: str | None) -> bytes:
        """As ``encode``, with the ids packed."""
        if not text:
            return b""
        if self.marks and self.marks.search(text):
            return b"".join(_packed([self.special[part]]) if part in self.special else self._plain(part) for part in self.marks.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:  # a space before a visible character always starts a new run
            return b"".join([self.packed_word(first), *map(self.words.__getitem__, rest)])
        except KeyError:
            return b"".join(map(self._piece, PIECES.findall(text)))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")

    def digests(self, ids: list[int]) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids as text, and SHA-256 of the text decoded from them."""
        listed = ",".join(map(self.names.__getitem__, ids))
        return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(self.decode(ids).encode()).hexdigest()


def frequent_words(text: DataFrame, size: int = LEXICON_WORDS) -> list[str]:
    """The most frequent space-separated words of the one text column, counted over all rows.

    Each task counts its own rows and passes on the words that make up at least
    one in 16 x ``size`` of them, so a word's count is short by at most that share.
    The same share of the whole bounds what may reach the driver at any corpus size.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _forget()
        seen, words = Counter(), 0

        def common() -> pd.DataFrame:
            found = [(w, n) for w, n in seen.items() if n * 16 * size >= words and 0 < len(w) < LONG_WORD and not w[0].isspace()]
            return pd.DataFrame(found, columns=["word", "n"])

        for batch in batches:
            for value in batch.iloc[:, 0]:
                if value:
                    parts = value.split(" ")
                    words += len(parts)
                    seen.update(parts)
                if len(seen) > 16 * size:
                    yield common()
                    seen.clear()
                    words = 0
        yield common()

    totals = saved(text.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    counted = totals.agg(F.sum("n")).first()[0] or 0
    common = totals.filter(F.col("n") * 16 * size >= counted)
    return [r["word"] for r in common.orderBy(F.desc("n"), "word").limit(size).select("word").collect()]


def _share(spark: SparkSession, content: bytes) -> str:
    """Write a small file to the shared folder, have Spark hand it to every executor, and return its name."""
    name = f"lexicon-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_dir(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString())
    return name


_loaded: dict[tuple[str, str], Coder] = {}


def _forget() -> None:
    """Free the coder that an earlier job left in this worker process."""
    _loaded.clear()


def _coder(vocabulary: str, lexicon: str) -> Coder:
    """The coder of these files. A worker process keeps only one, since it may serve many jobs."""
    if (vocabulary, lexicon) not in _loaded:
        _forget()
        _loaded[vocabulary, lexicon] = Coder(SparkFiles.get(vocabulary), SparkFiles.get(lexicon))
    return _loaded[vocabulary, lexicon]


def prepare(docs: DataFrame, vocabulary: str, size: int = LEXICON_WORDS) -> tuple[str, str]:
    """Names of the vocabulary and of a lexicon of the texts' frequent words, both sent to all executors."""
    coder = Coder(vocabulary)
    words = [f" {w}" for w in frequent_words(docs.select("text"), size)]
    docs.sparkSession.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary), _share(docs.sparkSession, compile_lexicon((w.encode("utf-8", "replace"), coder.word(w)) for w in words))


def encode(text: Column, files: tuple[str, str]) -> Column:
    """Array of ids of each text."""

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        coder, ids, ends = _coder(*files), bytearray(), [0]
        for found in coder.packed_all(t.as_py() for t in texts):
            ids += found
            ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)]))

    return of(text)


def decode(ids: Column, files: tuple[str, str]) -> Column:
    """Text of each array of ids; a null array gives null."""

    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        coder = _coder(*files)
        return pd.Series([None if r is None else coder.decode(r) for r in rows], dtype=object)

    return of(ids)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` without text, with ``ids`` and ``n_tokens``. Null and empty texts have no ids."""
    files = prepare(docs, vocabulary or default_vocabulary())
    kept = [c for c in docs.columns if c not in ("text", "ids", "n_tokens")]
    return docs.select(*kept, encode(F.col("text"), files).alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document of a corpus."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    files = prepare(docs, default_vocabulary())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of(texts: pd.Series) -> pd.DataFrame:
        coder = _coder(*files)
        return pd.DataFrame(map(coder.digests, coder.encode_all(texts)), columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", of("text").alias("found")).select("doc_id", "found.*")
