"""Language identification: averaged hashed subword embeddings under a linear softmax.

The model is trained with stochastic gradient descent on a bounded sample of
labelled documents. Because the softmax is linear in the average, the embedding
table and the class weights fold into one score per subword and class, and a
prediction is the mean of those scores over the whole text. A temperature
fitted on documents kept out of training turns scores into probabilities. Texts
less certain than nearly all text of their length in those documents can be
rejected: a single word may be in doubt where a page may not.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.storage import table, without_clashes

UNKNOWN = "und"
BUCKET_BITS = 14
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 800
#: Longest part of a text that training takes; it starts at a place chosen by a hash.
SAMPLE_CHARACTERS = 16_384
#: Share of the texts of each length in learned languages that is given up to reject the others.
REJECTED_SHARE = 0.0005
CALIBRATING_PIECES = 20_000


def subwords(text: str) -> np.ndarray:
    """Buckets of all runs of two to four bytes in the lower-cased text, with a space at either end."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    pairs = data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA77)
    threes = pairs[:-1] + data[2:] * np.uint32(0xC2B2AE3D)
    fours = threes[:-1] + data[3:] * np.uint32(0x27D4EB2F)
    mixed = np.concatenate([pairs, threes ^ np.uint32(0x5BD1E995), fours ^ np.uint32(0x1B873593)]) * np.uint32(0xCC9E2D51)
    return (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _frequencies(texts: list[str]) -> np.ndarray:
    rows = np.zeros((len(texts), 1 << BUCKET_BITS), np.float32)
    for row, text in zip(rows, texts):
        found = subwords(text)
        row += np.bincount(found, minlength=len(row)) / len(found)
    return rows


def _scores(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Mean score of each text's subwords per language."""
    return np.stack([np.bincount(found, minlength=len(weights)) @ weights / len(found) for found in map(subwords, texts)])


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: a score per subword bucket and language; ``thresholds``: the least accepted probability by binary digits of the text's length."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    thresholds: tuple[float, ...] = (0.0,)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability; ``und`` and 0 without letters or without any learned language."""
        if not self.languages or not has_letters(text):
            return UNKNOWN, 0.0
        found = np.bincount(subwords(text), minlength=1 << BUCKET_BITS)
        chances = _softmax((found @ self.weights / found.sum() + self.bias)[None] / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _pieces(texts: list[str], rng: np.random.Generator) -> list[str]:
    """A random run of words of each text, from one word to all, so that short texts are learned too."""
    out = []
    for text in texts:
        words = text.split()
        size = int(np.ceil(len(words) ** rng.random()))
        start = int(rng.integers(0, len(words) - size + 1))
        out.append(" ".join(words[start : start + size]))
    return out


def fit(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64, rate: float = 4.0, seed: int = 7) -> LanguageModel:
    """Train on labelled texts; every fifth one only calibrates. Texts without letters are ignored."""
    rows = [(t, x) for t, x in zip(texts, labels) if has_letters(t) and x is not None]
    languages = tuple(sorted({x for _, x in rows}))
    rng = np.random.default_rng(seed)
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((1 << BUCKET_BITS, len(languages))), np.zeros(len(languages)), 1.0)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    held, learned = (rows[::5], [r for i, r in enumerate(rows) if i % 5]) if len(rows) >= 50 else (rows, rows)
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        order = rng.permutation(len(learned))
        step = np.float32(rate * (1 - epoch / epochs))
        for at in range(0, len(order), batch):
            chosen = [learned[i] for i in order[at : at + batch]]
            x = _frequencies(_pieces([t for t, _ in chosen], rng))
            mean = x @ embedding
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(chosen)), [languages.index(y) for _, y in chosen]] -= 1
            error /= len(chosen)
            back = error @ weights.T
            weights -= step * mean.T @ error
            bias -= step * 0.01 * error.sum(axis=0)
            embedding -= step * 50 * (x.T @ back)
    folded = (embedding @ weights).astype(np.float64)
    wanted = np.array([languages.index(y) for _, y in held])
    texts = [t for t, _ in held]
    short = _scores(texts + _pieces(texts, rng), folded) + bias
    loss = lambda heat: -np.log(_softmax(short / heat)[np.arange(len(short)), np.tile(wanted, 2)] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    model = LanguageModel(languages, folded, bias.astype(np.float64), temperature)
    return replace(model, thresholds=_thresholds(model, texts, rng))


def _thresholds(model: LanguageModel, texts: list[str], rng: np.random.Generator) -> tuple[float, ...]:
    """The quantile REJECTED_SHARE of the probabilities of whole texts and their pieces, by binary digits of their length.

    Lengths with too few examples to tell that quantile take the one of the next shorter length.
    """
    scores = defaultdict(list)
    for turn in range(1 + -(-CALIBRATING_PIECES // len(texts))):
        for text in filter(has_letters, _pieces(texts, rng) if turn else texts):
            scores[len(text).bit_length()].append(model.predict(text)[1])
    out = [0.0]
    for digits in range(1, max(scores) + 1):
        enough = len(scores[digits]) * REJECTED_SHARE >= 1
        out.append(float(np.quantile(scores[digits], REJECTED_SHARE)) if enough else out[-1])
    return tuple(out)


def sample(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """(text, lang) of about ``per_language`` documents of each language, chosen by a hash of their doc_id.

    Only the language column is counted; one small row per language reaches the driver.
    Of a text longer than SAMPLE_CHARACTERS the sample holds that much, from anywhere in it.
    """
    known = labelled.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return known.select("text", "lang")
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string")), 11) / F.lit(2.0**53)
    beyond = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1
    part = F.col("text").substr((1 + F.pmod(F.hash("text"), beyond)).cast("int"), F.lit(SAMPLE_CHARACTERS))
    return known.filter(place < share[F.col("lang")]).select(part.alias("text"), "lang")


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model of the ``lang`` values in (doc_id, text, lang), fitted on the bounded sample."""
    rows = sample(labelled, per_language).toPandas().sort_values(["lang", "text"])
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def predict(text: Column, model: LanguageModel) -> Column:
    """(lang_pred, score) of a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return of(text)


def accepted(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents whose language is recognised; all columns stay.

    Rejected are texts that are null or have no letter, and texts whose
    probability is below the model's threshold for their length. The model
    learns from ``labelled``, or from the documents themselves. An empty table,
    or one without a label, keeps nothing that needs a label to be recognised.
    """
    given, model = docs.columns, train(docs if labelled is None else labelled)
    docs = without_clashes(docs, "__language")
    found = predict(F.col("text"), model)
    digits = F.least(F.length(F.bin(F.length("text"))), F.lit(len(model.thresholds) - 1))
    least = F.array(*map(F.lit, model.thresholds))[digits]
    return docs.withColumn("__language", found).filter((F.col("__language.lang_pred") != UNKNOWN) & (F.col("__language.score") >= least)).select(*docs.columns).toDF(*given)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document of a corpus; a third of the documents, by a checksum of their id, is held out of training.

    Null texts and texts without letters give ``und`` with score 0. Repeated
    rows get the same prediction; other columns are not read.
    """
    docs = table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")
