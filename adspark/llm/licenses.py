"""Licence notices in texts: a trained paragraph classifier, confirmed by comparison with templates.

The classifier is a logistic regression over the words and word pairs of a
paragraph. It is trained on variations of short notices and of paragraphs
without one, and its probabilities are calibrated so that paragraphs unlike any
notice fall into the unknown class. A prediction only counts where enough of a
template of the predicted family stands in the paragraph. Training runs on a few
hundred short paragraphs; documents are searched by DataFrame functions alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adspark.llm.storage import saved, table

#: Sentences by which authors and standard file headers name a licence, by family, as words in lower case.
NOTICES = {
    "agpl": ("licensed under the gnu affero general public license version 3", "under the terms of the gnu affero general public license as published by the free software foundation"),
    "apache": (
        "licensed under the apache license version 2.0", "distributed under the apache software license", "apache 2.0 license applies to this file",
        "licensed to the apache software foundation under one or more contributor license agreements",
    ),
    "bsd": (
        "licensed under the bsd license", "released under the bsd 3-clause license", "redistribution and use in source and binary forms with or without modification are permitted",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    ),
    "creative-commons": ("licensed under cc by 4.0", "licensed under cc by-nc 4.0", "licensed under cc by-sa 4.0", "this work is licensed under a creative commons attribution license"),
    "eclipse": ("made available under the terms of the eclipse public license 2.0", "released under the eclipse public license"),
    "gpl": (
        "this work is licensed under the gnu general public license version 3", "you can redistribute it under the terms of the gnu general public license", "released under the gnu gpl",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    ),
    "isc": ("released under the isc license", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    "lgpl": ("licensed under the gnu lesser general public license version 2.1", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    "mit": (
        "released under the mit license", "licensed under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    "mpl": ("subject to the terms of the mozilla public license version 2.0", "released under the mozilla public license"),
    "proprietary": ("all rights reserved no part may be reproduced without permission", "proprietary and confidential unauthorized copying is prohibited"),
    "public-domain": ("this is free and unencumbered software released into the public domain", "dedicated to the public domain under cc0 1.0"),
}
#: Names and set phrases that are a notice by themselves, by family. They count only in full and in order, as a part of so few words says little.
SHORT = {
    "agpl": ("gnu affero general public license", "gnu agpl", "agplv3", "agpl-3.0"),
    "apache": ("apache license", "apache software license", "apache 2.0", "apache-2.0"),
    "bsd": ("bsd license", "bsd 2-clause", "bsd 3-clause", "bsd-2-clause", "bsd-3-clause"),
    "creative-commons": ("creative commons attribution", "creative commons license", "cc by 4.0", "cc by-nc", "cc by-nd", "cc by-sa"),
    "eclipse": ("eclipse public license", "epl 2.0", "epl-2.0"),
    "gpl": ("gnu general public license", "gnu gpl", "gpl license", "gplv2", "gplv3"),
    "isc": ("isc license",),
    "lgpl": ("gnu lesser general public license", "gnu lgpl", "lgplv3", "lgpl-2.1", "lgpl-3.0"),
    "mit": ("mit license",),
    "mpl": ("mozilla public license", "mpl 2.0", "mpl-2.0"),
    "proprietary": ("all rights reserved", "proprietary and confidential"),
    "public-domain": ("cc0 1.0", "cc0-1.0"),
}
#: Paragraphs that share words with notices but are none.
OTHERS = (
    "he renewed his driving license in the city", "the general public may visit the work on sunday", "students of mit released a new version of the file",
    "the apache people lived in the region", "she was granted permission to leave free of charge", "all parts of the software were distributed to the person",
    "rights of the public under the law", "a creative use of common forms", "the terms of the agreement and its version", "a copy of the source is reserved",
)
UNKNOWN = "unknown"
SPLIT = r"[^a-z0-9.-]+"
COVERED = 0.6
#: Lines over which a notice may be wrapped; the sentences above fit.
WRAPPED = 3


def terms(words: list[str]) -> set[str]:
    return {*words, *(f"{a} {b}" for a, b in pairwise(words))}


@dataclass(frozen=True)
class LicenseModel:
    """``weights``: term to one weight per class; classes are the families and, last, unknown."""

    classes: tuple[str, ...]
    weights: dict[str, tuple[float, ...]]
    bias: tuple[float, ...]
    threshold: float


def train(epochs: int = 300, rate: float = 1.0, decay: float = 1e-3, seed: int = 5) -> LicenseModel:
    """Fit on noisy copies of the notices; a third of them only sets the probability that a prediction must reach."""
    rng, classes = np.random.default_rng(seed), (*NOTICES, UNKNOWN)
    filler = sorted({w for text in OTHERS for w in text.split()})
    rows = []
    for label, texts in [*((f, NOTICES[f] + SHORT[f]) for f in NOTICES), (UNKNOWN, OTHERS)]:
        for text in texts:
            for turn in range(12):
                words = [w for w in text.split() if turn == 0 or rng.random() > 0.1]
                extra = rng.choice(filler, rng.integers(0, 6)).tolist() if turn else []
                rows.append((words + extra if rng.random() < 0.5 else extra + words, classes.index(label)))
        rows += [(rng.choice(filler, 8).tolist(), len(classes) - 1) for _ in range(10)]
    known = sorted({t for w, _ in rows for t in terms(w)})
    place = {t: i for i, t in enumerate(known)}
    x, y = np.zeros((len(rows), len(known))), np.eye(len(classes))[[c for _, c in rows]]
    for i, (words, _) in enumerate(rows):
        x[i, [place[t] for t in terms(words)]] = 1
    held = np.arange(len(rows)) % 3 == 2
    w, b = np.zeros((len(known), len(classes))), np.zeros(len(classes))
    chance = lambda m: (e := np.exp((s := m @ w + b) - s.max(axis=1, keepdims=True))) / e.sum(axis=1, keepdims=True)
    for _ in range(epochs):
        error = (chance(x[~held]) - y[~held]) / (~held).sum()
        w -= rate * (x[~held].T @ error + decay * w)
        b -= rate * error.sum(axis=0)
    sure = chance(x[held])
    right = (sure.argmax(axis=1) == y[held].argmax(axis=1)) & (y[held][:, -1] == 0)
    return LicenseModel(classes, {t: tuple(map(float, w[i])) for t, i in place.items()}, tuple(map(float, b)), float(np.quantile(sure.max(axis=1)[right], 0.02)))


def cue_words() -> list[str]:
    """Words of which every paragraph that can be confirmed has at least one.

    Of the n words of a template such a paragraph lacks too few to lack all of
    its n - needed + 1 longest; a short form must be there as a whole.
    """
    cues = {max(text.split(), key=len) for texts in SHORT.values() for text in texts}
    for text in (text for texts in NOTICES.values() for text in texts):
        words = sorted(set(text.split()), key=lambda w: (-len(w), w))
        needed = next(n for n in range(1, len(words) + 1) if n / len(words) >= COVERED)
        cues.update(words[: len(words) - needed + 1])
    return sorted(cues)


def passages(text: Column, wrapped: int = WRAPPED) -> Column:
    """(paragraph, lines, line) for each line of a text and for each run of up to ``wrapped`` lines that reads on across the breaks.

    A line reads on where it has words, no closing punctuation and a line with words below it.
    """
    lines = F.split(text, "\n")
    below = [F.slice(lines, n + 1, F.size(lines)).alias(f"l{n}") for n in range(wrapped)]

    def runs(at: Column, row: Column) -> Column:
        out, joined, goes_on = [], row["l0"], F.lit(True)
        for n in range(wrapped):
            if n:
                goes_on = goes_on & row[f"l{n - 1}"].rlike(r"[^\s.!?:;]\s*$") & F.coalesce(row[f"l{n}"].rlike(r"\S"), F.lit(False))
                joined = F.concat_ws(" ", joined, row[f"l{n}"])
            out.append(F.when(goes_on, F.struct(at.alias("paragraph"), F.lit(n + 1).alias("lines"), joined.alias("line"))))
        return F.array_compact(F.array(*out))

    return F.flatten(F.transform(F.arrays_zip(*below), lambda row, at: runs(at, row)))


def find_licenses(docs: DataFrame, model: LicenseModel | None = None, wrapped: int = WRAPPED) -> DataFrame:
    """(doc_id, paragraph, family, score, covered, lines) for each paragraph that carries a licence notice.

    A paragraph is a line, or up to ``wrapped`` ``lines`` that read on where no shorter
    part of them gives the same family. ``paragraph`` counts lines from 0, ``score`` is
    the probability of the family, and ``covered`` the largest share of a template's
    words in the paragraph, 1 where a short form stands there; no other family's may be larger. Besides the likeliest
    family, those count that are named in full and likelier than no notice at all; their
    score leaves other families out. Null and empty texts have no notice; repeated rows
    are each reported; a null doc_id stays null; an empty table gives an empty result.
    """
    spark, model = docs.sparkSession, model or train()
    cues = "|".join(map(re.escape, cue_words())).replace("license", "licen[sc]e")
    cue = r"(?<![a-z0-9.-])(?:" + cues + r")(?![a-z0-9-]|\.+[a-z0-9-])"
    # The rows are numbered before they are taken apart, so that all lines of a text share one number.
    rows = docs.filter(F.lower("text").rlike(cue)).select("doc_id", "text", F.monotonically_increasing_id().alias("row_no"))
    lines = rows.select("row_no", "doc_id", F.inline(passages(F.col("text"), wrapped)))
    plain = F.replace(F.lower("line"), F.lit("licence"), F.lit("license"))
    words = F.filter(F.split(plain, SPLIT), lambda w: F.length(F.rtrim(w, F.lit("."))) > 0)
    # As the output of explode, the words are made once for all comparisons.
    key = ["row_no", "doc_id", "paragraph", "lines"]
    cued = lines.filter(F.lower("line").rlike(cue)).select(*key, F.explode(F.array(F.transform(words, lambda w: F.rtrim(w, F.lit("."))))).alias("words"))
    compared = cued.select(*key, "words", F.explode(F.array(compare_templates(F.col("words")))).alias("shares"))
    found = saved(compared.filter(F.exists("shares", lambda s: s["covered"] >= COVERED)))
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    weights = spark.createDataFrame([(t, list(w)) for t, w in model.weights.items()], "term string, weight array<double>")
    scored = found.select(*key, F.explode(F.array_distinct(F.concat("words", pairs))).alias("term")).join(F.broadcast(weights), "term")
    sums = scored.groupBy(*key).agg(F.array(*[F.sum(F.col("weight")[i]) + F.lit(b) for i, b in enumerate(model.bias)]).alias("sums"))
    total = sums.withColumn("top", F.array_max("sums")).withColumn("all", F.aggregate("sums", F.lit(0.0), lambda t, s: t + F.exp(s - F.col("top"))))
    each = total.select("row_no", "paragraph", "lines", "top", "all", F.element_at("sums", -1).alias("unknown"), F.posexplode("sums").alias("class", "sum"))
    likeliest = F.col("sum") == F.col("top")
    predicted = each.filter(F.col("class") < len(model.classes) - 1).select(
        "row_no", "paragraph", "lines", likeliest.alias("likeliest"), F.array(*map(F.lit, model.classes))[F.col("class")].alias("family"),
        F.when(likeliest, 1 / F.col("all")).otherwise(1 / (1 + F.exp(F.col("unknown") - F.col("sum")))).alias("score"),
    ).filter(F.col("score") >= model.threshold)
    best = F.array_max(F.transform("shares", lambda s: s["covered"])).alias("best")
    shares = found.select(*key, best, F.inline("shares").alias("family", "named", "covered"))
    # Families share many words, so the likeliest one must also be the one whose templates fit best.
    fits = F.col("named") | (F.col("likeliest") & (F.col("covered") >= COVERED) & (F.col("covered") == F.col("best")))
    confirmed = predicted.join(shares, ["row_no", "paragraph", "lines", "family"]).filter(fits)
    # A run of lines adds nothing where a shorter one within it already shows the family.
    near = Window.partitionBy("row_no", "family").orderBy("paragraph").rangeBetween(0, wrapped - 1)
    inner = lambda other: (other["lines"] < F.col("lines")) & (other["paragraph"] + other["lines"] <= F.col("paragraph") + F.col("lines"))
    shown = confirmed.withColumn("_near", F.collect_list(F.struct("paragraph", "lines")).over(near)).filter(~F.exists("_near", inner))
    return shown.select("doc_id", "paragraph", "family", "score", "covered", "lines")


def compare_templates(words: Column) -> Column:
    """(family, named, covered) for every family.

    ``named`` tells whether one of its short forms stands among ``words``, in full and in
    order; ``covered`` is then 1, and else the largest share of the words of one of its
    sentences that occur.
    """
    texts = lambda values: F.array(*map(F.lit, values))
    families = F.array(*[
        F.struct(F.lit(f).alias("family"), texts(f" {t} " for t in SHORT[f]).alias("names"), F.array(*(texts(sorted(set(t.split()))) for t in NOTICES[f])).alias("sentences"))
        for f in NOTICES
    ])
    line = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    named = lambda f: F.exists(f["names"], lambda name: F.contains(line, name))
    share = lambda f: F.array_max(F.transform(f["sentences"], lambda s: F.size(F.array_intersect(words, s)) / F.size(s)))
    return F.transform(families, lambda f: F.struct(f["family"].alias("family"), named(f).alias("named"), F.when(named(f), 1.0).otherwise(share(f)).alias("covered")))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in all documents of a corpus, by paragraph."""
    return find_licenses(table(spark, base, "documents"))
