"""Document fingerprints as Merkle trees over sections, paragraphs and short passages.

The root digest tells whether two texts are equal. The fingerprint also lists
the tree below it, so that two fingerprints alone show how much of the texts
agrees and which passages differ.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A passage ends after every word whose checksum divides by this, so that an inserted word moves no later border.
PASSAGE_WORDS = 8
#: Passages without such a word are cut after so many words.
LONGEST = 32
#: It also ends after these words of a paragraph, which gives short texts more than one leaf.
FIRST_ENDS = (1, 3)
LEAF_DIGITS = 6


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def _paragraph(text: str) -> tuple[bytes, str]:
    """Digest of a paragraph over its passages, and the short digests of these."""
    words = text.encode("utf-8", "replace").split(b" ")
    ends = {i for i, word in enumerate(words, 1) if crc32(word) % PASSAGE_WORDS == 0} | {n for n in FIRST_ENDS if n < len(words)} | {len(words)}
    ends = sorted(ends)
    ends = [end for low, high in zip([0, *ends], ends) for end in (*range(low + LONGEST, high, LONGEST), high)]
    leaves = [_digest(b" ".join(words[low:high])) for low, high in zip([0, *ends], ends)]
    return _digest(b"".join(leaves)), "".join(leaf.hex()[:LEAF_DIGITS] for leaf in leaves)


def fingerprint_text(text: str | None) -> str:
    """``root/section/section...``; a section lists its paragraphs, split by dots, as short digests of their passages.

    Lines are paragraphs, and an empty line ends a section. Null counts as empty.
    """
    sections: list[tuple[list[bytes], list[str]]] = [([], [])]
    for line in (text or "").split("\n"):
        node, leaves = _paragraph(line)
        sections[-1][0].append(node)
        sections[-1][1].append(leaves)
        if not line:
            sections.append(([], []))
    root = _digest(b"".join(_digest(b"".join(nodes)) for nodes, _ in sections))
    return "/".join([root.hex(), *(".".join(leaves) for _, leaves in sections)])


def _leaves(fingerprint: str) -> list[str]:
    listed = fingerprint.partition("/")[2].replace("/", "").replace(".", "")
    return [listed[i : i + LEAF_DIGITS] for i in range(0, len(listed), LEAF_DIGITS)]


def likeness_of(a: str | None, b: str | None) -> float | None:
    """Share of passages that two fingerprints have in common, 1 for equal texts; null if either is null."""
    if a is None or b is None:
        return None
    if a[:32] == b[:32]:
        return 1.0
    x, y = Counter(_leaves(a)), Counter(_leaves(b))
    return min(2 * (x & y).total() / (x.total() + y.total()), 1 - 1e-9)


def differing_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) positions in ``a`` that ``b`` does not have, found by descending only into differing branches."""
    if a[:32] == b[:32]:
        return []
    sections, others = a.split("/")[1:], b.split("/")[1:]
    same, known = set(others), {p for s in others for p in s.split(".")}
    return [(i, j) for i, s in enumerate(sections) if s not in same for j, p in enumerate(s.split(".")) if p not in known]


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t) for t in texts], dtype=object)

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1."""

    @F.pandas_udf("double")
    def of(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(p, q) for p, q in zip(x, y)], dtype="float64")

    return of(a, b)
