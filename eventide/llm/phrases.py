"""Fingerprints of texts by locally consistent parsing.

A text is cut into short phrases, each phrase gets a name, and the sequence of names is cut again, up
to a few levels.  Where a cut falls depends only on a handful of neighbouring symbols: deterministic
coin tossing replaces each symbol by the place and value of the lowest bit in which it differs from the
one before, which leaves a few small labels after some rounds, and phrases begin where labels peak.  So
a passage that two texts share has the same phrases in both, wherever it stands, except at its ends.

A fingerprint keeps, for each of a fixed number of slots, the smallest phrase name that falls into it.
Phrases count as often as they occur, so a text that repeats itself is like any long part of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import keep_rows

SLOTS = 64
_EMPTY = "...."
_BLOCK = 1 << 22
_LONG_RUN = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _toss(x: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One round of coin tossing; neighbours that differ still differ afterwards."""
    before = np.empty_like(x)
    before[1:] = x[:-1]
    before[begins] = ~x[begins]  # a text's first symbol differs in the lowest bit from what isn't there
    differ = x ^ before
    place = np.bitwise_count((differ & (~differ + x.dtype.type(1))) - x.dtype.type(1)).astype(np.uint8)
    return (place << 1) | ((x >> place.astype(x.dtype)) & x.dtype.type(1)).astype(np.uint8)


def _merged(x: np.ndarray, begins: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that begin at ``starts``, and where each text begins among them."""
    length = np.diff(np.append(starts, len(x)))
    place = np.arange(len(x)) - np.repeat(starts, length)
    names = np.add.reduceat(_mixed(x + place.astype(np.uint64) * _ODD), starts)
    return _mixed(names + length.astype(np.uint64)), np.searchsorted(starts, begins)


def parse(x: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: symbols of several non-empty texts, each beginning at ``begins``, to phrase names."""
    new = np.empty(len(x), bool)
    new[1:] = x[1:] != x[:-1]
    new[begins] = True
    if not new.all():  # runs of one symbol become one symbol; how long a long run is makes no difference
        starts = np.flatnonzero(new)
        runs = np.minimum(np.diff(np.append(starts, len(x))), _LONG_RUN)
        x, begins = x[starts] + _ODD * (runs - 1).astype(np.uint64), np.searchsorted(starts, begins)
        same = np.flatnonzero(x[1:] == x[:-1]) + 1  # by chance only, or where another text begins
        x[np.setdiff1d(same, begins)] += np.uint64(1)
    labels = x
    for _ in range(4):
        labels = _toss(labels, begins)
    peak = np.zeros(len(x), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    ends = np.append(begins[1:], len(x)) - 1
    peak[ends] = False
    peak[np.minimum(begins + 1, ends)] = False
    peak[begins] = True
    return _merged(x, begins, np.flatnonzero(peak))


def _repeats(x: np.ndarray, begins: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """A place and a name for every ``block`` symbols of a run beyond the first ones."""
    new = np.append(True, x[1:] != x[:-1])
    new[begins] = True
    starts = np.flatnonzero(new)
    more = np.diff(np.append(starts, len(x))) // block - 1
    starts, more = starts[more > 0], more[more > 0]
    number = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    places = np.repeat(starts, more)
    return places, _mixed(x[places] ^ _mixed(number.astype(np.uint64) * _ODD + np.uint64(block)))


def _numbered(x: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Names in which the second and later occurrences in a text differ from the first."""
    order = np.lexsort((x, owner))
    new = np.append(True, (x[order][1:] != x[order][:-1]) | (owner[order][1:] != owner[order][:-1]))
    places = np.arange(len(x))
    number = np.empty(len(x), np.uint64)
    number[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return np.where(number > 0, _mixed(x + number * _ODD), x)


def fingerprints(texts: Iterable[str | None], levels: int = 3, slots: int = SLOTS, block: int = _BLOCK) -> list[str]:
    """A fingerprint for each text, ``slots`` times four characters.

    Phrases of the last level count, about 30 characters long, together with those of the level
    below, so that short texts have some as well.  Equal texts have equal fingerprints; null and empty
    texts have one of empty slots only.

    Texts are parsed together, up to about ``block`` characters at a time, which bounds the memory in
    use; only a longer text needs more.
    """
    out, held, size = [], [], 0
    for t in texts:
        t = t or ""
        if held and size + len(t) > block:
            out += _fingerprints(held, levels, slots)
            held, size = [], 0
        held.append(t)
        size += len(t)
    return out + _fingerprints(held, levels, slots)


def _fingerprints(texts: list[str], levels: int, slots: int) -> list[str]:
    sizes = np.array([len(t) for t in texts])
    some = np.flatnonzero(sizes)
    table = np.full((len(texts), slots), np.iinfo(np.uint64).max, np.uint64)
    if len(some):
        x = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
        begins = np.concatenate(([0], np.cumsum(sizes[some])[:-1]))
        for level in range(levels):
            # about as many names as phrases of the two last levels would have in as long a stretch
            places, names = _repeats(x, begins, max(1, int(2 * 4.0 ** (levels - 2 - level))))
            owner = some[np.searchsorted(begins, places, side="right") - 1]
            x, begins = parse(x, begins)
            if level >= levels - 2:
                own = np.repeat(some, np.diff(np.append(begins, len(x))))
                owner, names = np.append(owner, own), np.append(names, _numbered(x, own))
            np.minimum.at(table, (owner, (names % np.uint64(slots)).astype(np.int64)), names // np.uint64(slots))
    empty = table == np.iinfo(np.uint64).max
    code = (table & np.uint64(0xFFFF)).astype(">u2")
    out = []
    for row, none in zip(code, empty):
        digits = row.tobytes().hex()
        out.append("".join(_EMPTY if e else digits[4 * i:4 * i + 4] for i, e in enumerate(none)) if none.any() else digits)
    return out


def likeness(a: str, b: str) -> float:
    """Estimated share of phrases that two fingerprints' texts have in common, from 0 to 1."""
    if a == b:
        return 1.0
    pairs = [(a[i:i + 4], b[i:i + 4]) for i in range(0, len(a), 4)]
    used = [x == y for x, y in pairs if x != _EMPTY or y != _EMPTY]
    return sum(used) / len(used)


_COMPARED = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_next(documents: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """Fingerprint every row of ``documents (doc_id, text)`` and compare it with the next one and with an edited text.

    ``edit(text, next_text)`` makes the edited text.  Rows are in order of ``doc_id``, those without one first;
    after the last comes the first.  ``near_edited`` and ``near_next`` are the fingerprints' likeness.  Null texts
    are empty.

    Documents are sorted into ranges of ids once, and each task compares neighbours as they stream by.
    The last document of a range needs the first of the next range: these few pairs, one a range, are
    compared afterwards.
    """
    def compared(ids: list, texts: list[str]) -> list[tuple]:
        edited = [edit(a, b) for a, b in zip(texts, texts[1:])]
        prints = fingerprints(texts + edited)
        own, changed = prints[:len(texts)], prints[len(texts):]
        return [(i, len(t), hashlib.sha256(e.encode()).hexdigest(), p, q, likeness(p, q), likeness(p, after))
                for i, t, e, p, q, after in zip(ids, texts, edited, own, changed, own[1:])]

    def streamed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, ids, texts, first = TaskContext.get().partitionId(), [], [], None
        for batch in batches:
            for at in range(0, len(batch), 200):  # with the document left from before
                ids += batch["doc_id"].iloc[at:at + 200].tolist()
                texts += batch["text"].iloc[at:at + 200].tolist()
                first = texts[0] if first is None else first
                rows = compared(ids, texts)
                ids, texts = ids[-1:], texts[-1:]
                yield pd.DataFrame([(*r, None, None, part) for r in rows], columns=[*_COMPARED, "first", "last", "part"])
        if ids:
            yield pd.DataFrame([(ids[0], *[None] * 6, first, texts[0], part)], columns=[*_COMPARED, "first", "last", "part"])

    def seam(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [compared([i, None], [a, b])[0] for i, a, b in zip(batch["doc_id"], batch["last"], batch["after"])]
            yield pd.DataFrame(rows, columns=_COMPARED)

    kind = documents.schema["doc_id"].dataType
    text = F.coalesce("text", F.lit("")).alias("text")
    ordered = documents.select("doc_id", text).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # ids go through as text, which keeps large ones exact beside nulls
    done = keep_rows(ordered.select(F.col("doc_id").cast("string"), "text").mapInPandas(streamed, f"{_SCHEMA}, first string, last string, part int"))
    order = Window.orderBy("part")
    after = F.coalesce(F.lead("first").over(order), F.first("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rest = done.where("last is not null").select("doc_id", "last", after.alias("after")).mapInPandas(seam, _SCHEMA)
    every = done.where("last is null").select(*_COMPARED).unionByName(rest)
    return every.withColumn("doc_id", F.col("doc_id").cast(kind))
