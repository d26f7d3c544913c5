"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words in which words ``period`` apart are identical, and which no neighbouring
word extends.  Runs are found in the suffix array of the words: where the suffixes at ``i`` and
``i + d`` share exactly ``d`` words, the ``d`` words at ``i`` occur twice in a row and the next word ends
the repetition.  Every interval of suffixes that share ``d`` words is split in two, and only the smaller
part's suffixes are tested for a partner ``d`` words away in the other part.  Each square found that way
is the last of its run; moving it to the left while words match gives the run's beginning.

Texts are treated in blocks of many at once, so the steps are array operations over a whole block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a block; a longer text is a block of its own.
_BLOCK = 1 << 17
RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _suffixes(x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array, and for ``k = 0, 1, ...`` the order of the suffixes by their first ``2**k`` symbols.

    Suffixes with equal beginnings have equal numbers.  ``x`` ends with a symbol that occurs once; so
    does each text in it.
    """
    order = np.argsort(x, kind="stable").astype(np.int32)
    places, keys = np.arange(len(x)), x[order]
    ranks = [np.empty(len(x), np.int32)]
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        first = places[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
        ranks[-1][order[places]] = first
        tied = ~(new & np.append(new[1:], True))
        if not tied.any():
            return order, ranks
        places = places[tied]
        at, known = order[places], ranks[-1]
        keys = known[at].astype(np.int64) * len(x) + known[at + (1 << len(ranks) - 1)]
        turn = np.argsort(keys, kind="stable")
        order[places], keys = at[turn], keys[turn]
        ranks.append(known.copy())


def _shared(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray], step: int) -> np.ndarray:
    """How many symbols match from ``a`` and ``b`` on (``step`` 1), or before them (-1)."""
    n = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        i, j = (a + n, b + n) if step > 0 else (a - n - (1 << k), b - n - (1 << k))
        n += ((ranks[k][np.maximum(i, 0)] == ranks[k][np.maximum(j, 0)]) & (i >= 0)).astype(np.int64) << k
    return n


def _spans(shared: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node: how far the suffixes before it, and those from it on, share at least as much.

    Of equal neighbours the first counts as the outer one, which splits an interval in two each time.
    """
    stretch = np.flatnonzero(np.append(shared, 0) == 0)
    levels = int(np.diff(stretch, prepend=0).max()).bit_length()
    least = [np.concatenate((shared, np.zeros(1 << levels, shared.dtype)))]
    for k in range(levels - 1):
        least.append(np.minimum(least[k], np.roll(least[k], -(1 << k))))
    depth, left, right = shared[nodes], nodes.copy(), nodes + 1
    for k in range(levels - 1, -1, -1):
        left -= (least[k][left - (1 << k)] >= depth).astype(np.int64) << k
        right += (least[k][right] > depth).astype(np.int64) << k
    return left - 1, right


def runs(x: np.ndarray, min_exponent: int = 4, min_length: int = 6) -> np.ndarray:
    """``(start, length, period)`` of the runs in ``x``, by start and period.

    ``x`` holds texts one after the other, as whole numbers from 0; texts have no number in common and
    each ends with one that occurs once.  A run has at least ``min_length`` symbols and ``min_exponent`` (2 or
    more) times its period, the smallest it has.
    """
    order, ranks = _suffixes(x)
    if len(ranks) == 1:
        return np.zeros((0, 3), np.int64)
    order = order.astype(np.int64)
    shared = np.zeros(len(x), np.int64)
    alike = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    shared[alike] = _shared(order[alike - 1], order[alike], ranks, 1)
    # what repeats e times in a row occurs e times: such intervals have e - 1 neighbours that share as much
    around = np.pad(shared, min_exponent)
    often = np.zeros(len(alike), bool)
    for first in range(2 - min_exponent, 1):
        often |= np.logical_and.reduce([around[alike + min_exponent + first + i] >= shared[alike] for i in range(min_exponent - 1)])
    nodes = alike[often]
    if not len(nodes):
        return np.zeros((0, 3), np.int64)
    low, high = _spans(shared, nodes)
    left = nodes - low <= high - nodes
    begin, size = np.where(left, low, nodes), np.where(left, nodes - low, high - nodes)
    other, until = np.where(left, nodes, low), np.where(left, high, nodes)
    node = np.repeat(np.arange(len(nodes)), size)
    i = order[np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size) + begin[node]]
    d = shared[nodes][node]
    squares = []
    for at, partner in ((i, i + d), (i - d, i - d)):
        place = ranks[-1][partner]
        hit = (partner >= 0) & (place >= other[node]) & (place < until[node])
        squares.append(np.stack((at[hit], d[hit])))
    at, d = np.concatenate(squares, axis=1)
    start = at - _shared(at, at + d, ranks, -1)
    found = np.stack((start, at + 2 * d - start, d), axis=1)
    found = found[found[:, 1] >= np.maximum(min_length, min_exponent * d)]
    # a multiple of a period has the same run
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _blocks(texts: Sequence[bytes | None], size: int) -> Iterator[list[list[bytes]]]:
    held, n = [], 0
    for text in texts:
        words = text.split() if text else []
        if held and n + len(words) > size:
            yield held
            held, n = [], 0
        held.append(words)
        n += len(words) + 1
    if held:
        yield held


def repeated_words(texts: Sequence[bytes | None], min_exponent: int = 4, min_length: int = 6, block: int = _BLOCK) -> Iterator[tuple[list[dict], bytes]]:
    """For each UTF-8 text its runs of words, and its words without what the runs repeat, joined by blanks."""
    for held in _blocks(texts, block):
        x, begins, base = [], [], 0
        for words in held:
            begins.append(len(x))
            number: dict[bytes, int] = {}
            x += [base + number.setdefault(w, len(number)) for w in words]
            base += len(number) + 1
            x.append(base - 1)
        found = runs(np.array(x, np.int64), min_exponent, min_length)
        owner = np.searchsorted(begins, found[:, 0], side="right") - 1
        cuts = np.searchsorted(owner, np.arange(len(held) + 1)).tolist()
        for k, words in enumerate(held):
            own = [(s - begins[k], n, p) for s, n, p in found[cuts[k]:cuts[k + 1]].tolist()]
            if own:
                edges = np.zeros(len(words) + 1, np.int64)
                for s, n, p in own:
                    edges[s + p] += 1
                    edges[s + n] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            yield [{"start": s, "length": n, "period": p} for s, n, p in own], b" ".join(words)


def periodic_runs(text: Column, min_exponent: int = 4, min_length: int = 6) -> Column:
    """``runs`` of each text, sorted by start and period, and its ``collapsed`` words.

    Words are separated by ASCII white space and compare exactly.  In ``collapsed`` each run keeps its
    first period only.  Null and empty texts have no runs and collapse to an empty text.  Memory grows
    with the longest text.
    """
    @F.arrow_udf(f"struct<{RUNS}>")
    def found(data: pa.Array) -> pa.Array:
        rows = [{"runs": r, "collapsed": c.decode()} for r, c in repeated_words(data.to_pylist(), min_exponent, min_length)]
        return pa.array(rows, pa.struct([
            ("runs", pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))), ("collapsed", pa.string())]))

    return found(text.cast("binary"))
