"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents are dealt into partitions of bounded size, each packed by best-fit decreasing: pieces in
descending length, each into the fullest sequence that has room.  Dual feasible functions give a lower
bound on the sequences a partition needs.  Where the packing needs no more than the bound, it is
certified as best possible and stays.  The other partitions give up their least filled sequences;
their pieces are dealt anew across partitions and packed again, until nothing is gained.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import keep_rows
from eventide.llm.tokens import Tokenizer

PIECES = "piece int, start long, length long, ids_crc32 long"


def cut(ids: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document: one if it fits, else full ones after a first shorter one."""
    first = ids if ids <= capacity else ids % capacity or capacity
    return [(0, first), *((s, capacity) for s in range(first, ids, capacity))]


def token_pieces(documents: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of every document: ``(doc_id, piece, start, length, ids_crc32)``.

    A document is its text's ids and then ``end_id``; null and empty texts have the latter only.
    """
    doc_id = documents.schema["doc_id"]

    def tokenised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(tokenizer_dir)
        for batch in batches:
            out = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.encode(text), np.array([end_id], "<u4"))
                out += [(key, i, s, n, zlib.crc32(ids[s:s + n])) for i, (s, n) in enumerate(cut(len(ids), capacity))]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # ids go through as text, which keeps large ones exact beside nulls
    rows = documents.select(F.col("doc_id").cast("string"), "text")
    pieces = rows.mapInPandas(tokenised, f"doc_id string, {PIECES}")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(doc_id.dataType))


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences that pieces of these lengths need, by dual feasible functions.

    Such a function maps lengths so that whatever fits one sequence still does after mapping.  Two
    families are tried: one rounds long pieces up to a whole sequence and drops the short ones; one
    rounds each piece down to a multiple of a fraction of the sequence.
    """
    count = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1]
    size = np.arange(capacity + 1)
    words = np.concatenate(([0], np.cumsum(count * size)))
    pieces = np.concatenate(([0], np.cumsum(count)))
    best = -(-int(words[-1]) // capacity)
    short = np.arange(1, capacity // 2 + 1)
    long_ones = pieces[-1] - pieces[capacity - short + 1]
    middle = words[capacity - short + 1] - words[short]
    best = max(best, int((long_ones + -(-middle // capacity)).max(initial=0)))
    for k in range(1, 33):
        whole = (k + 1) * size % capacity == 0
        mapped = np.where(whole, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((mapped * count).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and what each sequence holds in all."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room for exactly r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            s = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, s = capacity, len(filled)
            filled.append(0)
        where[i], offset[i] = s, filled[s]
        filled[s] += n
        if left := room - n:
            by_room[left].append(s)
            rooms |= 1 << left
    return where, offset, np.array(filled, np.int64)


def _round(pieces: DataFrame, capacity: int, parts: int, turn: int, last: bool) -> DataFrame:
    """Pack each of ``parts`` partitions; ``open`` marks pieces to be packed anew."""
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        where, rows["offset"], filled = best_fit_decreasing(lengths, capacity)
        gap = len(filled) - fewest_sequences(lengths, capacity)
        loose = np.zeros(len(filled), bool)
        if not last:
            # a certified partition still gives up its last, partly filled sequence
            loose[np.argsort(filled, kind="stable")[: min(len(filled), 2 * gap + 1)]] = True
            loose &= filled < capacity
        rows["sequence_id"] = (turn << 56) + (TaskContext.get().partitionId() << 28) + where
        rows["open"] = loose[where]
        yield rows

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return keep_rows(pieces.repartition(parts).mapInPandas(packed, f"{fields}, offset long, sequence_id long, open boolean"))


def pack(pieces: DataFrame, capacity: int = 2048, rows_per_partition: int = 8192, turns: int = 6) -> DataFrame:
    """Give each piece a place: all columns of ``pieces`` and ``sequence_id``, ``offset``.

    ``pieces`` has a ``length`` from 1 to ``capacity``; other columns pass through.  Sequences have no
    gaps and hold at most ``capacity``.  Each partition packs about ``rows_per_partition`` pieces, so
    memory doesn't grow with the table.
    """
    columns = pieces.columns
    todo, done = keep_rows(pieces), []
    for turn in range(turns):
        n = todo.count()
        if not n and done:
            break
        parts = max(1, math.ceil(n / rows_per_partition))
        last = parts == 1 or turn == turns - 1
        packed = _round(todo, capacity, parts, turn, last)
        done.append(packed.where("not open").select(*columns, "sequence_id", "offset"))
        todo = packed.where("open").select(*columns)
        if last:
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out
