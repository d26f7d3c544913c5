"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of the text's word shingles.
Documents whose fingerprints differ in few bits are near copies.

Finding them: two fingerprints of eight bytes that differ in at most ``k`` bits agree in at least
``8 - k`` byte positions.  An inverted index lists fingerprints under the bytes of a few positions at
once, chosen so that any ``8 - k`` positions contain one of the chosen groups; candidates from it are
kept when enough positional bytes agree, and then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventide.llm.components import connected_components, forest
from eventide.llm.tables import keep_rows, keep_table

BYTES = 8
_BLOCK = 1 << 16
#: Buckets of up to so many fingerprints are compared together with others.
_FEW = 64


def simhash(data: bytes | None, shingle: int = 4, seed: int = 42) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 for a text without words.

    Letters A-Z count as lower case and words are split at ASCII white space.  Repeated shingles
    vote each time.  A text of fewer words than a shingle is one shingle.
    """
    words = data.lower().split() if data else []
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    starts, ends = starts[: len(words) - k + 1], ends[k - 1:]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), _BLOCK):
        part = zip(starts[i:i + _BLOCK].tolist(), ends[i:i + _BLOCK].tolist())
        hashes = np.fromiter((digest(text[s:e], seed) for s, e in part), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    @F.pandas_udf(LongType())
    def computed(data: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle) for x in data], dtype="int64")

    return computed(text.cast("binary"))


def position_groups(max_bits: int, size: int = 3) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any ``8 - max_bits`` positions contain one of them.

    Chosen greedily: each next group is contained in the most position sets not yet served.
    """
    size = min(size, BYTES - max_bits)
    if size < 1:
        raise ValueError("an index on bytes finds at most 7 differing bits")
    open_sets = {frozenset(c) for c in combinations(range(BYTES), BYTES - max_bits)}
    groups = []
    while open_sets:
        best = max(combinations(range(BYTES), size), key=lambda g: sum(s.issuperset(g) for s in open_sets))
        groups.append(best)
        open_sets = {s for s in open_sets if not s.issuperset(best)}
    return groups


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether enough positional bytes agree, and then whether few enough bits differ."""
    differ = a ^ b
    # a byte's lowest bit is set here unless all of its bits agree
    spread = differ | differ >> np.uint64(4)
    spread |= spread >> np.uint64(2)
    spread |= spread >> np.uint64(1)
    return (np.bitwise_count(spread & np.uint64(0x0101010101010101)) <= max_bits) & (np.bitwise_count(differ) <= max_bits)


def _bucket_links(key: np.ndarray, value: np.ndarray, side: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of links that connect all close fingerprints with the same key; rows are sorted by key.

    Sides 1 and 2 are parts of a bucket of which only pairs across are looked at.
    """
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(np.append(starts, len(key)))
    found = []
    for s, n in zip(starts[sizes > _FEW].tolist(), sizes[sizes > _FEW].tolist()):
        rows, groups = np.arange(s, s + n), []
        left, right = (rows[side[rows] == k] for k in (1, 2)) if side[s] else (rows, rows)
        step = max(1, (1 << 22) // max(1, len(right)))
        for at in range(0, len(left), step):
            i, j = np.nonzero(_close(value[left[at:at + step], None], value[right][None, :], max_bits))
            i, j = left[at:at + step][i], right[j]
            # what is connected already isn't kept pair by pair
            groups.append(np.stack(forest(n, i - s, j - s)) + s)
        i, j = np.concatenate(groups, axis=1) if groups else np.zeros((2, 0), int)
        found.append(np.stack(forest(n, i - s, j - s)) + s)
    small = np.repeat(np.where(sizes <= _FEW, starts + sizes, 0), sizes)
    rows = np.arange(len(key))
    pairs = []
    for d in range(1, _FEW):
        rows = rows[rows + d < small[rows]]
        if not len(rows):
            break
        across = (side[rows] == 0) | (side[rows] != side[rows + d])
        near = rows[across & _close(value[rows], value[rows + d], max_bits)]
        pairs.append(np.stack((near, near + d)))
    if pairs:
        found.append(np.stack(forest(len(key), *np.concatenate(pairs, axis=1))))
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, int), np.zeros(0, int))


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 4, bucket_rows: int = 1 << 14) -> DataFrame:
    """Links ``(a, b)`` with the same components as all pairs of fingerprints that differ in at most ``max_bits`` bits.

    Pairs aren't listed one by one: what is connected under one key of the index is linked as a tree, whose
    neighbours may be further apart themselves.  So there are fewer links than postings.  Keys with more than ``bucket_rows`` fingerprints are cut into parts, and
    each two parts are compared in a task of their own.
    """
    value = F.col("fingerprint")
    keys = []
    for i, group in enumerate(position_groups(max_bits)):
        key = F.lit(i).cast("long")
        for p in group:
            key = key * 256 + _byte(value, p)
        keys.append(key)
    postings = fingerprints.select(value, F.explode(F.array(*keys)).alias("key"))
    crowded = keep_table(postings.groupBy("key").count().where(F.col("count") > bucket_rows).select(
        "key", F.ceil(F.col("count") / bucket_rows).alias("parts")), "crowded-keys")
    part = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts"))
    own = F.array(F.struct(F.lit(-1).cast("long").alias("tile"), F.lit(0).alias("side")))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(
        (F.least(part, other) * F.col("parts") + F.greatest(part, other)).alias("tile"),
        F.when(part == other, 0).when(part < other, 1).otherwise(2).alias("side")))
    placed = postings.join(crowded, "key", "left").select(
        "fingerprint", "key", F.explode(F.when(F.col("parts").isNull(), own).otherwise(tiles)).alias("at"))
    placed = placed.select("fingerprint", F.xxhash64("key", "at.tile").alias("bucket"), "at.side")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is None:
                done, held = held, None
            else:
                new = [batch.column(i).to_numpy() for i in range(3)]
                every = new if held is None else [np.concatenate(x) for x in zip(held, new)]
                # the last bucket may go on in the next batch
                cut = np.searchsorted(every[1], every[1][-1]) if len(every[1]) else 0
                done, held = [x[:cut] for x in every], [x[cut:] for x in every]
            if done is not None and len(done[0]):
                i, j = _bucket_links(done[1], done[0].view(np.uint64), done[2], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(done[0][i]), pa.array(done[0][j])], ["a", "b"])

    return placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(linked, "a long, b long").distinct()


def near_duplicate_classes(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Component of each fingerprint in ``prints (doc_id, fingerprint)``: ``(fingerprint, component_id, root)``.

    Equal fingerprints are one class from the start, so copies are never paired with each other.
    ``component_id`` is the smallest document id reachable through links; it is null only where no
    member has an id.  As ids may be missing or repeated, only ``root``, one of the component's own
    fingerprints, tells components apart.
    """
    classes = keep_rows(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_fingerprints(classes.select("fingerprint"), max_bits))
    linked = keep_rows(linked.select(F.col("node").alias("fingerprint"), F.col("component_id").alias("root")))
    merged = classes.join(linked, "fingerprint")
    least = merged.groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = merged.join(least, "root").select("fingerprint", "component_id", "root")
    return classes.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"), F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents (doc_id, text)``.

    Texts without words share fingerprint 0 and so one component.  Repeated rows stay repeated.
    """
    prints = keep_rows(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    return prints.join(near_duplicate_classes(prints, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate component, with all its columns.

    The row with the smallest id stays (rows without an id last); of several rows with that id and
    the same fingerprint, one of them.
    """
    columns = documents.columns
    rows = keep_table(documents.select(
        F.struct(*[documents[c] for c in columns]).alias("row"), F.col("doc_id").alias("id"),
        fingerprint(documents["text"], shingle).alias("print"),
    ), "simhash")
    prints = rows.select(F.col("id").alias("doc_id"), F.col("print").alias("fingerprint"))
    classes = keep_rows(near_duplicate_classes(prints, max_bits))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("fingerprint"))
    kept = (
        prints.join(classes, "fingerprint").groupBy("root").agg(F.min(order).alias("best"))
        .select(F.struct(F.col("best.doc_id").alias("id"), F.col("best.fingerprint").alias("print")).alias("key"))
    )
    once = Window.partitionBy("key").orderBy("key")
    return (
        rows.select("row", F.struct("id", "print").alias("key")).join(kept, "key")
        .withColumn("nth", F.row_number().over(once)).where("nth = 1").select("row.*")
    )
