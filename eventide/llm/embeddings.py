"""Near-duplicate vectors by cosine similarity, compared in tiles.

Vectors are turned so that their leading coordinates carry the most variance (principal components);
turning changes no cosine.  Within a tile the leading coordinates are multiplied first.  What the rest
can still add is at most the product of the two remaining lengths, so most pairs are ruled out after a
few coordinates; only the others are computed in full.

Vectors with equal labels are cut into blocks of bounded size whose leading coordinates are alike.  Two
blocks are compared unless those coordinates alone are too far apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, forest
from eventide.llm.tables import keep_rows, keep_table

_SLACK = 1e-9


def principal_axes(vectors: DataFrame, rows: int = 2_000) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """For each vector length, orthogonal axes in descending order of variance, and a sample's coordinates on them.

    Fitted on at most ``rows`` vectors, those with the smallest hashes.  Any orthogonal axes give the
    same links; these only make the comparison faster.
    """
    sample = vectors.orderBy(F.xxhash64("embedding"), "node").limit(rows).select("embedding").toPandas()["embedding"]
    axes, turned = {}, {}
    for size in sorted({len(v) for v in sample}):
        unit = np.array([v for v in sample if len(v) == size], float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        axes[size] = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
        turned[size] = unit @ axes[size]
    return axes, turned


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float, lead: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of unit vectors whose cosine is ``least`` or more."""
    p, q = a @ axes, b @ axes
    lead = min(lead, p.shape[1])
    rest = np.outer(np.linalg.norm(p[:, lead:], axis=1), np.linalg.norm(q[:, lead:], axis=1))
    i, j = np.nonzero(p[:, :lead] @ q[:, :lead].T + rest >= least - _SLACK)
    if len(i) * 8 > len(a) * len(b):
        return np.nonzero(a @ b.T >= least)
    found = []
    for at in range(0, len(i), 1 << 15):
        x, y = i[at:at + (1 << 15)], j[at:at + (1 << 15)]
        so_far = np.zeros(len(x))
        for s in range(0, p.shape[1], 2 * lead):  # longer steps, dropping pairs on the way
            so_far += np.einsum("ij,ij->i", p[x, s:s + 2 * lead], q[y, s:s + 2 * lead])
            e = s + 2 * lead
            open_ = so_far + np.linalg.norm(p[x, e:], axis=1) * np.linalg.norm(q[y, e:], axis=1) >= least - _SLACK
            x, y, so_far = x[open_], y[open_], so_far[open_]
        exact = np.einsum("ij,ij->i", a[x], b[y]) >= least
        found.append((x[exact], y[exact]))
    return tuple(np.concatenate(z) if found else np.zeros(0, int) for z in (zip(*found) if found else ((), ())))


def _compare(tile: pd.DataFrame, axes: dict[int, np.ndarray], least: float) -> pd.DataFrame:
    """Links within one tile: per node, how many vectors it links to, and a node it is connected with."""
    left, right = tile[tile["side"] == 0], tile[tile["side"] == 1]
    same = right.empty
    right = left if same else right

    def unit(rows: pd.DataFrame) -> np.ndarray:
        v = np.array(rows["embedding"].tolist(), float)
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    a = unit(left)
    size = a.shape[1]
    i, j = similar_pairs(a, a if same else unit(right), axes.get(size, np.eye(size)), least)
    if same:
        i, j = i[i < j], j[i < j]
    else:
        j = j + len(left)
    nodes = pd.concat([left, right]) if not same else left
    node, copies = nodes["node"].to_numpy(), nodes["copies"].to_numpy()
    links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
    parent = np.arange(len(node))
    child, at = forest(len(node), i, j)
    parent[child] = at
    hit = links > 0
    return pd.DataFrame({"node": node[hit], "other": node[parent][hit], "links": links[hit].astype("int64")})


def _placing(axes: dict[int, np.ndarray], sample: dict[int, np.ndarray], lead: int = 8, split: int = 4, bits: int = 4):
    """Column function: a vector's leading coordinates and its cell.

    Each of the first ``split`` coordinates is cut into ranges that hold as many sample vectors each.  A cell's
    number takes one bit of each coordinate in turn, so cells with near numbers are near each other.
    """
    edges = {size: np.quantile(v[:, :split], np.arange(1, 1 << bits) / (1 << bits), axis=0) for size, v in sample.items()}

    @F.pandas_udf("at array<double>, cell long")
    def placed(vectors: pd.Series) -> pd.DataFrame:
        at, cells = [], []
        for v in vectors:
            v = np.asarray(v, float)
            turn = axes.get(len(v))
            place = np.zeros(lead)
            cell = 0
            if turn is not None:
                p = v @ turn[:, :lead] / np.linalg.norm(v)
                place[:len(p)] = p
                ranges = (edges[len(v)] < p[:split]).sum(0).tolist()
                for bit in range(bits - 1, -1, -1):
                    for r in ranges:
                        cell = cell << 1 | r >> bit & 1
            at.append(place)
            cells.append(cell)
        return pd.DataFrame({"at": at, "cell": cells})

    return placed


def _tiles(classes: DataFrame, axes: dict[int, np.ndarray], sample: dict[int, np.ndarray], least: float, block_rows: int, lead: int = 8) -> DataFrame:
    """Rows of each tile: both blocks' vectors, the second one's with ``side`` 1.

    Blocks are bounded in all leading coordinates.  Two are compared unless they are too far apart for any
    of their vectors to reach the cosine.
    """
    placed = keep_rows(classes.withColumn("place", _placing(axes, sample, lead)("embedding")).select(
        *classes.columns, "place.*", F.size("embedding").alias("size")))
    group = ["label", "size"]
    cells = placed.groupBy(*group, "cell").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy(*group).orderBy("cell")) - F.col("rows")
    cells = keep_table(cells.withColumn("before", before), "vector-cells")
    # a crowded cell is cut at random, so no block is much larger than block_rows
    draw = F.pmod(F.xxhash64("node"), F.col("rows"))
    rows = keep_rows(placed.join(cells, [*group, "cell"]).withColumn("block", F.floor((F.col("before") + draw) / block_rows)).drop("cell", "rows", "before"))
    bounds = [end(F.get("at", F.lit(i))).alias(f"{name}{i}") for name, end in (("low", F.min), ("high", F.max)) for i in range(lead)]
    blocks = keep_table(rows.groupBy(*group, "block").agg(*bounds), "vector-blocks")
    other = blocks.select(*group, *[F.col(c).alias(f"{c}_2") for c in blocks.columns if c not in group])
    apart = [F.greatest(F.lit(0.0), F.col(f"low{i}_2") - F.col(f"high{i}"), F.col(f"low{i}") - F.col(f"high{i}_2")) for i in range(lead)]
    reach = max(0.0, 2 - 2 * least) + _SLACK
    pairs = blocks.join(other, group).where("block <= block_2").where(sum((x * x for x in apart), F.lit(0.0)) <= reach)
    tile = F.struct(*group, "block", "block_2").alias("tile")
    sides = F.when(F.col("block") == F.col("block_2"), F.array(F.struct(F.lit(0).alias("side"), F.col("block").alias("block")))).otherwise(
        F.array(F.struct(F.lit(0).alias("side"), F.col("block").alias("block")), F.struct(F.lit(1).alias("side"), F.col("block_2").alias("block"))))
    members = pairs.select(*group, tile, F.explode(sides).alias("part")).select(*group, "tile", "part.side", "part.block")
    return rows.join(members, [*group, "block"]).select("tile", "side", "node", "copies", "embedding")


def near_vectors(vectors: DataFrame, least: float = 0.93, block_rows: int = 2048) -> DataFrame:
    """Links and components of every row of ``vectors (vec_id, embedding, label)``.

    Returns ``(vec_id, n_links, component_id)``: how many other rows have a cosine of ``least`` or more
    with this one, and the smallest ``vec_id`` reachable through such links.  Only rows with equal,
    non-null labels and equally long vectors link.  A null or all-zero vector, or one with a null or
    non-finite component, has no links.  Copies are compared once and counted each.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    links = sound & F.col("label").isNotNull()
    key = F.when(links, F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", "label", F.lit(1)).alias("b")))
    rows = keep_rows(vectors.select("vec_id", key.alias("key"), F.when(links, F.col("label")).alias("label"), F.when(links, F.col("embedding")).alias("embedding")))
    classes = keep_rows(
        rows.where("key is not null").groupBy("key")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("node", F.monotonically_increasing_id()))
    axes, sample = principal_axes(classes)
    found = keep_rows(
        _tiles(classes.select("node", "copies", "label", "embedding"), axes, sample, least, block_rows)
        .groupBy("tile").applyInPandas(lambda tile: _compare(tile, axes, least), "node long, other long, links long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = keep_rows(connected_components(found, "node", "other").withColumnRenamed("component_id", "root"))
    own = classes.select("key", "node", "first_id", "copies").join(counts, "node", "left").join(roots, "node", "left")
    own = keep_rows(own.withColumn("root", F.coalesce("root", "node")))
    least_id = own.groupBy("root").agg(F.min("first_id").alias("component_id"))
    own = own.join(least_id, "root").select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("vec_id", "key").join(own, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
