"""Near-duplicate vectors of one label by cosine, compared tile by tile.

Vectors are scaled to length one and turned to their principal axes, which leaves cosines as they are and
puts most of the product into the leading dimensions. Equal vectors become one node with a count. Nodes
of a label are cut into tiles: into slabs along the first coordinate, and each slab along the second. Two tiles
are compared unless the boxes around their leading coordinates lie too far apart for any link.

Within a pair of tiles, products of the leading dimensions are summed first. The rest of a product is at
most the product of the two vectors' remaining lengths, so a pair is given up as soon as its sum and that
bound stay under the threshold. A tile pair returns link counts and a spanning forest, never all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartelera.llm.ranking import uniform, unit_bucket, with_rank
from cartelera.operators.graph import star_components
from cartelera.sources.tables import staged

#: Vectors of a tile. A vector is sent once to each tile that its own is compared with, so larger tiles mean
#: fewer copies; a pair of tiles of a few hundred dimensions takes some 100 MB.
TILE = 8192
#: Tiles of a slab.
SLAB = 16
#: Leading coordinates that the boxes bound.
BOX = 8
#: Vectors on which the axes are fitted; they only decide how early a pair is given up.
AXIS_ROWS = 10_000
#: Dimensions after which pairs are tested.
STOPS = (16, 32)
#: Room for rounding in the bounds.
SLACK = 1e-9


def principal_axes(rows: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, by falling variance about the origin."""
    _, axes = np.linalg.eigh(rows.T @ rows)
    return axes[:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit rows of ``a`` and ``b`` with a product of at least ``least``."""
    stops = [s for s in STOPS if s < a.shape[1]]
    begin = stops[0] if stops else a.shape[1]
    sums = a[:, :begin] @ b[:, :begin].T
    rest_a, rest_b = (np.sqrt(np.maximum((m[:, begin:] ** 2).sum(axis=1), 0)) for m in (a, b))
    x, y = np.nonzero(sums + np.outer(rest_a, rest_b) >= least - SLACK)
    sums = sums[x, y]
    for end in [*stops[1:], a.shape[1]] if stops else []:
        for at in range(0, len(x), 1 << 17):
            part = slice(at, at + (1 << 17))
            sums[part] += np.einsum("ij,ij->i", a[x[part], begin:end], b[y[part], begin:end])
        rest_a, rest_b = (np.sqrt(np.maximum((m[:, end:] ** 2).sum(axis=1), 0)) for m in (a, b))
        alive = sums + rest_a[x] * rest_b[y] >= least - SLACK * (end < a.shape[1])
        x, y, sums, begin = x[alive], y[alive], sums[alive], end
    return x, y


def merge(roots: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the trees of ``x`` and ``y``; every node keeps the smallest node of its tree as root."""
    while len(x):
        low, high = np.minimum(roots[x], roots[y]), np.maximum(roots[x], roots[y])
        apart = low != high
        x, y = x[apart], y[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def compare_tiles(pair: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within a pair of tiles, or within one: ``(node, links, root)``."""
    pair = pair.sort_values(["side", "node"], ignore_index=True)
    vectors, nodes, copies = np.stack(pair["turned"]), pair["node"].to_numpy(), pair["copies"].to_numpy()
    second = int(pair["side"].searchsorted(1)) if pair["side"].iloc[-1] else 0
    order = np.argsort(np.argsort(nodes, kind="stable"), kind="stable")
    links, roots = np.zeros(len(pair), np.int64), np.arange(len(pair))
    for at in range(0, second or len(pair), 512):
        end = min(at + 512, second or len(pair))
        x, y = close_pairs(vectors[at:end], vectors[second:], least)
        x, y = x + at, y + second
        if not second:
            x, y = x[x < y], y[x < y]
        np.add.at(links, x, copies[y])
        np.add.at(links, y, copies[x])
        merge(roots, order[x], order[y])
    found = pd.DataFrame({"node": nodes, "links": links, "root": np.sort(nodes)[roots[order]]})
    return found[found["links"] > 0]


def with_tiles(nodes: DataFrame) -> DataFrame:
    """``(label, node, lead, tile)``: the tile of each node by its leading coordinates, numbered within its label."""
    along = lambda at: F.coalesce(F.try_element_at("lead", F.lit(at)), F.lit(0.0))
    for name, at, group, size in (("slab", 1, ["label"], TILE * SLAB), ("part", 2, ["label", "slab"], TILE)):
        nodes = with_rank(nodes.withColumn("place", along(at)), group, unit_bucket((F.col("place") + 1) / 2), ["place", "node"])
        nodes = nodes.withColumn(name, F.expr(f"rank div {size}")).drop("place", "rank", "group_rows")
    return nodes.select("label", "node", "lead", (F.col("slab") * SLAB + F.col("part")).alias("tile"))


def near_tiles(tiles: DataFrame, least: float) -> DataFrame:
    """``(label, tile, next)``, tile <= next: pairs of tiles whose boxes are near enough for a link."""
    sides = range(1, BOX + 1)
    edge = lambda f, at: f(F.coalesce(F.try_element_at("lead", F.lit(at)), F.lit(0.0)))
    boxes = tiles.groupBy("label", "tile").agg(*(edge(F.min, i).alias(f"low{i}") for i in sides), *(edge(F.max, i).alias(f"high{i}") for i in sides))
    boxes = boxes.select("label", "tile", F.array(*(f"low{i}" for i in sides)).alias("low"), F.array(*(f"high{i}" for i in sides)).alias("high"))
    other = boxes.select("label", F.col("tile").alias("next"), F.col("low").alias("next_low"), F.col("high").alias("next_high"))
    gap = lambda i: F.greatest(F.col("next_low")[i] - F.col("high")[i], F.col("low")[i] - F.col("next_high")[i], F.lit(0.0))
    apart = sum((gap(i) * gap(i) for i in range(BOX)), F.lit(0.0))
    return boxes.join(other, "label").filter((F.col("next") >= F.col("tile")) & (apart <= 2 - 2 * least + SLACK)).select("label", "tile", "next")


def linked_vectors(vectors: DataFrame, least: float, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(key, n_links, component_id)``: one row per row of ``vectors``.

    Vectors link when their labels are equal and their cosine, in double precision, is ``least`` or more.
    ``component_id`` is the smallest key reachable over links. Null, empty and zero vectors, those with null or
    non-finite parts, those of another length than most, and rows without label or key link with nothing. Other
    columns are ignored.
    """
    parts = F.col("vector").cast("array<double>")
    finite = F.forall(parts, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = F.col("key").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & F.exists(parts, lambda v: v != 0), F.lit(False))
    sizes = rows.filter(usable).groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    rows = rows.withColumn("usable", usable & (F.size("vector") == (common["size"] if common else 0)))
    nodes = rows.filter("usable").groupBy("label", "vector").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = staged(nodes, "vector-nodes")

    chance = AXIS_ROWS / max(nodes.count(), AXIS_ROWS)
    sample = [r[0] for r in nodes.filter(uniform(3, "node") < chance).select("vector").collect()]
    if sample:
        unit = np.array(sample, np.float64)
        axes = principal_axes(unit / np.linalg.norm(unit, axis=1, keepdims=True))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(batch.column("vector").to_pylist(), np.float64)
            found = found / np.abs(found).max(axis=1, keepdims=True)
            found = found / np.linalg.norm(found, axis=1, keepdims=True) @ axes
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            turned = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("label", "node", "copies")), turned], ["label", "node", "copies", "turned"])

    kinds = {f.name: f.dataType.simpleString() for f in nodes.schema}
    turned = nodes.mapInArrow(turn, f"label {kinds['label']}, node {kinds['node']}, copies long, turned array<double>")
    turned = staged(turned, "turned-vectors")
    tiles = staged(with_tiles(turned.select("label", "node", F.slice("turned", 1, BOX).alias("lead"))), "vector-tiles")
    pairs = near_tiles(tiles, least)
    sides = F.when(F.col("tile") == F.col("next"), F.array(F.struct(F.col("tile").alias("tile"), F.lit(0).alias("side")))).otherwise(
        F.array(F.struct(F.col("tile").alias("tile"), F.lit(0).alias("side")), F.struct(F.col("next").alias("tile"), F.lit(1).alias("side")))
    )
    pairs = pairs.select("label", F.col("tile").alias("one"), F.col("next").alias("two"), F.explode(sides).alias("s")).select("label", "one", "two", "s.*")
    tiled = turned.select("node", "copies", "turned").join(tiles.select("label", "node", "tile"), "node")
    found = tiled.join(pairs, ["label", "tile"]).select("label", "one", "two", "side", "node", "copies", "turned").groupBy("label", "one", "two").applyInPandas(
        lambda pair: compare_tiles(pair, least), f"node {kinds['node']}, links long, root {kinds['node']}"
    )
    found = staged(found, "vector-links")
    groups = star_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node", "left")
    nodes = nodes.join(links, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("grupo", "node").alias("component_id")
    )
    linked = rows.filter("usable").join(nodes, ["label", "vector"]).select("key", "n_links", "component_id")
    alone = rows.filter("NOT usable").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("key", key)
