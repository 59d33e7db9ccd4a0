"""Links embedding vectors by cosine: int8 products of small tiles, with full precision only where their error could matter.

Every direction in space is assigned a cell, namely the axis it lies nearest to after
a random rotation. Vectors of one cell are compared tile by tile. As two similar
vectors may lie on both sides of a border, this is done for several rotations, so many
that a pair at the very threshold is missed once in `1 / MISSED` times and closer pairs
still more rarely. Up to `TILE` different vectors form a single cell, where no pair is missed.

In a tile the unit vectors are rounded to 8 bits. The rounding error of each vector is
known exactly, so the product of two rounded vectors bounds their cosine from both
sides. Only pairs whose bounds lie around the threshold are computed again in double
precision. A pair counts in the first rotation that brings it together.

Equal vectors are compared once and counted as often as they occur. No pairs leave a
tile: it returns the number of links of each vector and one link to its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.llm.components import connected_components, join_groups
from gridledger.llm.shipping import ship_library
from gridledger.llm.storage import saved
from gridledger.llm.text_maps import add_from_text

SIMILARITY = 0.95
TILE = 4096
MISSED = 1e-4
ROWS = 512  # of a tile multiplied at once
EXACT = 65_536  # pairs computed in double precision at once
FLOAT_DIMENSIONS = 1040  # up to which products of 8-bit numbers add up exactly as 32-bit floats


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def pack(vector: list | None, kind: str) -> tuple[bytes | None, bytes | None]:
    """A digest and the bytes of a vector; nothing for one that has no direction."""
    if not vector or None in vector:
        return None, None
    numbers = np.array(vector, np.float64) + 0.0  # also makes -0.0 equal to 0.0
    if not np.isfinite(numbers).all() or not numbers.any():
        return None, None
    return blake2b(numbers.tobytes(), digest_size=16).digest(), numbers.astype(kind).tobytes()


def rotation(dimensions: int, table: int, part: int, axes: int) -> np.ndarray:
    random = np.random.default_rng([dimensions, table, part])
    return np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0][:, : min(axes, dimensions)]


def cells(units: np.ndarray, table: int, parts: int, axes: int) -> np.ndarray:
    """The cell of each unit vector in one table: its nearest axis in each of `parts` rotations."""
    found = np.zeros(len(units), np.int64)
    for part in range(parts):
        turned = units @ rotation(units.shape[1], table, part, axes)
        nearest = np.abs(turned).argmax(axis=1)
        found = found * (2 * axes) + 2 * nearest + (turned[np.arange(len(units)), nearest] > 0)
    return found


def layout(count: int, dimensions: int, similarity: float) -> tuple[int, int, int]:
    """How many tables, rotations for each and axes spread so many vectors over cells of about a tile."""
    wanted = count / TILE
    if wanted <= 1:
        return 1, 0, 1
    parts = max(1, math.ceil(math.log(wanted) / math.log(2 * max(dimensions, 2))))
    axes = math.ceil(wanted ** (1 / parts) / 2)
    random = np.random.default_rng(0)
    one = unit_vectors(random.standard_normal((20_000, dimensions)))
    aside = random.standard_normal(one.shape)
    aside = unit_vectors(aside - (aside * one).sum(axis=1, keepdims=True) * one) if dimensions > 1 else 0 * one
    other = similarity * one + math.sqrt(1 - similarity**2) * aside
    together = np.mean([cells(one, t, parts, axes) == cells(other, t, parts, axes) for t in range(4)])
    return (1 if together == 1 else math.ceil(math.log(MISSED) / math.log(1 - together))), parts, axes


def place(vectors: DataFrame, kind: str, tables: int, parts: int, axes: int) -> DataFrame:
    """Each vector once for every table, with its cell there and in all tables before."""
    ship_library(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("vector").to_pylist()
            keys = np.zeros((batch.num_rows, tables), np.int64)
            sizes = np.array([len(v) for v in packed])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                units = unit_vectors(np.frombuffer(b"".join(packed[i] for i in rows), kind).reshape(len(rows), -1).astype(np.float64))
                for table in range(tables):
                    keys[rows, table] = cells(units, table, parts, axes)
            for table in range(tables):
                earlier = pa.array([row.tobytes() for row in keys[:, :table]], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, table, np.int32)), pa.array(keys[:, table]), earlier],
                                                 [*batch.schema.names, "table", "cell", "earlier"])

    return vectors.mapInArrow(run, T.StructType([*vectors.schema, *T.StructType.fromDDL("table int, cell long, earlier binary")]))


class Tile:
    """Unit vectors with their 8-bit codes, the codes' scale and the exact length of what rounding changed."""

    def __init__(self, rows: pd.DataFrame, kind: str):
        self.nodes, self.copies = rows.node.to_numpy(), rows.copies.to_numpy(np.float64)
        self.earlier = np.frombuffer(b"".join(rows.earlier), np.int64).reshape(len(rows), -1)
        self.units = unit_vectors(np.frombuffer(b"".join(rows.vector), kind).reshape(len(rows), -1).astype(np.float64))
        self.scale = np.abs(self.units).max(axis=1) / 127
        self.codes = np.rint(self.units / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.units - self.codes * self.scale[:, None], axis=1)


def similar(one: Tile, other: Tile, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of similar vectors that no earlier table brought together, some rows at a time."""
    exact = np.float32 if one.codes.shape[1] <= FLOAT_DIMENSIONS else np.float64
    codes = other.codes.astype(exact).T
    for at in range(0, len(one.nodes), ROWS):
        part = slice(at, at + ROWS)
        near = (one.codes[part].astype(exact) @ codes) * one.scale[part, None].astype(exact) * other.scale.astype(exact)
        error = (one.error[part, None] + other.error + one.error[part, None] * other.error + 1e-5).astype(exact)
        i, j = np.nonzero(near >= similarity - error)
        sure = near[i, j] - error[i, j] >= similarity
        i += at
        new = np.ones(len(i), bool) if one is not other else j > i
        for table in range(one.earlier.shape[1]):
            new &= one.earlier[i, table] != other.earlier[j, table]
        i, j, sure = i[new], j[new], sure[new]
        unsure = np.flatnonzero(~sure)
        for start in range(0, len(unsure), EXACT):
            some = unsure[start : start + EXACT]
            sure[some] = np.einsum("ij,ij->i", one.units[i[some]], other.units[j[some]]) >= similarity
        yield i[sure], j[sure]


def compare_tiles(rows: pd.DataFrame, kind: str, similarity: float) -> pd.DataFrame:
    """Links within a tile or between two: for each linked vector its number of links and one vector of its group."""
    low, high = rows.low.iat[0], rows.high.iat[0]
    one = Tile(rows[rows.tile == low], kind)
    other = one if low == high else Tile(rows[rows.tile == high], kind)
    shift = 0 if one is other else len(one.nodes)
    nodes = one.nodes if one is other else np.concatenate([one.nodes, other.nodes])
    links, root = np.zeros(len(nodes)), np.arange(len(nodes))
    if len(one.nodes) and len(other.nodes):
        for i, j in similar(one, other, similarity):
            links += np.bincount(i, other.copies[j], len(nodes)) + np.bincount(j + shift, one.copies[i], len(nodes))
            root = join_groups(root, i, j + shift)
    linked = links > 0
    return pd.DataFrame({"node": nodes[linked], "links": links[linked].astype(np.int64), "root": nodes[root[linked]]})


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: its key, n_links, component_id (the smallest key reachable by links) and whether it is that one.

    Vectors that are null, empty or zero, or that hold null, NaN or infinite numbers, are
    linked with nothing, and so are vectors of different lengths. Rows that repeat a key
    are judged each by its own vector. A row without a key counts as a link of others and
    gets their component, or null. Other columns are left out. An empty table gives an empty result.
    """
    kind = "<f4" if isinstance(rows.schema[vector].dataType.elementType, T.FloatType) else "<f8"
    packed = add_from_text(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector",
                           lambda: lambda some: list(zip(*(pack(v, kind) for v in some), strict=True)), {"node": pa.binary(), "vector": pa.binary()})
    different = saved(packed.where("node is not null").groupBy("node", "vector").agg(F.count("*").alias("copies"), F.min("key").alias("first_key")))
    count, longest = different.agg(F.count("*"), F.max(F.octet_length("vector"))).first()
    tables, parts, axes = layout(count, (longest or 0) // np.dtype(kind).itemsize, similarity)

    placed = place(different.drop("first_key"), kind, tables, parts, axes).withColumn("size", F.octet_length("vector"))
    cell = ["size", "table", "cell"]
    split = placed.groupBy(*cell).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = (placed.join(split, cell).withColumn("tile", F.expr("cast(pmod(xxhash64(node), tiles) as int)"))
             .withColumn("next", F.explode(F.expr("sequence(0, tiles - 1)")))
             .withColumns({"low": F.least("tile", "next"), "high": F.greatest("tile", "next")}))
    found = saved(tiled.groupBy(*cell, "low", "high").applyInPandas(lambda some: compare_tiles(some, kind, similarity), "node binary, links long, root binary"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = saved(different.drop("vector").join(links, "node", "left").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    first = known.groupBy("root").agg(F.min("first_key").alias("component"))
    known = known.join(first, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    return (packed.drop("vector").join(known, "node", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
