"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shipping import ship_library
from gridledger.llm.storage import saved

TASK_EDGES = 1_000_000  # joined up in one task, about


def join_groups(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest index of each group after the links (one, other) are added."""
    while (root[one] != root[other]).any():
        a, b = root[one], root[other]
        low = np.minimum(a, b)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One edge (a, b) for each node of a task's edges to the smallest node it can reach by them."""
    some = list(batches)
    if not some:
        return
    edges = pa.Table.from_batches(some)
    ends = pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
    nodes = pc.unique(ends)
    nodes = nodes.take(pc.sort_indices(nodes))
    places = pc.index_in(ends, value_set=nodes).to_numpy()
    root = join_groups(np.arange(len(nodes)), places[: len(edges)], places[len(edges) :])
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([nodes.take(pa.array(moved)), nodes.take(pa.array(root[moved]))], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b), rows of (node, root): every node on an edge with the smallest node of its component.

    First each task joins up a bounded number of edges by itself, which settles a graph
    that fits in one task and leaves the others few edges. Then each pass points all
    neighbours of a node at the smallest of them, first the larger neighbours, then the
    smaller ones, which turns every component into a star in a few passes. Edges from a node
    to itself are ignored.
    """
    ship_library(edges.sparkSession)
    edges = saved(edges.where("a <> b").select("a", "b"))
    tasks = max(1, math.ceil(edges.count() / TASK_EDGES))
    stars, before = saved(edges.coalesce(tasks).mapInArrow(to_stars, edges.schema)), None
    while tasks > 1:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.col("of")).alias("low"))
        large = both.join(least, F.col("a") == F.col("of")).where("b > a").selectExpr("b as a", "low as b").distinct()
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        small = large.join(least, F.col("a") == F.col("of"))
        stars = saved(small.where("b <> low").selectExpr("b as a", "low as b").union(least.selectExpr("of as a", "low as b")).distinct())
    return stars.selectExpr("a as node", "b as root").union(stars.selectExpr("b", "b").distinct())
