"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs about log(n)
iterations on a chain of n nodes, never increases the edge count, and handles high-degree nodes only through `min` and
a lookup join. Each task first contracts its own edges locally, similar to a map-side combine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.operators.joins import join_lookup
from shiftdesk.session import materialize, register_pickle_by_value

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_PER_CHUNK = 50


def find_component_roots(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return (`node`, `root`) rows, where `root` is the smallest node in the component. Roots have no row."""
    links = edges.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    )
    register_pickle_by_value(__name__)
    links = materialize(
        links.where(F.col("node") != F.col("root"))
        .distinct()
        .mapInArrow(_contract_edges, links.schema)
    )
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with an edge from each node to the smallest node in its local component."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        non_root = roots != np.arange(len(nodes))
        yield pa.record_batch([nodes[non_root], nodes[roots[non_root]]], edges.schema)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, _get_min_neighbours(edges), "node")
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select("node", F.lit(True).alias("upper")).union(
        edges.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("upper").alias("upper"), F.count("*").alias("degree")
    )
    return degrees.where(F.col("upper") & (F.col("degree") > 1)).isEmpty()
