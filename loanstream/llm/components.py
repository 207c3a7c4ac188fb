"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from loanstream.llm.workers import map_batches
from loanstream.runtime.scratch import materialize, materialize_with_count

LINKS_PER_TASK = 1_000_000

_STAR_SCHEMA = "node long, root long"


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    Root nodes have no row of their own. In each iteration, every partition contracts its edges into
    star graphs centred on their minimum ids, then pointer jumping moves each node to its root's
    root. Each iteration is materialized, and the iteration count is logarithmic in the length of
    the longest path.
    """
    src, dst = links.columns
    oriented = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges, edge_count = materialize_with_count(oriented.filter("node != root"))
    while True:
        num_partitions = math.ceil(edge_count / links_per_task)
        partitioned = (
            edges.repartition(num_partitions, "node")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        stars = materialize(map_batches(partitioned, _contract_edges, _STAR_SCHEMA))
        if num_partitions <= 1 or _has_converged(stars):
            return stars
        parents = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        with_parents = stars.join(materialize(parents), "root", "left")
        edges, edge_count = materialize_with_count(
            with_parents.select(
                "node", coalesce("above", "root").alias("root")
            ).distinct()
        )


def with_components(df: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add ``component_id`` (the component's minimum id) and ``kept`` (true for rows with that id)."""
    roots = connected_components(links).withColumnRenamed("node", id_column)
    component = coalesce("root", id_column)
    columns = {"component_id": component, "kept": component.eqNullSafe(col(id_column))}
    return df.join(roots, id_column, "left").withColumns(columns).drop("root")


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the components of each ``src[i]`` and ``dst[i]``, and return the updated roots.

    ``roots`` maps each index to the minimum index in its component.
    """
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if endpoints:
        ids, indexes = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = ids[merge_roots(np.arange(len(ids)), *indexes.reshape(2, -1))]
        yield pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})


def _has_converged(stars: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has a parent."""
    node_roles = stars.select("node", lit(1).alias("roots"), lit(0).alias("is_root"))
    roles = node_roles.union(stars.select("root", lit(0), lit(1))).groupBy("node")
    role_counts = roles.agg((F.sum("roots") + F.max("is_root")).alias("roles"))
    return role_counts.filter("roles > 1").isEmpty()
