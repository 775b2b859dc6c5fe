"""Connected components of a graph with integer node ids.

Uses randomized contraction: each node picks the lowest-hash node among itself and its neighbours
as its leader, edges are remapped to the leaders, and the hash is reseeded for the next iteration
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Each iteration
removes a constant fraction of the nodes, so even a billion-node chain needs only a few dozen
iterations, on progressively less data.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rollbook.operators.skew import join_lookup, materialize_with_size, estimate_size
from rollbook.workspace import materialize

# The contracted graph is processed in a single task once it has at most this many edges.
MAX_SINGLE_TASK_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Return `(node, component, size)` for each node in the edge list `(a, b)`.

    Edges must not be self-loops. Each component is identified by its lowest node id.
    """
    edges = materialize(edges.select("a", "b"))
    leader_mappings = []
    for seed in count():
        leaders = materialize_with_size(_choose_leaders(edges, seed))
        leader_mappings.append(leaders)
        edges = materialize_with_size(_contract_edges(edges, leaders))
        if estimate_size(edges).rows <= max_single_task_edges:
            break

    labels = _label_with_union_find(edges)
    for leaders in reversed(leader_mappings):
        leader_labels = materialize_with_size(
            labels.withColumnRenamed("node", "leader")
        )
        labels = join_lookup(leaders, leader_labels, ["leader"]).select(
            "node", coalesce("label", "leader").alias("label")
        )

    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(
        labels, materialize_with_size(component_stats), ["label"], "inner"
    ).drop("label")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(name: str) -> Column:
        return struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("id"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint], "inner"
        )
    leader_cols = ("a_leader", "b_leader")
    contracted_edges = edges.select(
        least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b")
    )
    return contracted_edges.filter(col("a") != col("b")).distinct()


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                parent[find_root(a)] = find_root(b)
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "label": [find_root(node) for node in parent]}
            )

    return edges.coalesce(1).mapInArrow(union_find, "node bigint, label bigint")
