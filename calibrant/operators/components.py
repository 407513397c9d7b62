"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.operators.joins import lookup_join
from calibrant.storage import materialize

MAX_EDGES_PER_TASK = 100_000


def connected_components(
    input_edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the smallest node id in it.

    ``input_edges`` has two columns of node ids. Each iteration merges every node into its lowest-ranked
    neighbour under a new pseudo-random ordering and drops the resulting self-loops. The graph shrinks
    by a constant factor, so even a long chain needs only a logarithmic number of progressively cheaper
    iterations. Neighbours are aggregated without building adjacency lists, so node degree is unbounded.
    Once at most ``max_edges_per_task`` edges remain, a single union-find task replaces the last iterations.
    """
    edges = materialize(
        input_edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    )
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or edges.count() > max_edges_per_task:
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    roots = edges.coalesce(1).mapInArrow(_union_find, edges.schema).toDF("node", "root")
    for leaders in reversed(leader_mappings):
        joined_df = lookup_join(
            leaders, roots.withColumnRenamed("node", "leader"), "leader"
        )
        roots = joined_df.select("node", F.coalesce("root", "leader").alias("root"))
    roots = materialize(roots)
    return lookup_join(
        roots, roots.groupBy("root").agg(F.min("node").alias("component")), "root"
    ).drop("root")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        # Rank by raw id in the first iteration, so any star centred on its lowest id is contracted immediately.
        return F.xxhash64(node_col, F.lit(seed)) if seed else F.col(node_col)

    min_endpoint = F.when(rank("one") < rank("other"), F.col("one")).otherwise(
        F.col("other")
    )
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", rank("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        edges = (
            lookup_join(edges, leaders.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    cross_edges = edges.filter(F.col("one") != F.col("other"))
    return cross_edges.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    ).distinct()


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over the edges and yield each node with the root of its component."""
    parents, schema = {}, None

    def find_root(node: object) -> object:
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    for batch in batches:
        schema = batch.schema
        for src, dst in zip(*batch.to_pydict().values()):
            parents[find_root(src)] = find_root(dst)
    if parents:
        yield pa.record_batch([list(parents), list(map(find_root, parents))], schema)
