"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.operators.joins import skew_join_summary
from railgauge.session import materialize

# A new salt reorders the nodes and only halves a star graph; reusing it collapses the star in
# the next step.
_STEPS_PER_SALT = 3


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a ``source``/``target`` edge list with its component's ``leader``.

    Contracts the graph until no edges remain, mapping each node to the lowest-hash node among
    itself and its neighbours. Each new hash removes a constant fraction of the nodes in
    expectation, so even a long path takes O(log n) iterations over a shrinking edge set. See
    Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    edges, mappings = materialize(edges), []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_choose_leaders(edges, salt=len(mappings) // _STEPS_PER_SALT))
        )
        edges = materialize(_contract_graph(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = skew_join_summary(
            mapping, components.toDF("leader", "final"), "leader", "left"
        ).select("node", F.coalesce("final", "leader").alias("leader"))
    return materialize(components) if mappings else components


def _choose_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node in ``edges`` to the lowest-hash node among itself and its neighbours."""
    candidates = [
        F.struct(
            F.xxhash64(endpoint, F.lit(salt)).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    ]
    return (
        edges.withColumn("bid", F.least(*candidates))
        .withColumn("node", F.explode(F.array("source", "target")))
        .groupBy("node")
        .agg(F.min("bid")["node"].alias("leader"))
    )


def _contract_graph(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("source", "target"):
        edges = skew_join_summary(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint
        )
    src = F.col("source_leader")
    dst = F.col("target_leader")
    contracted = edges.filter(src != dst).select(
        F.least(src, dst), F.greatest(src, dst)
    )
    return contracted.toDF("source", "target").distinct()
