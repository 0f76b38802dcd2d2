"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from randflow.session import shared_dir

TASK_LINKS = 1_000_000    # links that one task joins; this bounds its memory


def first_joined(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows the first row it is joined to by the links (a, b)."""
    root = np.arange(size)
    while True:
        low, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            return root


def _join_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the task's links by one from each node to the first of its group."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if parts:
        ends = [np.concatenate(side) for side in zip(*parts, strict=True)]
        nodes, place = np.unique(np.concatenate(ends), return_inverse=True)
        root = first_joined(place[:len(ends[0])], place[len(ends[0]):], len(nodes))
        yield pa.record_batch({"a": nodes, "b": nodes[root]})


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Label every node of ``links`` (columns a, b: long) with its component.

    Returns ``node`` and ``label``, one label per component. Each round, tasks
    of at most ``task_links`` links reduce theirs to one per node. When one task
    holds all that are left, its groups are the components. Until then every
    node joins its neighbour with the lowest random rank, which at least halves
    the nodes of a chain every few rounds and joins a star in two. Neighbours are
    reduced by partial aggregation, so a hub's links are never gathered. Null
    ends and loops are ignored; an empty table has no nodes.
    """
    shared_dir(links.sparkSession)
    edges = links.select("a", "b").where("a is not null and b is not null and a <> b").distinct().checkpoint()
    steps, turn = [], 0
    while True:
        turn += 1
        tasks = max(1, -(-edges.count() // task_links))
        local = edges.repartition(tasks).mapInArrow(_join_in_task, "a long, b long").checkpoint()
        if tasks == 1:
            steps.append(local)
            break
        both = local.union(local.select("b", "a")).toDF("node", "near")

        def rank(name: str, turn: int = turn):
            return F.struct(F.xxhash64(F.col(name), F.lit(turn)), F.col(name).alias("id"))

        parents = both.groupBy("node").agg(F.min(F.least(rank("node"), rank("near")))["id"].alias("parent")).checkpoint()
        steps.append(parents)
        edges = (local.join(parents.toDF("a", "pa"), "a").join(parents.toDF("b", "pb"), "b").where("pa <> pb")
                 .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct().checkpoint())
    labels = steps[0].toDF("node", "label")
    for step in steps[1:]:
        labels = labels.join(step.toDF("label", "next"), "label", "left").select(
            "node", F.coalesce("next", "label").alias("label"))
    return labels
