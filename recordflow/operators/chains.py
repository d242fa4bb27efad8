"""Follow parent links to their roots."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from recordflow.frames import materialize, temporary_table
from recordflow.operators.skew import fits_broadcast, lookup


def find_roots(links: DataFrame) -> DataFrame:
    """For a forest given as one row of `node` and `parent` per non-root node, find `root` and `depth`.

    They take the place of `parent`; other columns are kept. Each pass replaces a node's ancestor by that
    ancestor's own, which doubles its reach: a chain of any depth d takes log2(d) joins, and a node leaves the
    work as soon as it knows its root. Raises ValueError if the links hold a cycle.
    """
    first_step = {"depth": F.lit(1).cast("bigint"), "done": F.lit(False)}
    with ExitStack() as passes:
        latest, nodes = _materialize_iteration(
            links.withColumnRenamed("parent", "ancestor").withColumns(first_step),
            passes,
        )
        finished = latest.limit(0)
        climbing, reach = nodes, 1
        while climbing:
            if reach > nodes:
                raise ValueError("the parent links hold a cycle")
            latest, climbing = _materialize_iteration(
                _jump_pointers(latest.filter(~F.col("done")), finished), passes
            )
            finished = finished.unionByName(latest.filter("done"))
            reach *= 2
        return materialize(
            finished.withColumnRenamed("ancestor", "root").drop("done"), "roots"
        )


def _jump_pointers(climbing: DataFrame, finished: DataFrame) -> DataFrame:
    ancestors = climbing.unionByName(finished).select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "depth", "done").alias("above"),
    )
    if fits_broadcast(climbing) and not fits_broadcast(ancestors):
        # Late passes have few nodes left, for whose sake not all the others should be shuffled.
        ancestors = ancestors.join(
            F.broadcast(climbing.select("ancestor")), "ancestor", "left_semi"
        )
    # An ancestor without a row has no parent, so it is the root.
    higher = {
        "ancestor": F.coalesce("above.ancestor", "ancestor"),
        "depth": F.col("depth") + F.coalesce("above.depth", F.lit(0)),
        "done": F.coalesce("above.done", F.lit(True)),
    }
    return lookup(climbing, ancestors, ["ancestor"]).withColumns(higher).drop("above")


def _materialize_iteration(
    nodes: DataFrame, passes: ExitStack
) -> tuple[DataFrame, int]:
    """Write one pass, counting in the same job the nodes that are still climbing."""
    seen = Observation()
    watched = nodes.observe(seen, F.count_if(~F.col("done")).alias("climbing"))
    return (
        passes.enter_context(temporary_table(watched, "chains")),
        seen.get["climbing"],
    )
