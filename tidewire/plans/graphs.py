"""Graph algorithms that converge in a logarithmic number of iterations, for paths of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.plans.joins import lookup_join
from tidewire.plans.sizing import fits_broadcast
from tidewire.session import new_work_dir
from tidewire.sinks.files import HadoopDirectory


class _IterationStore:
    """Materializes the result of each iteration as Parquet in the shared work directory.

    This truncates the lineage, like a checkpoint. It also gives the next iteration accurate size
    statistics, whereas a checkpoint would carry over estimates that multiply with every join.
    """

    def __init__(self, df: DataFrame, label: str):
        self._spark = df.sparkSession
        self._folder = HadoopDirectory(self._spark, new_work_dir(self._spark, label))
        self._latest: str | None = None

    def store(self, df: DataFrame, keep_previous: bool = False) -> DataFrame:
        previous, self._latest = self._latest, self._folder.write_parquet("pass-", df)
        if previous and not keep_previous:
            self._folder.remove_own(previous)
        return self._spark.read.schema(df.schema).parquet(
            f"{self._folder.path}/{self._latest}"
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map ``(a, b)`` edges to ``(node, component)``, where the component ID is its minimum node.

    The minimum node itself is omitted from the result. This is the alternating star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each neighbourhood is
    reduced by an aggregation, so it is never collected in a single task.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    iterations = _IterationStore(edges, "components")
    current_edges = iterations.store(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where(high != low)
        .distinct()
    )
    # Neither step adds edges, so the initial size is an upper bound for every later lookup.
    can_broadcast = fits_broadcast(current_edges)

    def with_min_neighbour(df: DataFrame, node_col: str) -> DataFrame:
        min_neighbours = df.groupBy(high.alias("node")).agg(F.min(low).alias("least"))
        return lookup_join(
            df,
            min_neighbours.withColumnRenamed("node", node_col),
            [node_col],
            "left",
            can_broadcast,
        )

    while True:
        # Large star: redirect each edge from its lower node to that node's minimum neighbour.
        large_star_edges = with_min_neighbour(
            current_edges.select(high, low), "low"
        ).select(
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
        )
        # Small star: connect each node and its other smaller neighbours to its minimum neighbour.
        current_edges = iterations.store(
            with_min_neighbour(large_star_edges, "high")
            .groupBy(
                F.when(low == min_neighbour, high).otherwise(low).alias("high"),
                min_neighbour.alias("low"),
            )
            .agg(F.max(F.col("moved") | (low != min_neighbour)).alias("moved"))
        )
        if current_edges.where("moved").isEmpty():
            return current_edges.select(high.alias("node"), low.alias("component"))


def find_roots(edges: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``root`` and ``depth`` to the ``(node, parent)`` edges of a forest.

    Node IDs are unique within ``scope_cols``. Uses pointer jumping: in each iteration, an unresolved
    node takes the pointer of its furthest known ancestor, which doubles the distance covered.
    """
    iterations = _IterationStore(edges, "roots")
    join_keys = [*scope_cols, "root"]
    edges = iterations.store(
        edges.withColumns({"root": F.col("parent"), "depth": F.lit(1)})
    )
    non_root_nodes = edges.select(
        *scope_cols, F.col("node").alias("root"), F.lit(False).alias("done")
    )
    latest = iterations.store(
        lookup_join(edges, non_root_nodes, join_keys, "left").fillna(True, "done")
    )
    resolved = latest.where("done")
    can_broadcast = False
    while not (unresolved := latest.where("not done")).isEmpty():
        ancestors = resolved.unionByName(unresolved).select(
            *scope_cols,
            F.col("node").alias("root"),
            F.struct("root", "depth", "done").alias("ancestor"),
        )
        # The unresolved set only shrinks. Once it can be broadcast, the ancestors are no longer shuffled.
        can_broadcast = can_broadcast or fits_broadcast(unresolved)
        exprs = {
            "root": F.col("ancestor.root"),
            "depth": F.col("depth") + F.col("ancestor.depth"),
            "done": F.col("ancestor.done"),
        }
        updated = (
            lookup_join(ancestors, unresolved, join_keys, small=can_broadcast)
            .withColumns(exprs)
            .drop("ancestor")
        )
        latest = iterations.store(updated, keep_previous=True)
        resolved = resolved.unionByName(latest.where("done"))
    return resolved.drop("done")
