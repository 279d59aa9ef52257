"""Resolve chains of parent or successor links to their terminal nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.operators.joins import fits_broadcast, join_salted
from feedwharf.scratch import WorkFolder, materialize

# Joins per iteration when the lookup is broadcast. Reusing the broadcast adds almost no cost.
BROADCAST_JUMPS = 7


def resolve_chains(links: DataFrame) -> DataFrame:
    """Find the terminal node of each node's chain. ``links`` has one row per ``node``, with a nullable ``link``.

    Adds ``status``, ``last_node`` and ``hops``. The status is ``ok`` if the last node has no link, ``dangling`` if it
    links to an unknown node, and ``cycle``, with nulls in the other two columns, if the chain leads into a cycle.
    """
    return _run_pointer_jumping(links, with_path=False).drop("path")


def trace_paths(links: DataFrame) -> DataFrame:
    """Like ``resolve_chains``, but also add the ``/``-separated ``path`` from the terminal node to each ``ok`` node.

    Paths are built after cycle detection, because in a cycle their length would double with every jump.
    """
    resolved = _run_pointer_jumping(links, with_path=False)
    is_ok = F.col("status") == "ok"
    return _run_pointer_jumping(resolved.filter(is_ok), with_path=True).unionByName(
        resolved.filter(~is_ok)
    )


def _run_pointer_jumping(links: DataFrame, with_path: bool) -> DataFrame:
    """Resolve chains by pointer jumping: repeatedly merge each node's state with that of the node it points to.

    The number of iterations is logarithmic in the longest chain. A chain with n links has a node at every shorter
    distance from its end, so if an iteration resolves no new nodes, all remaining nodes must lead into cycles.
    """
    initial_state = links.select(
        "node",
        "link",
        F.col("link").alias("next_node"),
        F.when(F.col("link").isNull(), "ok").alias("status"),
        F.col("node").alias("last_node"),
        F.lit(0).cast("bigint").alias("hops"),
        (F.col("node") if with_path else F.lit(None)).cast("string").alias("path"),
    )
    with WorkFolder(links.sparkSession, "chains") as work:
        # Unlike checkpointing, writing a table also resets the size estimates that self-joins inflate.
        state = work.store(_advance_pointers(work.store(initial_state)))
        while not state.filter(F.col("just_finished")).isEmpty():
            state = work.store(_advance_pointers(state))
        is_resolved = F.col("status").isNotNull()
        result = state.select(
            "node",
            "link",
            F.coalesce("status", F.lit("cycle")).alias("status"),
            *(
                F.when(is_resolved, F.col(name)).alias(name)
                for name in ("last_node", "hops", "path")
            ),
        )
        return materialize(result)


def _advance_pointers(state: DataFrame) -> DataFrame:
    """Run one iteration. The shuffle join is salted against skew, as most nodes of a tree soon point to its root."""
    lookup = state.select(
        F.col("node").alias("next_node"),
        F.struct("next_node", "status", "last_node", "hops", "path").alias("ahead"),
    )
    active = state.filter(F.col("status").isNull())
    jump_cols = _build_jump_columns()
    if fits_broadcast(state):
        for _ in range(BROADCAST_JUMPS):
            active = active.join(F.broadcast(lookup), "next_node", "left").select(
                jump_cols
            )
    else:
        active = join_salted(active, lookup, ["next_node"], "left").select(jump_cols)
    resolved = state.filter(F.col("status").isNotNull()).withColumn(
        "just_finished", F.lit(False)
    )
    return resolved.unionByName(active)


def _build_jump_columns() -> list[Column]:
    """Build the columns that merge a node's state with its successor's (``ahead``, null for resolved nodes)."""
    no_successor = F.col("ahead").isNull()
    path = F.col("path")
    next_status = F.when(no_successor, "dangling").otherwise(F.col("ahead.status"))
    return [
        F.col("node"),
        F.col("link"),
        F.col("ahead.next_node").alias("next_node"),
        F.coalesce("status", next_status).alias("status"),
        F.coalesce("ahead.last_node", "last_node").alias("last_node"),
        (F.col("hops") + F.coalesce(F.col("ahead.hops") + 1, F.lit(0))).alias("hops"),
        F.when(no_successor, path)
        .otherwise(F.concat("ahead.path", F.lit("/"), path))
        .alias("path"),
        (F.col("status").isNull() & next_status.isNotNull()).alias("just_finished"),
    ]
