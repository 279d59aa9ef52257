"""Convert reply trees into formatted training conversations.

A *message* has a ``tree_id``, a ``message_id`` within its tree, the ``parent_id`` it replies to, a ``role``, a
``text`` and a ``score``. Paths are enumerated and ranked without the text, which is joined only to the selected paths.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.llm.chat_template import TURN_END, escape_text, format_role_header
from feedwharf.llm.frames import workspace
from feedwharf.operators.joins import join_lookup, join_sort_merge
from feedwharf.operators.ordered import get_last_row_per_group, with_row_index
from feedwharf.scratch import WorkFolder, materialize

MESSAGE_KEY = ["tree_id", "message_id"]
PATH = ["tree_id", "leaf_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat transcripts (``conv_id``, ``turn``, ``role``, ``text``) to messages, each replying to the previous.

    Keeps all rows with a ``conv_id``, including duplicates. Rows are ordered by turn, role and text, nulls first.
    """
    turns = turns.select("conv_id", "turn", "role", "text").dropna(subset="conv_id")
    # The parent of a conversation's first row belongs to another tree, so that row becomes a root.
    return with_row_index(turns, turns.columns, "place").selectExpr(
        "conv_id AS tree_id",
        "place AS message_id",
        "place - 1 AS parent_id",
        "role",
        "text",
        "double(null) AS score",
    )


def format_best_paths(
    messages: DataFrame,
    paths_per_tree: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top ``paths_per_tree`` root-to-leaf paths of each tree, one conversation per path.

    Paths are ranked by mean message score, unscored paths last. Ties are broken by longer path, then smaller leaf id.
    Returns ``tree_id``, ``leaf_id``, ``branch_rank`` (1-based), ``score``, ``n_turns``, ``formatted`` and
    ``loss_spans``: the ``start`` and ``end`` offsets, in code points, of each text whose role is in ``loss_roles``.

    A null role or text is treated as empty. A message whose parent is null or missing from its tree is a root. Messages
    in or below a cycle have no root and are excluded from all paths. Rows with a null tree or message id are dropped,
    and duplicate keys are resolved by keeping the row that sorts last. Trees can be any size, but each path's text must
    fit in one row. Extra columns are ignored, and empty input returns no rows.
    """
    if paths_per_tree < 1:
        raise ConfigurationError("At least one path per tree must be chosen")
    messages = messages.select(
        *MESSAGE_KEY, "parent_id", "role", "text", F.col("score").cast("double")
    )
    messages = messages.dropna(subset=MESSAGE_KEY)
    if messages.groupBy(*MESSAGE_KEY).count().filter(F.col("count") > 1).count():
        messages = get_last_row_per_group(messages, MESSAGE_KEY, [])
    with workspace(messages.sparkSession, "replies") as work:
        nodes = work.store(_nullify_missing_parents(messages.drop("role", "text")))
        path_nodes = _enumerate_paths(nodes, work)
        selected_nodes = join_sort_merge(
            path_nodes, _select_best_paths(path_nodes, nodes, paths_per_tree), PATH
        )
        turns = join_sort_merge(
            selected_nodes, messages.select(*MESSAGE_KEY, "role", "text"), MESSAGE_KEY
        )
        return materialize(_format_conversations(turns, loss_roles))


def _nullify_missing_parents(nodes: DataFrame) -> DataFrame:
    """Set ``parent_id`` to null where it does not reference a message in the same tree."""
    parent_lookup = nodes.select(
        "tree_id",
        F.col("message_id").alias("parent_id"),
        F.col("message_id").alias("known"),
    )
    return join_lookup(nodes, parent_lookup, ["tree_id", "parent_id"], "left").select(
        *MESSAGE_KEY, F.col("known").alias("parent_id"), "score"
    )


def _enumerate_paths(nodes: DataFrame, work: WorkFolder) -> DataFrame:
    """Pair each leaf with itself and each ancestor: ``tree_id``, ``leaf_id``, ``message_id`` and ``distance``.

    Uses pointer jumping, where a *jump* links a message to its ancestor ``stride`` levels up. Each join with the jumps
    doubles both the known length of every path and the stride, so a tree of depth d takes log d self-joins.
    """
    replies = nodes.dropna(subset="parent_id")
    parents = replies.select(
        "tree_id", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves = join_sort_merge(nodes, parents, MESSAGE_KEY, "left_anti")
    # Path nodes and jumps share a schema that links an origin to a message. Jumps have a null distance.
    path_nodes = work.store(
        leaves.selectExpr(
            "tree_id", "message_id AS origin", "message_id", "0L AS distance"
        )
    )
    jumps = replies.selectExpr(
        "tree_id",
        "message_id AS origin",
        "parent_id AS message_id",
        "bigint(null) AS distance",
    )

    stride, prev_jump_count = 1, None
    # Each iteration drops the jumps that overshoot a root. If none are dropped, the remaining ones lead into cycles.
    while (jump_count := jumps.count()) not in (0, prev_jump_count):
        ancestors = jumps.selectExpr(
            "tree_id", "origin AS message_id", "message_id AS ancestor"
        )
        extended = join_lookup(path_nodes.union(jumps), ancestors, MESSAGE_KEY).select(
            "tree_id",
            "origin",
            F.col("ancestor").alias("message_id"),
            (F.col("distance") + stride).alias("distance"),
        )
        extended = work.store(extended)
        path_nodes = path_nodes.union(extended.dropna(subset="distance"))
        jumps = extended.filter(F.col("distance").isNull())
        stride, prev_jump_count = 2 * stride, jump_count
    return path_nodes.withColumnRenamed("origin", "leaf_id")


def _select_best_paths(
    path_nodes: DataFrame, nodes: DataFrame, paths_per_tree: int
) -> DataFrame:
    mean_score = F.avg(F.nanvl("score", F.lit(None).cast("double")))
    paths = (
        join_lookup(path_nodes, nodes, MESSAGE_KEY)
        .groupBy(*PATH)
        .agg(
            mean_score.alias("score"),
            F.count("*").alias("n_turns"),
            F.count("parent_id").alias("n_answers"),
        )
        .filter(F.col("n_answers") < F.col("n_turns"))
    )
    # Spark applies the rank limit in each task before the shuffle, so no single task receives all of a tree's leaves.
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc_nulls_last("score"), F.desc("n_turns"), "leaf_id"
    )
    return paths.withColumn("branch_rank", F.row_number().over(rank_window)).filter(
        F.col("branch_rank") <= paths_per_tree
    )


def _format_conversations(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = turns.withColumns(
        {"heading": format_role_header(role), "body": escape_text(text)}
    )
    turn = F.concat("heading", "body", F.lit(TURN_END))
    path_window = (
        Window.partitionBy(*PATH)
        .orderBy(F.desc("distance"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn(
        "end", F.sum(F.length(turn)).over(path_window) - len(TURN_END)
    )

    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", turn.alias("turn"))))
    return turns.groupBy(*PATH, "branch_rank", "score", "n_turns").agg(
        F.array_join(sorted_turns["turn"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(role.isin(list(loss_roles)), span))).alias(
            "loss_spans"
        ),
    )
