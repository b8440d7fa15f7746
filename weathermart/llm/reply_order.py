"""Order messages by reply tree, including conversations too large for a single task.

Each message row has a ``thread`` and a ``place``: its sort key within the thread, a struct whose
first field is ``turn``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.operators.joins import join_lookup
from weathermart.sources.scratch import materialize

MAX_GROUPED_MESSAGES = 1024
_TURNS_PER_BLOCK = 1024


def with_reply_order(
    messages: DataFrame, max_group_size: int = MAX_GROUPED_MESSAGES
) -> DataFrame:
    """Add each message's ``parent`` (a ``place``) and its zero-based ``position`` and ``depth``.

    ``messages`` must be materialized and have one row per message. ``sources`` is either null or
    the ``place`` keys of earlier messages. The parent is the first source, or the previous message
    if there are none. The order is a preorder traversal of the reply tree, earliest replies first.

    Threads with up to ``max_group_size`` messages are ordered in a single aggregation group. Longer
    threads stay distributed across the cluster and get the same order through pointer doubling.
    """
    thread_sizes = messages.groupBy("thread").count()
    long_threads = materialize(
        thread_sizes.filter(F.col("count") > max_group_size).drop("count"),
        "long-threads",
    )
    ordered = _order_by_ancestor_path(
        join_lookup(messages, long_threads, ["thread"], "left_anti")
    )
    if long_threads.isEmpty():
        return ordered
    long_thread_messages = join_lookup(messages, long_threads, ["thread"], "left_semi")
    return ordered.unionByName(
        _order_by_pointer_doubling(
            materialize(long_thread_messages, "long-thread-messages")
        )
    )


def _order_by_ancestor_path(messages: DataFrame) -> DataFrame:
    """Sort each thread by message path: the indices of a message's ancestors, then its own."""
    members = F.col("members")

    def get_parent_index(member: Column, index: Column) -> Column:
        return (
            F.coalesce(F.array_position("places", F.get(member.sources, 0)), index) - 1
        )

    def append_path(paths: Column, parent_index: Column) -> Column:
        ancestors = F.coalesce(F.get(paths, parent_index.cast("int")), F.array())
        return F.array_append(paths, F.array_append(ancestors, F.size(paths)))

    def build_message_struct(path: Column, position: Column) -> Column:
        depth = F.size(path) - 1
        member = members[path[depth]]
        parent = F.get(members, F.get(path, depth - 1))
        return F.struct(
            member.place.alias("place"),
            member.sources.alias("sources"),
            parent.place.alias("parent"),
            position.cast("bigint").alias("position"),
            depth.cast("bigint").alias("depth"),
        )

    empty_paths = F.array().cast("array<array<int>>")
    paths = F.aggregate(
        F.transform(members, get_parent_index), empty_paths, append_path
    )
    return (
        messages.groupBy("thread")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "sources"))).alias("members")
        )
        .withColumn("places", members.place)
        .select(
            "thread",
            F.inline_outer(F.transform(F.sort_array(paths), build_message_struct)),
        )
    )


def _order_by_pointer_doubling(messages: DataFrame) -> DataFrame:
    links = _with_previous_message(messages, ["thread"], "parent")
    links = links.withColumn("parent", F.coalesce(F.get("sources", 0), "parent"))
    links = materialize(links, "reply-links")
    return links.join(_rank_euler_tour(links), ["thread", "place"])


def _with_previous_message(
    messages: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the previous message's ``place`` in the group, or null for the first.

    Each message-level window partition covers one block of turns. Only the last ``place`` of each
    block goes into the group-wide window.
    """
    blocked = messages.withColumn("block", F.expr(f"place.turn div {_TURNS_PER_BLOCK}"))
    prev_block_last = F.lag(F.max("place")).over(
        Window.partitionBy(*group_cols).orderBy("block")
    )
    block_boundaries = blocked.groupBy(*group_cols, "block").agg(
        prev_block_last.alias("carried")
    )
    prev_in_block = F.lag("place").over(
        Window.partitionBy(*group_cols, "block").orderBy("place")
    )
    joined = blocked.withColumn(output_col, prev_in_block).join(
        block_boundaries, [*group_cols, "block"]
    )
    return joined.select(
        *messages.columns, F.coalesce(output_col, "carried").alias(output_col)
    )


def _rank_euler_tour(messages: DataFrame) -> DataFrame:
    """Compute ``position`` and ``depth`` for each (``thread``, ``place``) from its ``parent``.

    An Euler tour of the reply tree enters and exits each message once. Its steps form a linked
    list, which pointer doubling ranks in a logarithmic number of joins, all on unique keys.
    """
    steps = materialize(_build_euler_tour(messages), "reply-walk")
    while not steps.filter("back IS NOT NULL").isEmpty():
        predecessors = steps.selectExpr(
            "thread", "step AS back", "struct(back, entered, net) AS before"
        )
        pending_steps = steps.filter("back IS NOT NULL").join(
            predecessors, ["thread", "back"]
        )
        doubled = pending_steps.selectExpr(
            "thread",
            "step",
            "before.back",
            "entered + before.entered",
            "net + before.net",
        )
        steps = materialize(steps.filter("back IS NULL").union(doubled), "reply-walk")
    return steps.filter("step.entering").selectExpr(
        "thread", "step.place", "entered - 1 AS position", "net - 1 AS depth"
    )


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Return each tour ``step``, its predecessor (``back``) and its position and depth deltas."""

    def build_step(place_col: str, entering: bool) -> Column:
        step_struct = F.struct(
            F.col(place_col).alias("place"), F.lit(entering).alias("entering")
        )
        return F.when(F.col(place_col).isNotNull(), step_struct)

    links = messages.select("thread", "place", "parent")
    replies = links.filter("parent IS NOT NULL")
    roots = links.filter("parent IS NULL").withColumn("sibling", F.col("parent"))
    entries = roots.union(
        _with_previous_message(replies, ["thread", "parent"], "sibling")
    ).select(
        "thread",
        build_step("place", True).alias("step"),
        F.coalesce(build_step("sibling", False), build_step("parent", True)).alias(
            "back"
        ),
        F.lit(1).cast("bigint").alias("entered"),
        F.lit(1).cast("bigint").alias("net"),
    )
    last_replies = (
        replies.groupBy("thread", "parent")
        .agg(F.max("place"))
        .toDF("thread", "place", "reply")
    )
    exits = links.join(last_replies, ["thread", "place"], "left").select(
        "thread",
        build_step("place", False),
        F.coalesce(build_step("reply", False), build_step("place", True)),
        F.lit(0),
        F.lit(-1),
    )
    return entries.union(exits)
