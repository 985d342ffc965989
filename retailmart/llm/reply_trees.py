"""Select conversation branches from reply trees.

Each message's path to its root is aggregated by pointer jumping: self-joins that double the distance covered in each
iteration, so a tree of depth ``d`` takes ``log2(d)`` iterations. The joins shuffle only ids and scores, and no path is
materialized in a single row. The same ancestor tables are then used to list the messages on the top branches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.frames import store
from retailmart.operators.ranking import latest_per_key, top_n_per_group

# ``tree`` wraps the conversation id in a struct to make the join key null-safe.
_MESSAGE_KEY = ["tree", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) to messages, each replying to the previous.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and text.
    """
    order_cols = (F.asc_nulls_last(name) for name in ("turn", "role", "text"))
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order_cols))
    numbered_df = turns.select(
        "conv_id", row_number.alias("message_id"), "role", "text"
    )
    return numbered_df.withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)}
    )


def select_top_branches(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return the messages on the top ``n_branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. The result has
    ``conv_id``, ``branch`` (the path's 1-based rank), ``branch_score`` (its mean score), ``position`` (1 at the root),
    ``role`` and ``text``. Score ties go to the longer path, then to the lower leaf id.

    A message with a null or missing parent is a root, and a null score is treated as 0. Messages are deduplicated by
    id, keeping the highest score. Messages with a null ``conv_id`` form a single conversation. Messages with a null id,
    and those in or descended from a reply cycle, are dropped. Other columns are ignored.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    valid_df = messages.dropna(subset="message_id").select(
        "conv_id", "message_id", "parent_id", "role", "text", score
    )
    deduplicated_df = latest_per_key(
        valid_df, ["conv_id", "message_id"], ["score", "parent_id", "role", "text"]
    )
    messages = store(
        deduplicated_df.withColumn("tree", F.struct("conv_id")).drop("conv_id")
    )
    paths_df, ancestor_tables = _compute_paths_and_ancestors(messages)

    parents_df = messages.select(
        "tree", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves_df = paths_df.join(parents_df, _MESSAGE_KEY, "left_anti").withColumn(
        "branch_score", F.col("total") / F.col("length")
    )
    order_cols = [F.desc("branch_score"), F.desc("length"), "message_id"]
    top_leaves_df = top_n_per_group(
        leaves_df, ["tree"], order_cols, n_branches, "branch"
    )
    branch_nodes_df = top_leaves_df.select(
        *_MESSAGE_KEY, "branch", "branch_score", F.col("length").alias("position")
    )
    # Join the most distant ancestors first so the intermediate result stays small until the last iterations.
    for level, ancestors_df in reversed(list(enumerate(ancestor_tables))):
        branch_nodes_df = store(branch_nodes_df)
        joined_df = branch_nodes_df.filter(F.col("position") > 2**level).join(
            ancestors_df, _MESSAGE_KEY
        )
        ancestor_cols = {
            "message_id": F.col("above"),
            "position": F.col("position") - 2**level,
        }
        branch_nodes_df = branch_nodes_df.unionByName(
            joined_df.withColumns(ancestor_cols).drop("above")
        )
    return branch_nodes_df.join(messages, _MESSAGE_KEY).select(
        "tree.conv_id", "branch", "branch_score", "position", "role", "text"
    )


def _compute_paths_and_ancestors(
    messages: DataFrame,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's path ``length`` and score ``total``, and ancestor tables for distances 1, 2, 4, etc."""
    initial_cols = {
        "above": F.col("parent_id"),
        "length": F.lit(1).cast("long"),
        "total": F.col("score"),
    }
    pending_df = messages.withColumns(initial_cols).select(*_MESSAGE_KEY, *initial_cols)
    resolved_df = pending_df.limit(0)
    ancestor_tables = []
    prev_count = None
    while True:
        resolved_df = resolved_df.union(pending_df.filter(F.isnull("above")))
        pending_df = pending_df.dropna(subset="above")
        # At least one path reaches its root in every iteration, unless only cycles remain.
        if (pending_count := pending_df.count()) in (0, prev_count):
            return store(resolved_df), ancestor_tables
        prev_count = pending_count
        ancestor_tables.append(pending_df.select(*_MESSAGE_KEY, "above"))
        ancestor_paths_df = resolved_df.union(pending_df).toDF(
            "tree", "above", "beyond", "more_length", "more_total"
        )
        updated_cols = {
            "above": F.col("beyond"),
            "length": F.col("length") + F.coalesce("more_length", F.lit(0)),
            "total": F.col("total") + F.coalesce("more_total", F.lit(0)),
        }
        joined_df = pending_df.join(ancestor_paths_df, ["tree", "above"], "left")
        pending_df = store(
            joined_df.withColumns(updated_cols).select(*pending_df.columns)
        )
