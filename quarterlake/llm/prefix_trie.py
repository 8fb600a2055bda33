"""The trie of conversation prefixes: which beginnings conversations share, and what sharing saves.

Every turn becomes a turn id. A conversation is laid out as rows of ``width`` positional
turn-id columns, and one ROLLUP over these columns aggregates the prefixes of all
lengths together; ``grouping_id`` tells how many columns a group keeps. A longer
conversation continues in further rows, each keyed by the node at which the row before
it ended, so that the same ROLLUP serves conversations of any length.

What a node sums up over its subtree comes from a second ROLLUP. Each node belongs to
the smallest conversation that passes through it; a conversation owns the lower end of
its path. Summing what the members of a node own counts every node below it once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarterlake.session import new_run_dir

#: Turn-id columns in a row. More of them make fewer rows and wider groups.
WIDTH = 6


def identify_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``tie``, ``id`` and ``size`` of every turn; no text leaves its task.

    ``id`` is the same for turns with equal role and text, where null counts as empty.
    ``size`` is the text's length in code points. ``tie`` orders turns of one conversation
    that have the same number: by role, then by the beginning of their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select(
        "conv_id", "turn", F.struct(role.alias("role"), F.substring(text, 1, 24).alias("start")).alias("tie"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
        F.length(text).alias("size"))


def _in_order() -> list[Column]:
    return [F.asc_nulls_first("turn"), F.asc("tie"), F.asc("id")]


def number_turns(turns: DataFrame) -> DataFrame:
    """Adds ``position``, from 1, in the order of ``turn`` (null first)."""
    return turns.withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy(*_in_order())))


def _mark(turn_id: Column, position: Column) -> tuple[Column, Column]:
    """128 bits for a turn at a position. The marks of a prefix, combined by XOR, are its node's key."""
    return F.xxhash64(turn_id, position), F.xxhash64(position, turn_id)


def lay_out(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """Rows of ``width`` positional turn-id columns, written to the shared folder.

    ``turns`` has the columns of ``identify_turns``. ``conversations`` may list ``conv_id``
    values that have no turns but should count as members of the root.

    ``before`` holds the depth and key of the node from which a row continues, and
    ``length`` the number of the conversation's turns.
    """
    spark = turns.sparkSession
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy("position")
    a, b = _mark(F.col("id"), F.col("position"))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    before = F.struct((F.col("position") - 1).alias("depth"), F.coalesce(F.bit_xor(a).over(earlier), none).alias("a"),
                      F.coalesce(F.bit_xor(b).over(earlier), none).alias("b"))
    turn = F.struct("id", "size")
    columns = [F.lead(turn, i).over(ordered).alias(f"t{i + 1}") if i else turn.alias("t1") for i in range(width)]
    rows = (number_turns(turns).select("conv_id", "position", F.count("*").over(conversation).alias("length"),
                                       before.alias("before"), *columns)
            .where((F.col("position") - 1) % width == 0).drop("position"))
    folder = new_run_dir(spark, "prefix_trie")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    if conversations is None:
        return rows
    # Conversations without turns are members of the root and of nothing else.
    silent = conversations.select("conv_id").distinct().join(rows, "conv_id", "left_anti")
    silent = silent.select("conv_id", none.alias("length"), F.struct(
        F.lit(0).alias("depth"), none.alias("a"), none.alias("b")).alias("before"))
    return rows.unionByName(silent, allowMissingColumns=True)


def _columns(rows: DataFrame) -> list[str]:
    """The names t1, t2, ... of the positional columns."""
    return [c for c in rows.columns if c[0] == "t" and c[1:].isdigit()]


def _roll_up(rows: DataFrame, measures: str) -> DataFrame:
    """One row per node: ``depth``, its path within the row (``before``, t1, t2, ...) and the measures."""
    turns = ", ".join(_columns(rows))
    width = len(_columns(rows))
    # A group that keeps k of the columns has the lowest width - k bits of grouping_id set.
    groups = rows.sparkSession.sql(f"""
        SELECT before, {turns}, {width} - bit_count(grouping_id()) AS kept, {measures}
        FROM {{rows}} GROUP BY before, ROLLUP ({turns})""", rows=rows)
    last = F.element_at(F.array(*_columns(rows)), F.greatest("kept", F.lit(1)).cast("int"))
    # Groups that keep columns beyond a conversation's end, or none of a continued row, are no nodes of their own.
    return (groups.withColumn("last", last).withColumn("depth", F.col("before.depth") + F.col("kept"))
            .where("(kept = 0 AND before.depth = 0) OR (kept > 0 AND last IS NOT NULL)"))


def _key(columns: list[str], kept: Column) -> Column:
    """The key of the node that the first ``kept`` columns lead to."""
    a, b = F.col("before.a"), F.col("before.b")
    for i, name in enumerate(columns, 1):
        marks = _mark(F.col(name)["id"], (F.col("before.depth") + i).cast("int"))
        a, b = (x.bitwiseXOR(F.when(kept >= i, m).otherwise(F.lit(0).cast("long"))) for x, m in zip((a, b), marks))
    return F.struct(a.alias("a"), b.alias("b"))


def prefix_nodes(rows: DataFrame) -> DataFrame:
    """One row per distinct conversation prefix, the empty one included, from the rows of ``lay_out``.

    Returns ``key`` (identifies the node), ``conv_id`` (the smallest conversation through
    it), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included) and ``saved_chars``: the
    characters that are stored once instead of once per conversation, summed over the subtree.
    Without any conversation there is no node.
    """
    spark = rows.sparkSession
    nodes = _roll_up(rows, "min(conv_id) AS conv_id, count(*) AS n_convs, max(length) AS longest").select(
        "conv_id", "depth", "n_convs", _key(_columns(rows), F.col("kept")).alias("key"),
        F.when(F.col("depth") > 0, _key(_columns(rows), F.col("kept") - 1)).alias("parent"),
        (F.col("longest") == F.col("depth")).alias("is_leaf"),
        ((F.col("n_convs") - 1) * F.when(F.col("kept") > 0, F.col("last.size")).otherwise(0)).alias("saved"))
    # The nodes that a conversation owns follow each other down to its end.
    down = Window.partitionBy("conv_id").orderBy("depth")
    above = F.sum("saved").over(down.rowsBetween(Window.unboundedPreceding, -1))
    path = f"{new_run_dir(spark, 'prefix_trie')}/nodes"
    nodes.select("*", F.coalesce(above, F.lit(0)).alias("above"), (F.row_number().over(down) == 1).alias("is_top"),
                 F.lead("depth").over(down).isNotNull().cast("long").alias("own_child")).write.parquet(path)
    nodes = spark.read.parquet(path)
    shares = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if("is_leaf").alias("leaves"))
    below = _roll_up(rows.join(shares, "conv_id", "left"),
                     "min(conv_id) AS conv_id, sum(saved) AS saved_chars, sum(leaves) AS n_leaves").select(
        "conv_id", "depth", "saved_chars", "n_leaves")
    # Only the top node of what a conversation owns hangs below another conversation's node.
    hanging = (nodes.where("is_top AND parent IS NOT NULL").select("parent", F.col("conv_id").alias("child"))
               .join(nodes.select(F.col("key").alias("parent"), "conv_id", "depth"), "parent"))
    found = below.unionByName(hanging.select("conv_id", "depth", F.lit(1).alias("others")), allowMissingColumns=True).unionByName(
        nodes.select("conv_id", "depth", "key", "n_convs", "own_child", "above", "is_top"), allowMissingColumns=True)
    uppers = hanging.select(F.col("child").alias("conv_id"), F.col("conv_id").alias("upper"), F.lit(True).alias("is_top"))
    first = lambda name: F.max(name).alias(name)
    return (found.groupBy("conv_id", "depth").agg(
                F.max("key").alias("key"), first("n_convs"), first("own_child"), first("above"), first("is_top"),
                first("saved_chars"), first("n_leaves"), F.sum("others").alias("others"))
            .join(uppers, ["conv_id", "is_top"], "left").select(
        "key", "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.coalesce("upper", "conv_id")).alias("parent_conv_id"), "n_convs",
        (F.col("own_child") + F.coalesce("others", F.lit(0))).alias("n_children"),
        "n_leaves", (F.col("saved_chars") - F.col("above")).alias("saved_chars")))


def endings(rows: DataFrame) -> DataFrame:
    """``key`` and ``conv_id``: the node at which each conversation ends, from the rows of ``lay_out``."""
    left = F.col("length") - F.col("before.depth")
    return rows.where(left <= len(_columns(rows))).select(_key(_columns(rows), left).alias("key"), "conv_id")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for node, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            if node != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield _digests(done)
    if digest:
        yield _digests([(current, digest.hexdigest())])


def _digests(done: list[tuple[dict, str]]) -> pa.RecordBatch:
    node = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], node), pa.array([d for _, d in done], pa.string())],
                                      names=["key", "digest"])


def ending_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas.

    A digest is computed in sequence, so a node's ids stream through one task, sorted by
    Spark; the task holds one batch of them at a time.
    """
    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        _hash_ids, "key struct<a: long, b: long>, digest string")
