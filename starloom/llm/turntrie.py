"""A trie of conversations that share their first turns, built by halving the sequences.

A node stands for one sequence of first turns.  Comparing whole sequences turn
by turn would take as many steps as the longest has turns, so the trie is built
the way a van Emde Boas tree is laid out:

1. Every sequence is cut at half its greatest length, a power of two.  The first
   halves form an upper trie, the second halves a forest below each cut prefix.
   Both are cut in the same way, down to single turns.  As all cuts of one size
   are independent, each size is one step over all conversations: `_blocks`
   names the parts, from single turns upward, and `_prefixes` names the
   cut prefixes, from the root downward.
2. Conversations whose prefixes share a name meet in a node (`_nodes`).
3. Totals of whole subtrees are grafted upward in the order in which the parts
   were cut (`_totals`): a forest's total is added to the nodes above its cut.

So the number of steps grows with the logarithm of the longest conversation,
and no conversation or node is held in one place: rows are single turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import staged

#: Name of the empty sequence.
ROOT = bytearray(16)
#: Ids of conversations are joined to one text per this many consecutive numbers.
IDS_TOGETHER = 1 << 16


def _name(*parts: Column) -> Column:
    """A 128-bit name of a sequence of values; every part has its length before it."""
    return F.unhex(F.md5(F.concat(*(x for p in parts for x in (F.octet_length(p).cast("string").cast("binary"), F.lit(":").cast("binary"), p)))))


def turn_names(conversations: DataFrame) -> DataFrame:
    """(conv_id, at, turn_name, chars): the turns of each conversation numbered from 0, without their texts.

    They are ordered by turn, null first, then by role and by the turn's name.
    Null roles and texts are empty, and repeated rows are turns of their own.
    Rows without a conv_id are left out.  Turns are numbered over range
    partitions, so a conversation may be longer than one task should read.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "turn_name"]
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), _name(role.cast("binary"), text.cast("binary")).alias("turn_name"), F.length(text).cast("long").alias("chars")
    )
    place = F.monotonically_increasing_id()
    parts = staged(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", "turn_name", "chars", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("row"))
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged(parts.groupBy("part").agg(F.count("*").alias("rows")).select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    placed = parts.join(offsets, "part").withColumn("place", F.col("offset") + F.col("row"))
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"))
    return staged(placed.join(first, "conv_id").select("conv_id", (F.col("place") - F.col("first")).alias("at"), "turn_name", "chars"))


def with_shared_openings(turns: DataFrame, group: int = 100, most: int = 6) -> DataFrame:
    """Replace the first h turns of each conversation by those of the first one of its group.

    Groups are `group` consecutive ids; h is the checksum of the id modulo
    `most`.  The group's first conversation may have fewer turns or be absent;
    later turns then follow at once.  Returns (conv_id, size, at, turn_name,
    chars); a conversation left without turns is one row of nulls with size 0.
    """
    opener = F.expr(f"conv_id - conv_id % {group}")
    convs = turns.groupBy("conv_id").agg(F.count("*").alias("own")).select("conv_id", "own", opener.alias("opener"), F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(most)).alias("h"))
    sizes = convs.join(convs.select(F.col("conv_id").alias("opener"), F.col("own").alias("opener_size")), "opener", "left").select(
        "conv_id", "opener", "h", F.least("h", F.coalesce("opener_size", F.lit(0))).alias("taken"), "own"
    )
    sizes = staged(sizes.withColumn("size", F.col("taken") + F.greatest(F.col("own") - F.col("h"), F.lit(0))))
    openings = turns.where((F.col("conv_id") % group == 0) & (F.col("at") < most)).withColumnRenamed("conv_id", "opener")
    opened = sizes.join(openings, "opener").where("at < taken").select("conv_id", "size", "at", "turn_name", "chars")
    kept = turns.join(sizes, "conv_id").where("at >= h").select("conv_id", "size", (F.col("at") - F.col("h") + F.col("taken")).alias("at"), "turn_name", "chars")
    empty = sizes.where("size = 0").select("conv_id", "size", F.lit(None).cast("long").alias("at"), F.lit(None).cast("binary").alias("turn_name"), F.lit(None).cast("long").alias("chars"))
    return opened.unionByName(kept).unionByName(empty)


def _blocks(turns: DataFrame) -> list[DataFrame]:
    """Names of all aligned runs of 1, 2, 4, ... turns, as tables (conv_id, at, block) with `at` counted in runs."""
    blocks = [staged(turns.where("size > 0").select("conv_id", "at", F.col("turn_name").alias("block")))]
    while True:
        half = F.col("at") % 2
        pairs = staged(
            blocks[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at"))
            .agg(F.max(F.when(half == 0, F.col("block"))).alias("a"), F.max(F.when(half == 1, F.col("block"))).alias("b"))
            .where("b is not null").select("conv_id", "at", _name(F.col("a"), F.col("b")).alias("block"))
        )
        if pairs.isEmpty():
            return blocks
        blocks.append(pairs)


def _prefixes(turns: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """(conv_id, size, depth, name) of every sequence of first turns, the empty one included.

    Names are equal exactly when the sequences are.  From one size of block to
    the next smaller one, each cut prefix stays and gets a
    neighbour that is longer by the block after it.
    """
    names = turns.select("conv_id", "size").distinct().select("conv_id", "size", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("name"))
    for block in reversed(blocks):
        cut = block.where("at % 2 = 0").select("conv_id", F.shiftright("at", 1).alias("depth"), "block")
        stays = F.struct((2 * F.col("depth")).alias("depth"), F.col("name"))
        grows = F.struct((2 * F.col("depth") + 1).alias("depth"), _name(F.col("name"), F.col("block")).alias("name"))
        names = (
            names.join(cut, ["conv_id", "depth"], "left")
            .select("conv_id", "size", F.explode(F.when(F.col("block").isNull(), F.array(stays)).otherwise(F.array(stays, grows))).alias("p"))
            .select("conv_id", "size", "p.*")
        )
    return staged(names)


def _nodes(turns: DataFrame, prefixes: DataFrame) -> DataFrame:
    """One row per node: its name, smallest conversation, depth, members, parent, and the members' tokens that it saves."""
    nodes = prefixes.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"))
    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    last = turns.where("size > 0").select("conv_id", (F.col("at") + 1).alias("depth"), "chars")
    return staged(
        nodes.join(above, ["conv_id", "depth"], "left").join(last, ["conv_id", "depth"], "left")
        .withColumn("saved", (F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0)))
        .drop("chars")
    )


def _totals(nodes: DataFrame, prefixes: DataFrame, sizes: int) -> DataFrame:
    """(name, n_leaves, saved_tokens) summed over each node's subtree.

    After the step for runs of 2**k turns, a node's totals cover its subtree down to the next
    depth that 2**(k+1) divides.  The step adds the forest below each cut to all
    nodes between that cut and the one above it, which are the prefixes of any
    conversation that passes through the cut.
    """
    sums = [F.sum(x).alias(f"more_{x}") for x in ("n_leaves", "saved_tokens")]
    add = [(F.col(x) + F.coalesce(f"more_{x}", F.lit(0))).alias(x) for x in ("n_leaves", "saved_tokens")]
    parents = nodes.select(F.col("parent").alias("name")).distinct().withColumn("inner", F.lit(1))
    totals = staged(
        nodes.join(parents, "name", "left")
        .select("name", "parent", "conv_id", "depth", F.when(F.col("inner").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    )
    for k in range(sizes):
        cut = F.col("depth") - 1
        forests = totals.where((cut % (1 << k) == 0) & (F.shiftright(cut, k) % 2 == 1)).groupBy("parent").agg(F.min("conv_id").alias("conv_id"), F.min(cut).alias("cut"), *sums)
        above = forests.select("conv_id", F.explode(F.sequence(F.col("cut") - (1 << k) + 1, F.col("cut"))).alias("depth"), "more_n_leaves", "more_saved_tokens")
        grafts = above.join(prefixes, ["conv_id", "depth"]).groupBy("name").agg(*(F.sum(f"more_{x}").alias(f"more_{x}") for x in ("n_leaves", "saved_tokens")))
        totals = staged(totals.join(grafts, "name", "left").select("name", "parent", "conv_id", "depth", *add))
    whole = totals.where("depth = 1").groupBy(F.col("parent").alias("name")).agg(*sums)
    return totals.join(whole, "name", "left").select("name", *add)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from rows (name, first of the ids, ids) in order; a node's rows may span batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if name == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["name", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["name", "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """(name, ends_sha256): digest of the ids of the conversations that end at a node, for nodes with any.

    A digest reads its ids one after another.  They are first joined to long
    texts wherever they lie, so that the task of a node with very many
    conversations reads few rows and keeps none.
    """
    part = F.floor(F.col("conv_id") / IDS_TOGETHER)
    texts = (
        prefixes.where("depth = size").groupBy("name", part.alias("part"))
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    )
    return texts.repartition("name").sortWithinPartitions("name", "part").mapInArrow(_hash_ids, "name binary, ends_sha256 string")


def trie(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns.

    Takes (conv_id, size, at, turn_name, chars) as `with_shared_openings`
    returns it.  n_convs conversations start with the sequence, conv_id is the
    smallest of them, and parent_conv_id that of the sequence without its last turn.
    saved_tokens is what storing shared turns once saves, in characters; it and n_leaves cover the
    node's subtree.  ends_sha256 is the digest of the sorted ids of conversations that end here,
    joined by commas.  Without conversations there are no nodes.
    """
    turns = staged(turns)
    blocks = _blocks(turns)
    prefixes = _prefixes(turns, blocks)
    nodes = _nodes(turns, prefixes)
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    return (
        nodes.join(_totals(nodes, prefixes, len(blocks)), "name")
        .join(children, "name", "left")
        .join(_ends(prefixes), "name", "left")
        .join(nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
