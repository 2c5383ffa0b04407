"""Which turns conversations share: a prefix trie over their turns.

Conversations that begin alike share the trie's upper nodes.  The trie is built
as a burst trie.  A container holds what is left of the conversations below one
head, a node that is already settled.  A container with too many turns is burst:
the turns that all of it shares become the next head, and the conversations are
dealt to one container per turn that follows.  The other containers fit into
memory; each is sorted and swept into nodes by one task.

Turns are compared by 128-bit ids of role and text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from orderpulse.llm.shared import written

#: Turns that a container of more than one conversation may hold.
CONTAINER = 1 << 17
#: Bytes of a turn's id.
ID = 16

CONTAINER_KEY = ["head_id", "head_depth", "next_turn"]
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, end_id long"


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, turns (the ids of its turns in order,
    joined) and words (the number of words of each turn)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("part"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        "conv_id", F.unhex(F.array_join("parts.id", "")).alias("turns"), F.col("parts.words").alias("words"))


def shared_turns(low: bytes, high: bytes) -> int:
    """How many turns two conversations begin with alike."""
    return len(os.path.commonprefix([low, high])) // ID


def burst(distinct: DataFrame, container: int) -> tuple[DataFrame, DataFrame]:
    """Deal distinct conversations to containers of at most ``container`` turns.

    Returns the conversations with the key of their container, and the heads:
    conv_id and depth of the head's node, the head above it, the words of the
    turns between the two, its number of conversations, and ``path``, all heads
    from the root to itself.
    """
    def following(depth: str) -> Column:
        """The turn behind the first ``depth`` turns; null where the conversation ends there."""
        return F.expr(f"nullif(substring(turns, {ID} * {depth} + 1, {ID}), X'')")

    common = F.udf(lambda low, high: shared_turns(bytes(low), bytes(high)), IntegerType())
    smallest, total = distinct.agg(F.min("conv_id"), F.sum("n_convs")).first()
    path = F.array(F.struct(F.lit(smallest).cast("long").alias("conv_id"), F.lit(0).alias("depth")))
    heads = written(distinct.sparkSession.range(0 if smallest is None else 1).select(
        F.lit(smallest).cast("long").alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("above_id"),
        F.lit(-1).alias("above_depth"), F.array().cast("array<int>").alias("words"),
        F.lit(total).cast("long").alias("n_convs"), path.alias("path")), "trie-heads")
    dealt = written(distinct.select("*", F.lit(smallest).cast("long").alias("head_id"), F.lit(0).alias("head_depth"),
                                    path.alias("path"), following("0").alias("next_turn")), "trie-containers")
    while True:
        size = F.sum(F.size("words") - F.col("head_depth"))
        full = dealt.groupBy(*CONTAINER_KEY).agg(size.alias("size"), F.count(F.lit(1)).alias("n")) \
            .where((F.col("size") > container) & (F.col("n") > 1)).select(*CONTAINER_KEY)
        first = F.struct("turns", "words")
        new = dealt.join(full, CONTAINER_KEY, "left_semi").groupBy(*CONTAINER_KEY) \
            .agg(F.min(first).alias("low"), F.max("turns").alias("high"), F.min("conv_id").alias("conv_id"),
                 F.sum("n_convs").alias("n_convs"), F.any_value("path").alias("path")) \
            .withColumn("depth", common("low.turns", "high"))
        new = written(new.select(
            *CONTAINER_KEY, "conv_id", "depth", "n_convs",
            F.slice("low.words", F.col("head_depth") + 1, F.col("depth") - F.col("head_depth")).alias("words"),
            F.concat("path", F.array(F.struct("conv_id", "depth"))).alias("path")), "trie-heads")
        if new.isEmpty():
            return dealt, heads
        heads = heads.unionByName(new.drop("next_turn").withColumnsRenamed(
            {"head_id": "above_id", "head_depth": "above_depth"}))
        below = new.select(*CONTAINER_KEY, F.col("conv_id").alias("new_id"), F.col("depth").alias("new_depth"),
                           F.col("path").alias("new_path"))
        moved = dealt.join(below, CONTAINER_KEY, "left")
        dealt = written(moved.select(
            "conv_id", "turns", "words", "n_convs", F.coalesce("new_id", "head_id").alias("head_id"),
            F.coalesce("new_depth", "head_depth").alias("head_depth"), F.coalesce("new_path", "path").alias("path"))
            .withColumn("next_turn", following("head_depth")), "trie-containers")


class Sweep:
    """The nodes of one container, from its conversations in sorted order."""

    def __init__(self, head_id: int, head_depth: int):
        self.head_id, self.head_depth, self.last = head_id, head_depth, b""
        self.open: list[int] = []  # the nodes on the way to the last conversation
        self.above, self.depth, self.words, self.first, self.convs, self.ends = [], [], [], [], [], []

    def add(self, conv_id: int, turns: bytes, words: list[int], n_convs: int) -> None:
        shared = shared_turns(self.last, turns) - self.head_depth
        del self.open[max(shared, 0):]
        for depth in range(self.head_depth + len(self.open), len(words)):
            self.above.append(self.open[-1] if self.open else -1)
            self.open.append(len(self.depth))
            self.depth.append(depth + 1)
            self.words.append(words[depth])
            self.first.append(conv_id)
            self.convs.append(0)
            self.ends.append(None)
        if self.open:  # a conversation that ends at the head adds no node
            self.convs[self.open[-1]] = n_convs
            self.ends[self.open[-1]] = conv_id
        self.last = turns

    def nodes(self) -> Iterator[tuple]:
        """A row per node; sums are carried from each node to the one above it."""
        n = len(self.depth)
        children, leaves, saved = [0] * n, [0] * n, [0] * n
        for i in range(n - 1, -1, -1):
            saved[i] += (self.convs[i] - 1) * self.words[i]
            leaves[i] = leaves[i] or 1
            a = self.above[i]
            if a >= 0:
                self.first[a] = min(self.first[a], self.first[i])
                self.convs[a] += self.convs[i]
                children[a] += 1
                leaves[a] += leaves[i]
                saved[a] += saved[i]
        for i, a in enumerate(self.above):
            yield (self.first[i], self.depth[i], self.first[a] if a >= 0 else self.head_id, self.convs[i],
                   children[i], leaves[i], saved[i], self.ends[i], a < 0)


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all containers of a task, whose rows come sorted by container and turns."""
    names = [part.split()[0] for part in NODE.split(", ")] + ["below_head"]
    key, sweep, rows = None, None, []

    def batch() -> pa.RecordBatch:
        arrays = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:-1]]
        return pa.RecordBatch.from_arrays(arrays + [pa.array([r[-1] for r in rows])], names)

    for given in batches:
        for head_id, head_depth, turn, conv_id, turns, words, n_convs in zip(*(c.to_pylist() for c in given.columns)):
            if key != (head_id, head_depth, turn):
                rows += sweep.nodes() if sweep else ()
                if len(rows) > 20_000:
                    yield batch()
                    rows = []
                key, sweep = (head_id, head_depth, turn), Sweep(head_id, head_depth)
            sweep.add(conv_id, turns, words, n_convs)
    rows += sweep.nodes() if sweep else ()
    if rows:
        yield batch()


def _head_nodes(heads: DataFrame, tops: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes of the heads and of the single turns that lead to them, with the
    sums of everything below."""
    below = tops.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).cast("int").alias("depth")) \
        .agg(F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    own = F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a + w) * (F.col("n_convs") - 1)
    sums = heads.join(below, ["conv_id", "depth"], "left").select(
        F.posexplode("path").alias("at", "head"), F.size("path").alias("size"), "children", "leaves",
        (F.coalesce("saved", F.lit(0)) + own).alias("saved"))
    child = F.when(F.col("at") == F.col("size") - 1, F.coalesce("children", F.lit(0))) \
        .when(F.col("at") == F.col("size") - 2, 1).otherwise(0)
    sums = sums.groupBy("head.conv_id", "head.depth").agg(
        F.sum(child).alias("n_children"), F.sum(F.coalesce("leaves", F.lit(0))).alias("n_leaves"), F.sum("saved").alias("saved"))
    # A head's way down from the head above: one node per turn, the last one being the head.
    steps = F.sequence(F.col("above_depth") + 1, F.col("depth"))
    before = F.aggregate(F.slice("words", 1, F.col("step") - F.col("above_depth") - 1),
                         F.lit(0).cast("long"), lambda a, w: a + w)
    return heads.join(sums, ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left").withColumn("step", F.explode(steps)).select(
        "conv_id", F.col("step").cast("long").alias("depth"),
        F.when(F.col("step") == F.col("above_depth") + 1, F.col("above_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(F.col("step") == F.col("depth"), F.col("n_children")).otherwise(1).alias("n_children"),
        # Everything may end at the root, which then is a leaf itself.
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved") - before * (F.col("n_convs") - 1)).alias("saved_tokens"),
        F.when(F.col("step") == F.col("depth"), F.col("end_id")).alias("end_id"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                container: int = CONTAINER) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, and where each of them ends.

    ``turns`` has the columns conv_id, turn (a number; null comes first), role and
    text; null roles and texts count as empty, turns with equal numbers are
    ordered by role and id, and rows that repeat are turns of their own.
    ``conversations`` may name further conv_ids, which have no turns.  Rows
    without a conv_id are left out.

    Returns two frames.  Nodes, one per distinct beginning, the empty one
    included: conv_id (the smallest conversation that begins so) and depth, which
    identify the node; parent_conv_id; n_convs (conversations that begin so);
    n_children; n_leaves (childless nodes from here down) and saved_tokens (words
    that need not be processed again if each node from here down is processed once
    instead of once per conversation) and end_id (the smallest conversation that
    ends here, or null).  Ends, one per conversation: member, and end_id, the
    smallest conversation equal to it.  Without conversations both are empty.

    A conversation is held as one row of 20 bytes per turn; a group of
    conversations of any size is not.
    """
    named = turns.where("conv_id is not null")
    more = None if conversations is None else conversations.where("conv_id is not null")
    every = written(sequences(named, more), "turn-sequences")
    distinct = written(every.groupBy("turns", "words").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "distinct-sequences")
    dealt, heads = burst(distinct, container)
    order = [*CONTAINER_KEY, "turns"]
    swept = dealt.select(*CONTAINER_KEY, "conv_id", "turns", "words", "n_convs") \
        .repartition(*CONTAINER_KEY).sortWithinPartitions(*order).mapInArrow(_swept, NODE + ", below_head boolean")
    swept = written(swept, "trie-nodes")
    at_heads = dealt.where("next_turn is null").select(
        F.col("head_id").alias("conv_id"), F.col("head_depth").alias("depth"), F.col("conv_id").alias("end_id"))
    nodes = swept.drop("below_head").unionByName(_head_nodes(heads, swept.where("below_head"), at_heads))
    same = distinct.select("turns", F.col("conv_id").alias("end_id"))
    return nodes, every.join(same, "turns").select(F.col("conv_id").alias("member"), "end_id")


def end_digests(ends: DataFrame) -> DataFrame:
    """For every group of equal conversations (end_id): the SHA-256 of their ids in
    ascending order, joined by commas, to compare tries without their members.

    The ids stream through one task per group in sorted order and are never held
    together, since such a digest cannot be put together from parts.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["end_id", "ends_sha256"])

        last, running, found = None, None, []
        for batch in batches:
            for end_id, member in zip(*(c.to_pylist() for c in batch.columns)):
                if end_id == last:
                    running.update(b",%d" % member)
                    continue
                if running:
                    found.append((last, running.hexdigest()))
                last, running = end_id, hashlib.sha256(b"%d" % member)
            if len(found) > 10_000:
                yield rows(found)
                found = []
        if running:
            yield rows(found + [(last, running.hexdigest())])

    return ends.select("end_id", "member").repartition("end_id").sortWithinPartitions("end_id", "member") \
        .mapInArrow(digest, "end_id long, ends_sha256 string")
