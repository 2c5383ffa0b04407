"""Iterative set-based algorithms: acceptance under two unique keys and
connected components.  Each round is a handful of shuffles over the rows that
are still undecided; the lineage is cut with ``checkpoint()`` every round."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def accept_first_on_both(rows: DataFrame, id_col: str, key_a: str, key_b: str,
                         order: Sequence[str]) -> DataFrame:
    """Ids of rows accepted by the sequential rule "accept a row unless its
    ``key_a`` or its ``key_b`` equals that of a row accepted before it".

    Computed in rounds without a sequential scan: a row that comes first
    among the undecided rows on both keys is accepted (every earlier row that
    shares a key with it is already refused), and the undecided rows sharing a
    key with a newly accepted row are refused.  Each round accepts at least
    the earliest undecided row, so the loop ends; on real data almost every
    row is decided in the first round.  Returns a DataFrame of ``id_col``.
    """
    remaining = rows.select(id_col, key_a, key_b, *order)
    ordering = F.struct(*order, id_col)
    parts: list[DataFrame] = []
    while True:
        first_a = remaining.groupBy(key_a).agg(F.min_by(id_col, ordering).alias(id_col))
        first_b = remaining.groupBy(key_b).agg(F.min_by(id_col, ordering).alias(id_col))
        winners = first_a.select(id_col).join(first_b.select(id_col), id_col)
        won = remaining.join(winners, id_col, "left_semi")
        # Winners are first on both keys, so each key value appears in at most
        # one winner and these lookups cannot multiply rows.
        labeled = (remaining
                   .join(winners.withColumn("_won", F.lit(True)), id_col, "left")
                   .join(won.select(key_a).withColumn("_hit_a", F.lit(True)), key_a, "left")
                   .join(won.select(key_b).withColumn("_hit_b", F.lit(True)), key_b, "left"))
        state = (F.when(F.col("_won"), F.lit("accepted"))
                 .when(F.col("_hit_a") | F.col("_hit_b"), F.lit("refused")).otherwise(F.lit("open")))
        labeled = _cut(labeled.select(id_col, key_a, key_b, *order, state.alias("_state")))
        parts.append(labeled.where(F.col("_state") == "accepted").select(id_col))
        remaining = labeled.where(F.col("_state") == "open").drop("_state")
        if remaining.isEmpty():
            break
    accepted = parts[0]
    for p in parts[1:]:
        accepted = accepted.unionByName(p)
    return accepted


def connected_components(links: DataFrame, node: str, value: str) -> DataFrame:
    """Connected components of nodes that share a value.

    ``links`` holds (node, value) pairs; two nodes are linked when they carry
    an equal value.  Returns (node, component) where component is the smallest
    node id of the component.  Labels propagate through the values by grouped
    minimums (never by listing pairs of nodes), so a value shared by very many
    nodes costs one aggregate.  Each round also lets a node take its label's
    label (pointer jumping), so long chains need far fewer rounds than their
    length.
    """
    links = _cut(links.select(F.col(node).alias("n"), F.col(value).alias("v")).distinct())
    labels = _cut(links.select("n").distinct().withColumn("label", F.col("n")))
    while True:
        by_value = (links.join(labels, "n").groupBy("v").agg(F.min("label").alias("vl")))
        proposed = (links.join(by_value, "v").groupBy("n").agg(F.min("vl").alias("cand")))
        stepped = (labels.join(proposed, "n", "left")
                   .select("n", F.least("label", F.coalesce("cand", "label")).alias("label")))
        # Pointer jumping: a node also takes its label's label, which shortens
        # long chains much faster than one hop per round.
        lookup = stepped.select(F.col("n").alias("_via"), F.col("label").alias("_l2"))
        new_labels = (stepped.join(lookup, stepped["label"] == lookup["_via"], "left")
                      .select("n", F.least("label", F.coalesce("_l2", "label")).alias("label")))
        new_labels = _cut(new_labels)
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "n") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
