"""Dependent rounding by the pivotal method (Deville and Tillé 1998), as a reduction tree of column expressions.

An item's *mass* is its ``size`` times its inclusion probability. Each step pairs two items and randomly assigns one
of them as much of their combined mass as its size allows, with probabilities that preserve both expectations. One
item ends up selected (full mass) or rejected (zero mass), and the other carries the remainder forward. Mass is
conserved, so each group's total sampled size is fixed in advance, whereas independent draws would vary around it.

Each tree node reduces a bounded number of items and passes its one undecided item, the pivot, to the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import DEFAULT_SEED, deterministic_uniform
from tablewright.runtime import checkpoint

FAN_IN = 256


def pivotal_sample(
    items: DataFrame, seed: int = DEFAULT_SEED, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the ``id`` of each sampled item.

    ``items`` must have a unique long ``id``, a positive ``size``, an inclusion probability ``chance``, a nullable
    ``group``, and ``n_items``, an upper bound on the group's item count. A group's last undecided item is rounded to
    the nearest outcome, so the total sampled size is within half that item's size of the group's mass. All other steps
    preserve the inclusion probabilities exactly. A node holds ``fan_in`` items on average, regardless of group size.
    """
    if fan_in < 2:
        raise ValueError("A node needs room for two items.")
    size = F.col("size").cast("double")
    pending = items.select(
        "group",
        "n_items",
        "id",
        size.alias("size"),
        (size * F.col("chance")).alias("mass"),
    )
    max_group_size = items.agg(F.max("n_items")).first()[0] or 0
    selected, subtree_size = [], 1
    while subtree_size < max_group_size:
        subtree_size *= fan_in
        nodes = checkpoint(_reduce_tree_level(pending, subtree_size, seed))
        selected.append(nodes.select(F.explode("taken").alias("id")))
        pending = nodes.select("group", "n_items", "pivot.*")
    return reduce(
        DataFrame.union,
        selected,
        pending.filter(2 * F.col("mass") >= F.col("size")).select("id"),
    )


def _reduce_tree_level(pending: DataFrame, subtree_size: int, seed: int) -> DataFrame:
    """Reduce one tree level, returning each node's selected ids (``taken``) and its undecided ``pivot``."""
    node_draw, order_draw, outcome_draw = (
        deterministic_uniform("id", f"{salt} {subtree_size}", seed)
        for salt in ("node", "turn", "luck")
    )
    entry = F.struct(
        order_draw.alias("turn"),
        F.struct("id", "size", "mass").alias("item"),
        outcome_draw.alias("luck"),
    )
    assigned = pending.withColumn(
        "node", F.floor(node_draw * F.ceil(F.col("n_items") / subtree_size))
    )
    queues = assigned.groupBy("group", "n_items", "node").agg(
        F.sort_array(F.collect_list(entry)).alias("queue")
    )
    initial_state = _build_sampling_state(
        F.col("queue")[0]["item"], F.array().cast("array<long>")
    )
    final_state = F.aggregate(
        F.slice("queue", 2, F.size("queue")), initial_state, _pivotal_step
    )
    return queues.select("group", "n_items", F.inline(F.array(final_state)))


def _pivotal_step(standing: Column, entry: Column) -> Column:
    pivot, other = standing["pivot"], entry["item"]
    total_mass = pivot["mass"] + other["mass"]

    def transfer_mass(winner: Column, loser: Column) -> Column:
        selected_ids = F.array_append(standing["taken"], winner["id"])
        winner_selected = _build_sampling_state(
            loser.withField("mass", total_mass - winner["size"]), selected_ids
        )
        loser_rejected = _build_sampling_state(
            winner.withField("mass", total_mass), standing["taken"]
        )
        return F.when(total_mass >= winner["size"], winner_selected).otherwise(
            loser_rejected
        )

    max_mass = F.least(pivot["size"], total_mass)
    min_mass = F.greatest(total_mass - other["size"], F.lit(0.0))
    pivot_wins = entry["luck"] * (max_mass - min_mass) < pivot["mass"] - min_mass
    return F.when(pivot_wins, transfer_mass(pivot, other)).otherwise(
        transfer_mass(other, pivot)
    )


def _build_sampling_state(pivot: Column, selected_ids: Column) -> Column:
    return F.struct(pivot.alias("pivot"), selected_ids.alias("taken"))
