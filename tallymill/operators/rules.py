"""Association rule mining for itemsets of up to three items. All counts are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    col,
    count_distinct,
    explode,
    get,
    sort_array,
    struct,
)

from tallymill.operators.aggregates import count_by_key
from tallymill.operators.cooccurrence import frequent_pairs, with_item_values
from tallymill.operators.joins import Dimension, join_dimension
from tallymill.operators.windows import collect_ordered_blocks
from tallymill.session import get_shuffle_partitions, get_tile_size
from tallymill.sources.scratch import materialize

# Page size for splitting item lists, as a multiple of the session's tile size.
_PAGE_FACTOR = 2


def mine_association_rules(
    members: DataFrame,
    group_col: str,
    item_col: str,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Mine rules from one or two antecedent ``if_items`` to a ``then_item``, with ``n_common``, confidence and lift.

    ``members`` must be materialized, with one row per group and item. ``min_support`` is a number of groups.
    """
    item_counts = Dimension.of(count_by_key(members, item_col, "n"))
    pairs = materialize(
        with_item_values(
            frequent_pairs(members, group_col, item_col, min_support), item_counts, "n"
        )
    )
    pair_itemsets = pairs.select(array("item", "other").alias("items"), "n_common")
    itemsets = materialize(
        pair_itemsets.unionByName(
            find_frequent_triples(members, group_col, item_col, pairs, min_support)
        )
    )

    rules = itemsets.withColumn("then_item", explode("items"))
    rules = rules.withColumn("if_items", array_remove("items", col("then_item")))
    antecedents = (
        item_counts.rows.select(array(item_col), "n")
        .union(pair_itemsets)
        .toDF("if_items", "n_if")
    )
    rules = join_dimension(rules, antecedents, "if_items").withColumn(
        "confidence", col("n_common") / col("n_if")
    )
    rules = rules.filter(col("confidence") >= min_confidence)
    rules = join_dimension(
        rules, item_counts.renamed("then_item", "n_then"), "then_item"
    )
    n_groups = members.agg(count_distinct(group_col)).scalar()
    lift = col("confidence") / (col("n_then") / n_groups)
    return rules.select(
        "if_items", "then_item", "n_common", "confidence", lift.alias("lift")
    )


def find_frequent_triples(
    members: DataFrame,
    group_col: str,
    item_col: str,
    pairs: DataFrame,
    min_support: int,
) -> DataFrame:
    """Return the triples, as sorted ``items`` arrays, that co-occur in ``n_common`` >= ``min_support`` groups.

    ``pairs`` are the frequent pairs, with each item's group count as ``n_item`` and ``n_other``.
    Each triple is found once, from two frequently co-occurring pairs that share its rarest item (the lead).
    An item present in nearly every group is never the lead, so it does not inflate the number of candidates.
    """
    by_frequency = sort_array(
        array(
            *[
                struct(col(f"n_{side}").alias("n"), col(side).alias("id"))
                for side in ("item", "other")
            ]
        )
    )["id"]
    ordered_pairs = pairs.select(
        by_frequency[0].alias("lead"), by_frequency[1].alias("partner")
    )
    group_pairs = _find_frequent_pairs_per_group(
        members.select(col(group_col).alias("group"), col(item_col).alias("partner")),
        ordered_pairs,
    )
    triples = frequent_pairs(
        materialize(group_pairs),
        struct("group", "lead"),
        struct("lead", "partner"),
        min_support,
    )
    items = sort_array(array("item.lead", "item.partner", "other.partner"))
    return triples.select(items.alias("items"), "n_common")


def _find_frequent_pairs_per_group(
    members: DataFrame, ordered_pairs: DataFrame
) -> DataFrame:
    """Return (``group``, ``lead``, ``partner``) for each frequent pair contained in a group.

    Each lead's partner list is intersected with the group's item list, so infrequent pairs never produce rows.
    """
    page_size = _PAGE_FACTOR * get_tile_size(members.sparkSession)
    paired_items = ordered_pairs.select(
        explode(array("lead", "partner")).alias("partner")
    ).distinct()
    group_items = collect_ordered_blocks(
        join_dimension(members, paired_items, "partner", "left_semi"),
        "group",
        ["partner"],
        page_size,
    )
    group_items = materialize(
        group_items.select("group", col("items.partner").alias("owned"))
    )
    partners = collect_ordered_blocks(
        ordered_pairs, "lead", ["partner"], page_size
    ).select("lead", col("items.partner").alias("partners"))

    page_pairs = group_items.join(
        group_items.toDF("group", "leads").hint("merge"), "group"
    )
    page_pairs = page_pairs.repartition(
        get_shuffle_partitions(members.sparkSession),
        "group",
        get("leads", 0),
        get("owned", 0),
    )
    leads = page_pairs.select("group", "owned", explode("leads").alias("lead"))
    candidates = join_dimension(
        leads, partners, "lead", sampled=members.toDF("group", "lead")
    )
    return candidates.select(
        "group", "lead", explode(array_intersect("partners", "owned")).alias("partner")
    )
