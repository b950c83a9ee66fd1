"""Set similarity self-join using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

The join runs in four steps:

1. Deduplicate identical sets to one representative owner, so each distinct set is searched once.
2. Generate candidate pairs from each set's rarest elements, since two similar sets must share one of them.
3. Prune most candidates with size and bit signature bounds, then compute the exact overlap of the rest.
4. Expand each matching pair of sets into the pairs of their owners.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallymill.operators.aggregates import count_by_key
from tallymill.operators.joins import Dimension, join_dimension, many_to_many_join
from tallymill.operators.skew import apply_by_key
from tallymill.operators.windows import with_row_number
from tallymill.session import shuffles_sized_for, estimate_task_count
from tallymill.sources.scratch import materialize

_SIGNATURE_COLUMNS = [f"bits_{word_index}" for word_index in range(4)]
_SUMMARY_COLUMNS = ["size", *_SIGNATURE_COLUMNS]


def find_similar_sets(
    members: DataFrame,
    owner_col: str,
    element_col: str,
    min_jaccard: float,
    min_size: int = 1,
) -> DataFrame:
    """Return all owner pairs ``first`` < ``second`` whose sets have a Jaccard similarity of at least ``min_jaccard``.

    ``n_common`` and ``jaccard`` are exact and there are no false negatives. Owners with fewer than ``min_size``
    distinct elements are excluded.
    """
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    members = members.select(
        col(owner_col).alias("owner"), col(element_col).alias("element")
    )
    spark = members.sparkSession
    n_members = members.count()
    with shuffles_sized_for(spark, n_members):
        # Partition by owner so that each owner's summary is fully aggregated before it is shuffled.
        members = materialize(
            apply_by_key(
                members,
                "owner",
                estimate_task_count(spark, n_members),
                lambda df: df.distinct(),
            )
        )
        owners = members.groupBy("owner").agg(
            F.count("*").alias("size"), *_signature_columns(), _set_digest()
        )
        owners = materialize(owners.filter(col("size") >= min_size))
        distinct_sets = Dimension.of(
            owners.groupBy("digest", *_SUMMARY_COLUMNS).agg(
                F.min("owner").alias("owner"), F.count("*").alias("n_copies")
            )
        )

        ranked = _rank_elements_by_frequency(members, distinct_sets)
        # A set's prefix holds enough of its rarest elements that any similar set must contain one of them.
        prefixes = ranked.filter(
            _meets_threshold(col("n_left"), threshold, col("size"))
        )
        candidates = materialize(_generate_candidate_pairs(prefixes, threshold))
        self_pairs = distinct_sets.rows.filter(col("n_copies") > 1).select(
            "digest", "digest", "size", lit(1.0)
        )
        pairs = materialize(
            _verify_candidate_pairs(
                candidates, ranked.select("owner", "element"), threshold
            ).union(self_pairs)
        )
    return _expand_to_owner_pairs(pairs, owners)


def _rank_elements_by_frequency(
    members: DataFrame, distinct_sets: Dimension
) -> DataFrame:
    """Rank the elements of each distinct set. In rarest-first order, ``n_left`` counts an element and those after it.

    A set's digest and signature are wider than its element rows, so they are joined only after the shuffle.
    """
    with_frequency = join_dimension(
        members, count_by_key(members, "element", "n_owners"), "element"
    )
    ranked = with_row_number(
        materialize(with_frequency), "owner", [-col("n_owners"), "element"], "n_left"
    )
    return materialize(
        join_dimension(ranked.drop("n_owners"), distinct_sets, "owner", sampled=members)
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``small``, ``large``) set pairs that pass the prefix, signature and positional filters.

    The overlap of two sets is at most the ``n_left`` of the first element they share.
    """
    min_overlap_ratio = threshold / (1 + threshold)
    set_metadata = struct("owner", "digest", "n_left", *_SUMMARY_COLUMNS)
    short_prefixes = prefixes.filter(
        _meets_threshold(col("n_left"), 2 * min_overlap_ratio, col("size"))
    )
    prefix_matches = many_to_many_join(
        prefixes.select("element", set_metadata.alias("large")),
        short_prefixes.select("element", set_metadata.alias("small")),
        "element",
    )
    small, large = col("small"), col("large")
    total_size = small["size"] + large["size"]
    hamming_distance = sum(
        bit_count(small[name].bitwiseXOR(large[name])) for name in _SIGNATURE_COLUMNS
    )
    is_candidate = (
        _meets_threshold(
            total_size - hamming_distance, 2 * min_overlap_ratio, total_size
        )
        & _meets_threshold(
            least(small["n_left"], large["n_left"]), min_overlap_ratio, total_size
        )
        & (
            struct(small["size"], small["owner"])
            < struct(large["size"], large["owner"])
        )
    )
    pair_columns = [
        col(side).dropFields("n_left", *_SIGNATURE_COLUMNS).alias(side)
        for side in ("small", "large")
    ]
    return prefix_matches.filter(is_candidate).select(*pair_columns).distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the digests of the candidates that meet ``threshold``, with their exact ``n_common`` and ``jaccard``."""
    candidate_owners = candidates.select(
        explode(array("small.owner", "large.owner")).alias("owner")
    ).distinct()
    members = materialize(
        join_dimension(members, candidate_owners, "owner", "left_semi")
    )
    small_elements = many_to_many_join(
        candidates.withColumn("owner", col("small.owner")), members, "owner"
    )
    common_elements = small_elements.withColumn("owner", col("large.owner")).join(
        members, ["owner", "element"], "left_semi"
    )
    n_common = col("n_common")
    union_size = col("small.size") + col("large.size") - n_common
    return (
        count_by_key(common_elements, ["small", "large"], "n_common")
        .filter(_meets_threshold(n_common, threshold, union_size))
        .select("small.digest", "large.digest", n_common, n_common / union_size)
        .toDF("small", "large", "n_common", "jaccard")
    )


def _expand_to_owner_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs. A set paired with itself yields the pairs of owners that share it."""
    owners = owners.select("digest", "owner")
    pairs = materialize(many_to_many_join(pairs, owners.toDF("small", "one"), "small"))
    pairs = many_to_many_join(pairs, owners.toDF("large", "other"), "large")
    return pairs.filter(
        (col("small") != col("large")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("first"),
        greatest("one", "other").alias("second"),
        "n_common",
        "jaccard",
    )


def _set_digest() -> Column:
    """Return an aggregate for an order-independent 128-bit hash of a set."""
    halves = [
        bit_xor(xxhash64(lit(half), "element")).alias(half) for half in ("high", "low")
    ]
    return struct(*halves).alias("digest")


def _signature_columns() -> list[Column]:
    """Return the aggregates for a set's bit signature, in which every element flips one bit.

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    word_index = pmod(F.hash("element"), lit(len(_SIGNATURE_COLUMNS)))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(xxhash64("element"), lit(64)).cast("int")
    )
    return [
        bit_xor(when(word_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_SIGNATURE_COLUMNS)
    ]


def _meets_threshold(count: Column, ratio: Fraction, total: Column) -> Column:
    """Check ``count >= ratio * total`` in integer arithmetic, so that a pair exactly on the threshold is kept."""
    return count * ratio.denominator >= total * ratio.numerator
