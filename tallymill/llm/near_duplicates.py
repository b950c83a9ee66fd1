"""Near-duplicate clustering: SetSketch LSH banding, likelihood-based screening and exact verification.

Shingle sets that match on a band of registers share a bucket. Every pair of sets in a bucket is either
connected or compared, without ever exploding a bucket into all of its pairs:

1. Deduplicate identical sets and skip those that share no bucket.
2. Assign each remaining set to the most frequent leader across its buckets. Split each leader's followers into
   cells of bounded size and verify each cell. This labels a near-duplicate cluster of any size in one pass.
3. Split buckets that still have multiple labels into tiles, and compare the sketches of sets outside the most
   frequent label with all others. A set with a candidate match in another cell is sent there as a guest for
   verification. The cost per bucket is its minority-label sets times its members, spread across all tasks.
4. Compute connected components from the verified edges, of which there is at most one per set and cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tallymill.llm.frames import (
    Workspace,
    with_arrow_columns,
    explode_split_ids,
    map_groups,
    num_splits,
    materialize,
    sanitize_text,
)
from tallymill.llm.resemblance import (
    LABEL_SCHEMA,
    SKETCH_SCHEMA,
    CELL_ASSIGNMENT_SCHEMA,
    JaccardMatcher,
)
from tallymill.llm.setsketch import N_REGISTERS, REGISTER_TYPE, registers_per_band
from tallymill.operators.components import connected_components
from tallymill.session import get_tile_size

_SHINGLES_PER_SEAT = 1024


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (``doc_id``, ``n_shingles``, ``component_id``, ``kept``) for each row of ``docs``. Ids must be integers.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text is represented by its distinct shingles of
    ``shingle_words`` words, or by a single shingle if it is shorter. Texts match if the Jaccard similarity of
    their shingle sets is at least ``threshold``. Banding and screening each have a false negative rate below
    ``miss_rate`` at the threshold, and far lower for more similar pairs. ``component_id`` is the smallest id in
    the connected component, and that document is marked ``kept``.

    Null texts and texts without words match nothing, and text length is unlimited. Rows with the same id are one
    document that can match through any of their texts, and each gets an output row. A row with a null id matches
    nothing and is kept, with a null component. Other columns are ignored; empty input returns no rows.
    """
    rule = JaccardMatcher(threshold, shingle_words, miss_rate)
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.save(
            with_arrow_columns(texts, col("text"), SKETCH_SCHEMA, rule.sketch).drop(
                "text"
            )
        )
        distinct_sets = workspace.save(_deduplicate_sets(sketches))
        members = _bucket_members(
            distinct_sets, registers_per_band(threshold, miss_rate), workspace
        )
        candidates = _assign_cells(distinct_sets, members, workspace).join(
            texts, ["doc_id", "text_hash"]
        )
        candidates = workspace.save(
            candidates.dropDuplicates(["doc_id", "text_hash"]).drop("text_hash")
        )

        labels = workspace.save(_label_followers(candidates, rule))
        assignments = workspace.save(
            _find_cross_label_candidates(members, labels, candidates, rule, workspace)
        )
        canonical_docs = distinct_sets.filter(col("n_copies") > 1).select(
            "fingerprint", col("doc_id").alias("label")
        )
        exact_edges = (
            sketches.join(canonical_docs, "fingerprint")
            .select("doc_id", "label")
            .dropna()
        )
        edges = (
            labels.select("doc_id", "label")
            .union(_verify_candidates(assignments, candidates, rule, workspace))
            .union(exact_edges)
        )

        roots = connected_components(edges, "doc_id", "label").toDF("doc_id", "root")
        component_cols = [
            coalesce("root", "doc_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        ]
        return materialize(
            sketches.join(roots, "doc_id", "left").select(
                "doc_id", "n_shingles", *component_cols
            ),
            "duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows of ``docs`` that ``find_near_duplicates`` keeps, deduplicated on id and text."""
    clusters = find_near_duplicates(
        docs, threshold, shingle_words, id_col=id_col, text_col=text_col
    )
    doc_status = clusters.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicate_ids = materialize(
        doc_status.filter(~col("kept") | (col("n_rows") > 1)).drop("n_rows"),
        "duplicate-ids",
    )

    key_cols = col(id_col).alias("id"), xxhash64(sanitize_text(text_col)).alias(
        "text_hash"
    )
    keyed_docs = docs.select(struct("*").alias("row"), *key_cols)
    join_condition = col("id").eqNullSafe(col("doc_id"))
    deduplicated = keyed_docs.join(duplicate_ids, join_condition, "left_anti")
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(repeated_ids, join_condition, "left_semi").dropDuplicates(
                ["id", "text_hash"]
            )
        )
    return deduplicated.select("row.*")


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a ``node`` id and the lowest-id document that has the set."""
    first_doc = F.min(struct("doc_id", "text_hash", "n_shingles", "registers")).alias(
        "first"
    )
    return (
        sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(first_doc, count("*").alias("n_copies"))
        .select(
            monotonically_increasing_id().alias("node"),
            "fingerprint",
            "n_copies",
            "first.*",
        )
    )


def _bucket_members(
    distinct_sets: DataFrame, band_width: int, workspace: Workspace
) -> DataFrame:
    """Return (``bucket``, ``node``) for all shared buckets, plus ``company``, the total size of the node's buckets."""
    band_bytes = band_width * REGISTER_TYPE.itemsize
    band_starts = range(1, N_REGISTERS // band_width * band_bytes, band_bytes)
    band_hashes = array(
        *[
            xxhash64(lit(start), substring("registers", start, band_bytes))
            for start in band_starts
        ]
    )
    entries = distinct_sets.select(explode(band_hashes).alias("bucket"), "node")
    shared_buckets = workspace.save(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    return workspace.save(
        entries.join(shared_buckets, "bucket").select(
            "bucket", "node", total_bucket_size.alias("company")
        )
    )


def _assign_cells(
    distinct_sets: DataFrame, members: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign a ``leader`` and a ``cell`` to each set that shares a bucket.

    A bucket's leader is the member with the largest total bucket size, the most central in a near-duplicate cluster.
    """
    bucket_leader = max_by("node", "company").alias("leader")
    leader_votes = members.join(
        workspace.save(members.groupBy("bucket").agg(bucket_leader)), "bucket"
    )
    leaders = leader_votes.groupBy("node").agg(
        mode("leader", deterministic=True).alias("leader")
    )
    followers = workspace.save(
        distinct_sets.drop("fingerprint", "n_copies").join(leaders, "node")
    )
    oversized_groups = workspace.save(
        followers.groupBy("leader")
        .agg(_n_cells(distinct_sets).alias("n_cells"))
        .filter(col("n_cells") > 1)
    )
    cell_key = xxhash64("leader", pmod(xxhash64("node"), coalesce("n_cells", lit(1))))
    return (
        followers.join(oversized_groups, "leader", "left")
        .withColumn("cell", cell_key)
        .drop("n_cells")
    )


def _n_cells(rows: DataFrame) -> Column:
    """Build an aggregate for a group's cell count, at ``get_tile_size`` slots per cell. Long texts use several slots."""
    n_slots = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_SEAT))
    return least(
        num_splits(n_slots, get_tile_size(rows.sparkSession)), count("*").cast("int")
    )


def _label_followers(candidates: DataFrame, rule: JaccardMatcher) -> DataFrame:
    """Return (``node``, ``doc_id``, ``label``). Each leader is replicated to all its cells so they share its label."""
    leader_cells = candidates.select(
        col("leader").alias("node"), col("cell").alias("visited")
    ).distinct()
    leader_replicas = candidates.join(leader_cells, "node").filter(
        col("cell") != col("visited")
    )
    leader_replicas = leader_replicas.withColumns(
        {"cell": col("visited"), "leads": lit(True), "is_guest": lit(True)}
    )
    cell_members = candidates.withColumns(
        {"leads": col("node") == col("leader"), "is_guest": lit(False)}
    )
    labelled = map_groups(
        cell_members.unionByName(leader_replicas.drop("visited")),
        "cell",
        LABEL_SCHEMA,
        rule.link_around_leaders,
    )
    return labelled.filter(~col("is_guest")).drop("is_guest")


def _find_cross_label_candidates(
    members: DataFrame,
    labels: DataFrame,
    candidates: DataFrame,
    rule: JaccardMatcher,
    workspace: Workspace,
) -> DataFrame:
    """Return distinct ``CELL_ASSIGNMENT_SCHEMA`` rows for likely matches that share a bucket but not a label."""
    tile_size = get_tile_size(members.sparkSession)
    label_counts = members.join(labels, "node").groupBy("bucket", "label").count()
    bucket_stats = label_counts.groupBy("bucket").agg(
        count("*").alias("n_labels"),
        max_by("label", "count").alias("commonest"),
        num_splits(F.sum("count"), tile_size).alias("n_columns"),
        num_splits(F.sum("count") - F.max("count"), tile_size).alias("n_rows"),
    )
    sketches = candidates.select("node", "cell", "n_shingles", "registers").join(
        labels.drop("doc_id"), "node"
    )
    rows = members.join(
        workspace.save(bucket_stats.filter(col("n_labels") > 1)), "bucket"
    ).join(sketches, "node")
    rows = rows.withColumn("is_outsider", col("label") != col("commonest"))

    def assign_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, is_guest: bool
    ) -> DataFrame:
        replicated = df.withColumn(
            hash_axis, pmod(F.hash("node"), f"n_{hash_axis}s")
        ).withColumn(replicate_axis, explode_split_ids(f"n_{replicate_axis}s"))
        tile_key = xxhash64("bucket", "row", "column").alias("tile")
        return replicated.select(
            tile_key, *sketches.columns, "is_outsider", lit(is_guest).alias("is_guest")
        )

    tiles = assign_tiles(rows, "column", "row", False).union(
        assign_tiles(rows.filter("is_outsider"), "row", "column", True)
    )
    return map_groups(tiles, "tile", CELL_ASSIGNMENT_SCHEMA, rule.screen).distinct()


def _verify_candidates(
    assignments: DataFrame,
    candidates: DataFrame,
    rule: JaccardMatcher,
    workspace: Workspace,
) -> DataFrame:
    """Return verified edges (``doc_id``, ``label``) from cells with guest rows. Cells with many guests are salted."""
    salt_counts = workspace.save(
        assignments.filter("is_guest")
        .groupBy("cell")
        .agg(_n_cells(assignments).alias("n_sittings"))
    )
    node_salt = array(pmod(F.hash("node"), "n_sittings"))
    all_salts = sequence(lit(0), col("n_sittings") - 1)
    salted = (
        assignments.join(salt_counts, "cell")
        .withColumn(
            "sitting", explode(when(col("is_guest"), node_salt).otherwise(all_salts))
        )
        .select(xxhash64("cell", "sitting").alias("sitting"), "node", "is_guest")
        .join(candidates.select("node", "doc_id", "text"), "node")
    )
    return map_groups(salted, "sitting", LABEL_SCHEMA, rule.link_all).select(
        "doc_id", "label"
    )
