"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of (shingle, offset) pairs. A passage that contains ``needed`` of a
window's ``n`` shingles must contain at least one of any ``n - needed + 1`` of them, so only that many, the rarest
in the corpus, are joined with the documents. Each matching shingle determines a candidate position for the
window. Candidates that fit within the document are verified word by word.

The corpus is scanned twice, to count shingles and to probe, and is never shuffled: in both passes, Bloom filters
prune shingles that appear in no window. The benchmark remains a distributed table, so it can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymill.functions.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)
from tallymill.llm.bloom import BloomFilter, build_bloom_filter
from tallymill.llm.frames import (
    Workspace,
    with_arrow_columns,
    limit_arrow_batch_size,
    iter_batches,
    materialize,
    sanitize_text,
)
from tallymill.llm.words import ALPHANUMERIC, Words, shingles

_WINDOWS_SCHEMA = "windows array<struct<passage: string, length: long, width: long, shingles: array<long>>>"
_PROBES_SCHEMA = "n_words long, probes array<struct<shingle: long, position: long, first: long, context: string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report where windows from ``benchmark`` (``item_id``, ``text``) occur in each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if shorter. It matches a passage of the same
    length with at least the ``containment`` fraction of its shingles at the same offsets; 1 requires identical words.

    The output columns are ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered by any match), ``spans``
    (matched ranges as zero-based word offsets, with ``start`` and exclusive ``end``) and the sorted ``item_ids``.

    Null or empty documents and items have no words, and neither has a length limit. Duplicate documents each get
    an output row. Items that share an id count as one; items with a null id match but are omitted from ``item_ids``.
    Other columns are ignored. An empty benchmark yields no matches, and an empty corpus yields no rows.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    items = benchmark.select("item_id", "text")
    with Workspace(docs.sparkSession, "contamination") as workspace:
        item_windows = with_arrow_columns(
            items,
            sanitize_text("text"),
            _WINDOWS_SCHEMA,
            partial(_extract_windows, window_words, shingle_words),
        )
        windows = workspace.save(item_windows.select("item_id", inline("windows")))
        widths = [row.width for row in windows.select("width").distinct().collect()]
        window_shingles = (
            windows.drop("item_id")
            .distinct()
            .select("*", posexplode("shingles").alias("offset", "shingle"))
        )
        window_shingles = workspace.save(window_shingles.drop("shingles"))

        counts = _count_corpus_shingles(
            texts,
            _ShingleProber(
                build_bloom_filter(window_shingles, "shingle"), widths, window_words
            ),
        )
        prefixes = workspace.save(
            _select_rarest_shingles(window_shingles, counts, containment)
        )
        prober = _ShingleProber(
            build_bloom_filter(prefixes, "shingle"), widths, window_words
        )
        probed = with_arrow_columns(
            texts.withColumn("text_hash", xxhash64("text")),
            col("text"),
            _PROBES_SCHEMA,
            prober.probe,
        )
        probed = workspace.save(
            probed.drop("text").withColumn("row", monotonically_increasing_id())
        )

        matches = _verify_matches(
            probed.select("row", "n_words", inline("probes")), prefixes
        )
        hits = _aggregate_by_document(
            matches.join(windows.select("passage", "item_id").distinct(), "passage")
        )
        report = probed.join(hits, "row", "left").select(
            "doc_id",
            "text_hash",
            "n_words",
            coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
            *[coalesce(name, array()).alias(name) for name in ("spans", "item_ids")],
        )
        return materialize(report, "contamination")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark window, leaving the other rows unchanged."""
    report = find_contamination(
        docs, benchmark, window_words, id_col=id_col, text_col=text_col
    )
    contaminated = materialize(
        report.filter(col("n_hit") > 0).select("doc_id", "text_hash"), "contaminated"
    )
    join_keys = col(id_col).alias("id"), xxhash64(sanitize_text(text_col)).alias("hash")
    keyed_docs = docs.select(struct("*").alias("row"), *join_keys)
    join_condition = col("id").eqNullSafe(col("doc_id")) & (
        col("hash") == col("text_hash")
    )
    return keyed_docs.join(contaminated, join_condition, "left_anti").select("row.*")


def _count_corpus_shingles(texts: DataFrame, prober: _ShingleProber) -> DataFrame:
    limit_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        prober.count, "shingle long, n_uses long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n_uses").alias("n_uses"))


def _select_rarest_shingles(
    window_shingles: DataFrame, counts: DataFrame, containment: float
) -> DataFrame:
    """Return each window's prefix by ascending corpus frequency, excluding shingles absent from the corpus."""
    n_shingles = col("length") - col("width") + 1
    min_overlap = greatest(ceil(F.round(n_shingles * containment, 9)), lit(1))
    by_frequency = Window.partitionBy("passage").orderBy(
        asc_nulls_first("n_uses"), "shingle", "offset"
    )
    ranked = window_shingles.join(counts, "shingle", "left").withColumns(
        {"rank": row_number().over(by_frequency), "needed": min_overlap}
    )
    return ranked.filter(
        (col("rank") <= n_shingles - min_overlap + 1) & (col("n_uses") > 0)
    ).drop("rank", "n_uses")


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates and return (``row``, ``passage``, ``start``, ``length``) for each window match."""
    start = col("position") - col("offset")
    length = col("length")
    width = col("width")
    candidates = probes.join(prefixes, "shingle").filter(
        (start >= 0) & (start + length <= col("n_words"))
    )
    doc_words = F.slice(
        split("context", " "),
        (start - col("first") + 1).cast("int"),
        length.cast("int"),
    )
    word_matches = zip_with(
        doc_words,
        split("passage", " "),
        lambda doc_word, item_word: doc_word == item_word,
    )

    def count_shingles(acc: Column, is_match: Column) -> Column:
        run_length = when(is_match, acc["run"] + 1).otherwise(0)
        return struct(
            run_length.alias("run"),
            (acc["n"] + (run_length >= width).cast("int")).alias("n"),
        )

    overlap = aggregate(
        word_matches, struct(lit(0).alias("run"), lit(0).alias("n")), count_shingles
    )["n"]
    return candidates.filter(overlap >= col("needed")).select(
        "row", "passage", start.alias("start"), "length"
    )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    match_spans = collect_set(struct("start", "length"))
    positions = flatten(
        transform(
            match_spans,
            lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
        )
    )
    hits = matches.groupBy("row").agg(
        sort_array(array_distinct(positions)).alias("words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    next_positions = transform("words", lambda position: position + 1)
    starts = array_except("words", next_positions)
    ends = array_except(next_positions, "words")
    spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return hits.select(
        "row", size("words").alias("n_hit"), spans.alias("spans"), "item_ids"
    )


def _join_passages(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Join each range of words into a space-separated string."""
    return pc.binary_join(
        to_lists(
            words.strings(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        ),
        " ",
    )


def _extract_windows(
    window_words: int, shingle_words: int, items: pa.Array
) -> list[pa.Array]:
    words = Words(items, ALPHANUMERIC)
    n_words = np.diff(words.bounds)
    n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], n_windows)
    lengths = np.repeat(np.minimum(n_words, window_words), n_windows)
    widths = np.minimum(lengths, shingle_words)

    word_hashes = words.hashes()
    offsets = lengths_to_offsets(lengths - widths + 1)
    shingle_hashes = np.zeros(offsets[-1], np.uint64)
    shingle_widths = widths[parent_indices(offsets)]
    for width in np.unique(widths).tolist():
        masked_lengths = lengths * (widths == width)
        shingle_hashes[shingle_widths == width] = shingles(
            word_hashes[concat_ranges(starts, masked_lengths)],
            lengths_to_offsets(masked_lengths),
            width,
        )[0]
    fields = [
        _join_passages(words, starts, lengths),
        lengths,
        widths,
        to_lists(shingle_hashes.view(np.int64), offsets),
    ]
    windows = pa.StructArray.from_arrays(
        fields, ["passage", "length", "width", "shingles"]
    )
    return [to_lists(windows, lengths_to_offsets(n_windows))]


@dataclass(frozen=True)
class _ShingleProber:
    """Finds document shingles that pass a Bloom filter, for each shingle width in ``widths``."""

    wanted: BloomFilter
    widths: list[int]
    window_words: int

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_batches(batch["text"]):
                shingle_hashes, counts = np.unique(
                    self._find(Words(texts, ALPHANUMERIC))[0], return_counts=True
                )
                yield pa.record_batch({"shingle": shingle_hashes, "n_uses": counts})

    def probe(self, texts: pa.Array) -> list:
        """Return each text's word count and candidate shingles as ``_PROBES_SCHEMA`` columns.

        Each shingle has its position and its context: the words a window could cover, starting at ``first``.
        """
        words = Words(texts, ALPHANUMERIC)
        n_words = np.diff(words.bounds)
        shingle_hashes, text_idx, positions = self._find(words)
        starts = np.maximum(positions - self.window_words + 1, 0)
        ends = np.minimum(positions + self.window_words, n_words[text_idx])
        fields = [
            shingle_hashes,
            positions,
            starts,
            _join_passages(words, words.bounds[text_idx] + starts, ends - starts),
        ]
        probes = pa.StructArray.from_arrays(
            fields, ["shingle", "position", "first", "context"]
        )
        return [
            n_words,
            to_lists(probes, np.searchsorted(text_idx, np.arange(len(texts) + 1))),
        ]

    def _find(self, words: Words) -> np.ndarray:
        """Return a 3 x N array of candidate shingle hashes, text indices and word positions, sorted by text index."""
        word_hashes = words.hashes()
        parts = [np.zeros((3, 0), np.int64)]
        for width in self.widths:
            shingle_hashes, offsets = shingles(word_hashes, words.bounds, width)
            hit_idx = np.flatnonzero(self.wanted.may_hold(shingle_hashes))
            text_idx = np.searchsorted(offsets, hit_idx, "right") - 1
            parts.append(
                np.stack(
                    [
                        shingle_hashes[hit_idx].view(np.int64),
                        text_idx,
                        hit_idx - offsets[text_idx],
                    ]
                )
            )
        candidates = np.hstack(parts)
        return candidates[:, np.argsort(candidates[1], kind="stable")]
