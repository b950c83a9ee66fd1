"""Word-level reports on documents, text files and historical word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    grouping,
    lit,
    log,
    posexplode_outer,
    when,
)

from tallymill.functions.fields import split_key_value
from tallymill.functions.numbers import or_zero, safe_divide, to_wide_decimal
from tallymill.functions.words import has_special, words
from tallymill.operators.aggregates import count_by_key, sum_by_key
from tallymill.operators.joins import join_dimension
from tallymill.operators.ordering import sort_by_count, top_k, top_k_per_group
from tallymill.operators.records import swap_key_value
from tallymill.operators.text import (
    adjacent_words,
    flag_special_tokens,
    token_class_counts,
    tokenize,
    word_count,
    word_count_per_row,
    word_count_with_counters,
)
from tallymill.operators.windows import (
    collect_ordered_blocks,
    with_preceding_aggregates,
)
from tallymill.sources.formats import WORD_COUNTS
from tallymill.sources.publish import publish_table
from tallymill.sources.scratch import materialize, new_scratch_path
from tallymill.sources.tables import read_records, read_table, read_texts


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token in each document, with its position and a special-character flag."""
    documents = read_texts(spark, data_dir, "documents")
    return flag_special_tokens(
        tokenize(documents, "text", keep=["doc_id"], with_position=True)
    )


def tokenize_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token in the text files, with its file name and line number."""
    return tokenize(
        read_texts(spark, data_dir, "text_lines"), "line", keep=["file_name", "line_no"]
    )


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return word_count(read_texts(spark, data_dir, "documents"), "text")


def classified_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document word counts with a special-character flag and both token class totals on every row."""
    counts, totals = word_count_with_counters(
        read_texts(spark, data_dir, "documents"), "text"
    )
    return flag_special_tokens(counts).withColumns(
        {name: lit(n).cast("long") for name, n in totals.asDict().items()}
    )


def classified_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct words in the text files, each with a special-character flag."""
    return flag_special_tokens(
        tokenize(read_texts(spark, data_dir, "text_lines"), "line").distinct()
    )


def document_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the document tokens with and without special characters."""
    return token_class_counts(
        tokenize(read_texts(spark, data_dir, "documents"), "text").withColumn(
            "cnt", lit(1)
        )
    )


def words_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document vocabulary sorted by ascending frequency."""
    return sort_by_count(document_word_counts(spark, data_dir), "cnt", "word")


def most_frequent_words(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Return the ``k`` most frequent words in the documents."""
    return top_k(document_word_counts(spark, data_dir), "cnt", "word", k)


def earlier_counts_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line of the historical word counts into a ``(cnt, word)`` row with a numeric count."""
    word, count = split_key_value("line")
    pairs = read_table(spark, data_dir, "count_lines").select(
        word.alias("word"), count.alias("cnt")
    )
    return swap_key_value(pairs, "word", "cnt", strict=False)


def earlier_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the historical counts for each word."""
    return sum_by_key(
        read_records(spark, data_dir, "count_lines", WORD_COUNTS), "word", "cnt"
    )


def token_class_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and tokens with and without special characters, rolled up by language and source."""
    tokens = read_texts(spark, data_dir, "documents").select(
        "lang", "source", posexplode_outer(words("text")).alias("place", "word")
    )
    source_counts = tokens.groupBy("lang", "source").agg(
        count_if(or_zero("place") == 0).alias("n_docs"),
        count_if(has_special("word")).alias("with_special"),
        F.count("word").alias("n_words"),
    )
    total_exprs = [
        or_zero(F.sum("n_docs")).alias("n_docs"),
        or_zero(F.sum("with_special")).alias("with_special"),
        or_zero(F.sum(col("n_words") - col("with_special"))).alias("without_special"),
    ]
    scope = when(grouping("source") == 1, "lang").otherwise("source")
    subtotals = source_counts.groupingSets(
        [["lang", "source"], ["lang"]], "lang", "source"
    ).agg(scope.alias("scope"), *total_exprs)
    grand_total = source_counts.agg(lit("all").alias("scope"), *total_exprs)
    report = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return report.select(
        "scope", "lang", "source", "n_docs", "with_special", "without_special"
    )


def top_words_per_language(
    spark: SparkSession, data_dir: str, k: int = 30
) -> DataFrame:
    """Return the ``k`` most frequent words per language, with each word's share of that language's tokens."""
    counts = word_count(read_texts(spark, data_dir, "documents"), "text", by=["lang"])
    totals = counts.groupBy(col("lang").alias("language")).agg(
        F.sum("cnt").alias("total")
    )
    top_words = top_k_per_group(counts, "lang", [desc("cnt"), "word"], k)
    return top_words.join(totals, col("lang").eqNullSafe(col("language"))).select(
        "lang", "pos", "word", "cnt", safe_divide("cnt", "total").alias("word_share")
    )


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words at each frequency, with the cumulative token coverage of words at least that frequent."""
    counts = word_count(read_texts(spark, data_dir, "text_lines"), "line")
    spectrum = materialize(
        count_by_key(counts, "cnt", "n_words").withColumn(
            "mass", col("cnt") * col("n_words")
        )
    )
    running_totals = with_preceding_aggregates(
        spectrum,
        [],
        [-col("cnt")],
        sums={"words_above": "n_words", "mass_above": "mass"},
    )
    return running_totals.select(
        "cnt",
        "n_words",
        (col("words_above") + col("n_words")).alias("n_words_at_least"),
        safe_divide(
            col("mass_above") + col("mass"), spectrum.agg(F.sum("mass")).scalar()
        ).alias("coverage"),
    )


def inverted_word_index(
    spark: SparkSession, data_dir: str, block_size: int = 256, output: str | None = None
) -> DataFrame:
    """Write and return an inverted index of each word's documents and term frequencies, in blocks sorted by ``doc_id``."""
    postings = materialize(
        word_count_per_row(
            read_texts(spark, data_dir, "documents"), "text", keep=["doc_id"]
        )
    )
    blocks = collect_ordered_blocks(postings, "word", ["doc_id", "cnt"], block_size)
    index = blocks.withColumns(
        {"doc_ids": col("items.doc_id"), "counts": col("items.cnt")}
    ).drop("items")
    return publish_table(index, output or new_scratch_path(spark, "word-index"))


def word_pair_counts(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Count frequent bigrams and compute their lift: the observed count over the count expected under independence."""
    bigrams = adjacent_words(read_texts(spark, data_dir, "text_lines"), "line")
    counts = materialize(count_by_key(bigrams, ["first_word", "second_word"], "cnt"))
    frequent_bigrams = counts.filter(col("cnt") >= min_count)
    for word_col, total_col in (("first_word", "n_first"), ("second_word", "n_second")):
        totals = counts.groupBy(word_col).agg(
            F.sum("cnt").cast("double").alias(total_col)
        )
        frequent_bigrams = join_dimension(
            frequent_bigrams, totals.filter(col(total_col) >= min_count), word_col
        )
    n_bigrams = counts.agg(F.sum("cnt").cast("double")).scalar()
    lift = col("cnt") * n_bigrams / (col("n_first") * col("n_second"))
    return frequent_bigrams.select(
        "first_word", "second_word", "cnt", lift.alias("lift")
    )


def file_keywords_tfidf(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per text file by TF-IDF, excluding words that appear in every file."""
    n_all_files = (
        read_table(spark, data_dir, "text_lines").select("file_name").distinct().count()
    )
    term_frequencies = materialize(
        word_count(read_texts(spark, data_dir, "text_lines"), "line", by=["file_name"])
    )
    doc_frequencies = count_by_key(term_frequencies, "word", "n_files").filter(
        col("n_files") < n_all_files
    )
    scored = join_dimension(term_frequencies, doc_frequencies, "word").withColumn(
        "score", col("cnt") * log(n_all_files / col("n_files"))
    )
    return top_k_per_group(scored, "file_name", [F.round("score", 9).desc(), "word"], k)


def word_share_shift(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Return the top ``k`` increases and top ``k`` decreases in word share from the historical counts to the new text."""
    old_counts = read_records(spark, data_dir, "count_lines", WORD_COUNTS).filter(
        col("cnt") >= 0
    )
    new_tokens = tokenize(read_texts(spark, data_dir, "text_lines"), "line").withColumn(
        "new", lit(1)
    )
    combined = old_counts.select(
        "word", to_wide_decimal("cnt").alias("old")
    ).unionByName(new_tokens, allowMissingColumns=True)
    counts = materialize(
        combined.groupBy("word").agg(
            F.sum("old").alias("old"), F.sum("new").alias("new")
        )
    )
    old_total, new_total = counts.agg(F.sum("old").cast("double"), F.sum("new")).first()

    shares = counts.select(
        "word",
        safe_divide("old", lit(old_total)).alias("old_share"),
        safe_divide("new", lit(new_total)).alias("new_share"),
    )
    delta = col("new_share") - col("old_share")
    changed_shares = shares.filter(delta != 0).withColumn(
        "direction", when(delta > 0, "up").otherwise("down")
    )
    return top_k_per_group(
        changed_shares, "direction", [F.abs(delta).desc(), "word"], k
    )
