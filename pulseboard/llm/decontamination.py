"""Find benchmark passages in training documents by winnowed fingerprints.

Texts are read as word windows. The fingerprint of a window is the smallest hash
among its word k-grams, so equal windows have equal fingerprints, and neighbouring
windows mostly share theirs. Each document keeps a fingerprint only where it
changes, which is at about every third word, and only these are looked up among
the benchmark's. Around those found, the windows are compared word by word. Every
shared span of at least one window is found, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.text import NOT_WORD, lower_ascii, split_words
from pulseboard.sources.storage import new_run_dir, write_snapshot

WINDOW_WORDS = 10
GRAM_WORDS = 4


def _word_hashes(text: Column) -> Column:
    return F.transform(split_words(lower_ascii(text), NOT_WORD), lambda word: F.xxhash64(word))


def _grams(hashes: str, gram: int) -> Column:
    """A hash of the ``gram`` words from each word on; the last ones are of fewer words and lie in no full window."""
    return F.transform(hashes, lambda word, i: F.xxhash64(word, *[F.get(hashes, i + k) for k in range(1, gram)]))


def _smallest(start: Column, reach: int) -> Column:
    return F.least(*[F.get("grams", start + i) for i in range(reach)]) if reach > 1 else F.get("grams", start)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Distinct windows of the items: ``length, fingerprint, words, item_ids``, with the hashes of their words.

    An item of fewer words than ``window`` is one shorter window, with all its
    words for a fingerprint; an item without words has none.
    """
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("hashes")).withColumns(
        {"length": F.least(F.size("hashes"), F.lit(window)), "grams": _grams("hashes", gram)}
    )
    starts = items.where("length > 0").select(
        "item_id", "hashes", "grams", "length", F.explode(F.sequence(F.lit(0), F.size("hashes") - F.col("length"))).alias("start")
    )
    words = F.slice("hashes", F.col("start") + 1, F.col("length"))
    fingerprint = F.when(F.col("length") == window, _smallest(F.col("start"), window - gram + 1)).otherwise(F.xxhash64(words))
    return (
        starts.select("item_id", "length", fingerprint.alias("fingerprint"), words.alias("words"))
        .groupBy("length", "fingerprint", "words")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )


def winnowed(documents: DataFrame, lengths: list[int], window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """The fingerprints that documents keep: ``doc_id, n_words, length, fingerprint, start, words``.

    A row stands for the windows from ``start`` on that share its fingerprint, and
    ``words`` holds the word hashes they reach over. Items shorter than a window have ``lengths``
    of their own, for which every place is kept. One more row per document, of
    length 0, keeps its number of words.
    """
    start, reach = F.col("start"), window - gram + 1  # so many windows hold one gram
    rows = documents.select("doc_id", _word_hashes(F.col("text")).alias("hashes")).withColumns({"n_words": F.size("hashes"), "grams": _grams("hashes", gram)})
    # The outer form keeps a row for a document without words, and does not split every text twice.
    rows = rows.select("doc_id", "n_words", "hashes", "grams", F.posexplode_outer("hashes").alias("start", "word")).select(
        "doc_id", "n_words", "hashes", "start", _smallest(start, reach).alias("own"), _smallest(start - 1, reach).alias("before")
    )
    kept = {0: F.coalesce(start, F.lit(0)) == 0, window: (start % reach == 0) | (F.col("own") != F.col("before"))}
    marks = [F.when(kept.get(n, F.lit(True)) & (F.coalesce(start, F.lit(0)) + n <= F.greatest("n_words", F.lit(0))), F.lit(n)) for n in [0, *lengths]]
    length = F.col("length")
    words = F.slice("hashes", start + 1, F.when(length == window, window + reach - 1).otherwise(length))
    return rows.select("*", F.explode(F.array(*marks)).alias("length")).where("length is not null").select(
        "doc_id", "n_words", "length", F.when(length == window, F.col("own")).otherwise(F.xxhash64(words)).alias("fingerprint"), "start", words.alias("words")
    )


def contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS
) -> DataFrame:
    """Words of each document that lie inside a benchmark window, and the items these windows come from.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``, one
    row per row of ``documents`` with distinct ``doc_id``; rows that repeat a
    ``doc_id`` are reported together. ``items_sha256`` is the digest of the item
    ids, sorted as strings and joined by commas. A NULL or empty text has no
    words and no hits, items with a NULL id mark words but are not counted, and
    further columns of either table are ignored.

    The benchmark's windows and fingerprints are written first, so that Spark
    knows their size and broadcasts them only if they are small; the documents are read once.
    """
    spark = documents.sparkSession
    windows = write_snapshot(benchmark_windows(benchmark, window, gram), new_run_dir(spark, "benchmark_windows"))
    known = write_snapshot(windows.select("length", "fingerprint").distinct(), new_run_dir(spark, "benchmark_fingerprints"))
    lengths = sorted(row.length for row in known.select("length").distinct().collect())  # at most `window` values
    known = known.withColumn("known", F.lit(True))
    hits = winnowed(documents, lengths, window, gram).join(known, ["length", "fingerprint"], "left").where("known or length = 0")
    around = F.transform(
        F.sequence(F.lit(0), F.size("words") - F.col("length")),
        lambda i: F.struct((F.col("start") + i).alias("start"), F.slice("words", i + 1, F.col("length")).alias("words")),
    )
    compared = hits.select("doc_id", "n_words", "length", F.explode_outer(F.when(F.col("length") > 0, around)).alias("at"))
    found = compared.select("doc_id", "n_words", "length", "at.*").join(windows.select("words", "item_ids"), "words", "left")
    per_document = found.where("item_ids is not null or length = 0").groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("length") > 0, F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))).cast("array<string>")).alias("items"),
    )
    covered = F.array_distinct(
        F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    )
    return per_document.select(
        "doc_id",
        "n_words",
        F.size(covered).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that share no window with the benchmark, with all their columns."""
    found = contamination(documents, benchmark).where("contaminated").select("doc_id")
    return documents.join(found, documents["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contamination of every document by every benchmark item."""
    return contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
