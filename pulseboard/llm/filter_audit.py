"""Show what each text filter really removes, whatever order the filters run in.

Filters overlap, so what one removes depends on those before it. Documents are
counted once by the set of filters they fail. From that, 32 numbers say how many
documents each coalition of the five filters removes together. The steps of any
order are differences between two coalitions, and a filter's fair share (its
Shapley value) is the least-squares fit of additive shares to all coalitions, under
the condition that the shares add up to what all filters remove.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.text import WHITE_SPACE, split_words

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_UPPER_PERCENT = 10
SYMBOLS = "[#$%&*|]"
ORDERS = factorial(len(FILTERS))
_ALL = (1 << len(FILTERS)) - 1


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails: few words, repeated words, many capitals, symbols."""
    words = split_words(text, WHITE_SPACE)
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]", ""))
    failures = [
        F.size(words) < MIN_WORDS,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
        capitals * 100 > F.char_length(text) * MAX_UPPER_PERCENT,
        text.rlike(SYMBOLS),
    ]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0))


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents by language and by the set of filters they fail, as bits.

    Filter E fails a text that a smaller ``doc_id`` has too, anywhere in the table. Equal
    texts fail the same other filters, so copies are counted before they meet, and
    only counts are compared.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = documents.select(
        "doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("failed")
    )
    known = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic")
    )
    kinds = ["part", "failed", "good", "toxic"]
    copies = (
        judged.join(known, F.col("doc_id") == F.col("labelled_id"), "left")
        .fillna(0, ["good", "toxic"])
        .groupBy("digest", *kinds)
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    )
    in_order = Window.partitionBy("digest").orderBy(F.col("first_id").asc_nulls_last(), *kinds)
    copies = copies.withColumn("originals", (F.row_number().over(in_order) == 1).cast("long"))
    original = F.struct("failed", F.col("originals").alias("n"))
    repeated = F.struct((F.col("failed") + (1 << 4)).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))
    return (
        copies.select("part", "good", "toxic", F.explode(F.array(original, repeated)).alias("of"))
        .groupBy("part", F.col("of.failed").alias("failed"))
        .agg(F.sum("of.n").alias("n"), F.sum(F.col("of.n") * F.col("good")).alias("good"), F.sum(F.col("of.n") * F.col("toxic")).alias("toxic"))
    )


def tabulate_coalitions(failures: DataFrame) -> DataFrame:
    """``part, total, removed, good, toxic``: the last three hold a count for each of the 32 sets of filters."""
    every = failures.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(_ALL))))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    sums = every.groupBy("part", "coalition").agg(F.sum("n").alias("total"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("n", "good", "toxic")])
    table = sums.groupBy("part").agg(F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("coalition", "n", "good", "toxic"))).alias("t"))
    return table.select("part", "total", F.col("t.n").alias("removed"), F.col("t.good").alias("good"), F.col("t.toxic").alias("toxic"))


def share_weights(players: int = len(FILTERS)) -> list[list[Fraction]]:
    """How much each coalition's value adds to each player's share.

    The shares minimise the squared misfit over all coalitions, weighted by the
    Shapley kernel, while adding up to the value of the whole. That is a linear
    system, solved here in exact fractions for all coalition values at once.
    """
    everyone = (1 << players) - 1
    # One row per unknown (the shares and the multiplier of the condition): its coefficients, then one term per coalition.
    system = [[Fraction(0)] * (players + 1 + everyone + 1) for _ in range(players + 1)]
    for coalition in range(1, everyone):
        members = [i for i in range(players) if coalition >> i & 1]
        weight = Fraction(players - 1, comb(players, len(members)) * len(members) * (players - len(members)))
        for i in members:
            system[i][players + 1 + coalition] += weight
            for j in members:
                system[i][j] += weight
    for i in range(players):
        system[i][players] = system[players][i] = Fraction(1)
    system[players][players + 1 + everyone] = Fraction(1)
    for i in range(players + 1):
        pivot = next(row for row in range(i, players + 1) if system[row][i])
        system[i], system[pivot] = system[pivot], system[i]
        system[i] = [value / system[i][i] for value in system[i]]
        for row in range(players + 1):
            if row != i and system[row][i]:
                system[row] = [value - system[row][i] * own for value, own in zip(system[row], system[i])]
    return [row[players + 1 :] for row in system[:players]]


def _shares() -> Column:
    """Each filter's share of the removed documents, summed over all orders, which makes it a whole number."""
    def share(weights: list[Fraction]) -> Column:
        return sum((F.get("removed", F.lit(coalition)) * int(weight * ORDERS) for coalition, weight in enumerate(weights) if weight), F.lit(0))

    return F.array(*map(share, share_weights()))


def _all_steps() -> Column:
    """Every step of every order: ``filter_order, step, filter``, and as bits ``own``, the filter, and ``before``, those that ran before it."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append({"filter_order": order, "step": step, "filter": FILTERS.index(name), "own": 1 << FILTERS.index(name), "before": before})
            before |= 1 << FILTERS.index(name)
    return F.explode(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, filter int, own int, before int>>"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of all 120 orders, by language.

    ``documents`` has ``doc_id, text, lang``; ``labels`` has ``doc_id, quality, toxic`` for some of
    them. Returns ``part`` (the language), ``filter_order``, ``step``, and counts: ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing the filter, but gone
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed here and
    labelled so), and ``shapley`` (the filter's removals, summed over all orders).

    NULL texts and languages are empty. A NULL ``doc_id`` counts as the largest
    one. Of rows that repeat text and id, one is the original. A label counts if any
    row of its id has it. An empty table gives no rows.
    """
    steps = tabulate_coalitions(count_failures(documents, labels)).withColumn("shares", _shares()).select("*", _all_steps().alias("of"))
    before, own = F.col("of.before"), F.col("of.own")

    def by_step(counts: str) -> Column:
        return F.get(counts, before.bitwiseOR(own)) - F.get(counts, before)

    return steps.select(
        "part",
        "of.filter_order",
        "of.step",
        (F.col("total") - F.get("removed", before.bitwiseOR(own))).alias("kept"),
        by_step("removed").alias("removed"),
        (F.get("removed", own) - by_step("removed")).alias("redundant"),
        (F.get("removed", F.lit(_ALL)) - F.get("removed", F.lit(_ALL).bitwiseXOR(own))).alias("unique_fails"),
        by_step("good").alias("good_lost"),
        by_step("toxic").alias("toxic_lost"),
        F.get("shares", F.col("of.filter")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the filters over all documents and their labels."""
    return audit_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
