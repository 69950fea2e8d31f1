"""Find licence notices, file headers and licence texts in documents.

Passages of a document, wherever they begin and across line breaks, are compared
with templates by the Dice coefficient of their word bigrams, after case and
punctuation are taken out. The coefficient can only reach the threshold if both
have about as many bigrams, so a passage ends within that distance of its start,
and texts without any telling word are not compared. SPDX lines are read as they
are, whichever licence they name.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.license_texts import TEXTS
from pulseboard.llm.text import NOT_WORD, lower_ascii, split_words

MIN_DICE = 0.8

#: Licence by its SPDX name: the short notices by which authors usually declare it.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Licensed under the 3-Clause BSD License."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "CC0-1.0": ["Released under CC0 1.0.", "Dedicated to the public domain under CC0 1.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
}
TEMPLATES = {name: NOTICES.get(name, []) + TEXTS.get(name, []) for name in NOTICES | TEXTS}
SPDX = "spdx-license-identifier:"


def word_bigrams(text: Column) -> Column:
    """The distinct pairs of neighbouring words; a text of one word has that word alone."""
    words = split_words(lower_ascii(text), NOT_WORD)
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(1))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def _prepared(spark: SparkSession, templates: dict[str, list[str]]) -> list[tuple[str, list[str]]]:
    notices = spark.createDataFrame([(name, text) for name, texts in templates.items() for text in texts], "name string, text string")
    rows = notices.select("name", word_bigrams(F.col("text")).alias("bigrams")).where("size(bigrams) > 0").collect()
    return [(row.name, row.bigrams) for row in rows]


def _telling_words(known: list[tuple[str, list[str]]], room: float) -> list[str]:
    """Words of which every passage that resembles a template has at least one.

    Such a passage has at least ``room`` of the template's bigrams, so it cannot
    lack all words that together occur in more than the rest. Long words in many
    bigrams tell most.
    """
    words: set[str] = set()
    for _, bigrams in known:
        having = defaultdict(set)
        for pair in bigrams:
            for word in pair.split(" "):
                having[word].add(pair)
        covered = set().union(*(having[word] for word in words if word in having))
        while len(covered) <= len(bigrams) - math.ceil(len(bigrams) * room - 1e-9):
            best = max(sorted(having), key=lambda word: len(having[word] - covered) * len(word) ** 2)
            words.add(best)
            covered |= having[best]
    return sorted(word for word in words if not any(other in word for other in words - {word}))


def _passages(hits: DataFrame, min_dice: float) -> DataFrame:
    """The most similar passage from every hit on, if similar enough: ``row, doc_id, line, license, dice, start, end, size``.

    ``hits`` are the places ``at`` of a text's bigrams that a template has, too. A
    bigram of the template counts once in a passage.
    """
    room = min_dice / (2 - min_dice)
    same = Window.partitionBy("row", "template", "bigram").orderBy("at")
    # Places in units of the longest passage that can resemble the template.
    ahead = Window.partitionBy("row", "template").orderBy(F.col("at") * room / F.col("size")).rangeBetween(0, 1)
    near = hits.withColumn("before", F.coalesce(F.lag("at").over(same), F.lit(-1)))
    near = near.withColumn("near", F.collect_list(F.struct("at", "before")).over(ahead)).where(F.size("near") >= F.col("size") * room - 1e-9)

    def longer(state: Column, hit: Column) -> Column:
        again = hit["before"] >= F.col("at")
        shared, repeated = state["shared"] + F.when(again, 0).otherwise(1), state["repeated"] + F.when(again, 1).otherwise(0)
        dice = shared * 2.0 / (hit["at"] - F.col("at") + 1 - repeated + F.col("size"))
        better = dice >= state["dice"]
        return F.struct(shared.alias("shared"), repeated.alias("repeated"), F.when(better, dice).otherwise(state["dice"]).alias("dice"), F.when(better, hit["at"]).otherwise(state["end"]).alias("end"))

    start = F.struct(F.lit(0).alias("shared"), F.lit(0).alias("repeated"), F.lit(0.0).alias("dice"), F.lit(0).alias("end"))
    best = near.withColumn("best", F.aggregate(F.sort_array("near"), start, longer)).where(F.col("best.dice") >= min_dice)
    return best.select("row", "doc_id", "line", "license", "best.dice", F.col("at").alias("start"), "best.end", "size")


def _spdx_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, line, license, dice`` of every licence that an SPDX line names; exceptions after WITH are not licences."""
    lines = documents.where(F.contains(F.lower("text"), F.lit(SPDX))).select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    named = F.regexp_extract("content", rf"(?i){SPDX}[ \t]*((?:[(]\s*)*[a-z0-9.+-]+(?:[ )]+(?:and|or|with)[ (]+[a-z0-9.+-]+)*)", 1)
    names = F.regexp_extract_all(F.regexp_replace(named, r"(?i)\bwith +[a-z0-9.+-]+|\b(?:and|or)\b(?= )", " "), F.lit("[A-Za-z0-9.+-]+"), F.lit(0))
    return lines.select("doc_id", "line", F.explode(names).alias("license"), F.lit(1.0).alias("dice"))


def license_notices(documents: DataFrame, templates: dict[str, list[str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """Passages that resemble a template, and SPDX lines: ``doc_id, line, license, dice``, one row per passage.

    ``line`` is where the passage begins, from 0 in the whole text. Of passages
    that overlap, the most similar one counts, then that of the longer template,
    then the first name in order. NULL and empty texts have no such passages;
    repeated rows are reported repeatedly.
    """
    spark = documents.sparkSession
    known = _prepared(spark, templates or TEMPLATES)
    if not known:
        raise ValueError("no template has any words")
    words = [F.lit(word) for word in _telling_words(known, min_dice / (2 - min_dice))]
    # As an argument of the inner function, the text is put into lower case once and not once per word.
    telling = F.exists(F.array(F.lower("text")), lambda lowered: reduce(or_, [F.contains(lowered, word) for word in words]))
    of_line = lambda content, line: F.transform(split_words(content, NOT_WORD), lambda word: F.struct(word.alias("word"), line.alias("line")))
    texts = documents.where(telling).select(F.monotonically_increasing_id().alias("row"), "doc_id", F.flatten(F.transform(F.split(lower_ascii(F.col("text")), "\n"), of_line)).alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.struct(F.concat(a["word"], F.lit(" "), b["word"]).alias("bigram"), a["line"].alias("line")))
    if any(" " not in bigrams[0] for _, bigrams in known):  # templates of one word
        pairs = F.zip_with(pairs, "words", lambda pair, word: F.array(pair, F.struct(word["word"].alias("bigram"), word["line"].alias("line"))))
    else:
        pairs = F.transform(pairs, lambda pair: F.array(pair))
    places = texts.select("row", "doc_id", F.posexplode(pairs).alias("at", "pairs")).select("row", "doc_id", "at", F.inline("pairs"))
    table = [(pair, place, name, len(bigrams)) for place, (name, bigrams) in enumerate(known) for pair in bigrams]
    table = F.broadcast(spark.createDataFrame(table, "bigram string, template int, license string, size int"))
    found = _passages(places.join(table, "bigram").repartition("row"), min_dice)
    order = F.struct((-F.col("dice")).alias("unlike"), (-F.col("size")).alias("short"), "license", "start", "end", "line", "dice")
    ranked = found.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(order)).alias("ranked"))
    apart = lambda kept, new: F.when(F.exists(kept, lambda old: (old["start"] <= new["end"]) & (new["start"] <= old["end"])), kept).otherwise(F.concat(kept, F.array(new)))
    passages = ranked.select("doc_id", F.inline(F.aggregate("ranked", F.slice("ranked", 1, 0), apart)))
    return passages.select("doc_id", "line", "license", "dice").union(_spdx_lines(documents))


def scan_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """``doc_id, licenses, notices`` for every distinct ``doc_id``.

    ``notices`` holds the matching passages as (line, license, dice) in order of
    appearance, and ``licenses`` the distinct names, sorted. Both are empty for
    documents without a notice.
    """
    found = license_notices(documents, templates, min_dice)
    found = found.select("doc_id", F.struct("line", "license", "dice").alias("notice"))
    everything = documents.select("doc_id", F.lit(None).cast(found.schema["notice"].dataType).alias("notice")).union(found)
    notices = everything.groupBy("doc_id").agg(F.array_sort(F.collect_set("notice")).alias("notices"))
    return notices.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
