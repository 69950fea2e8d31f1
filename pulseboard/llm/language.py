"""Identify the language of texts from all evidence that comes with them.

Three kinds of evidence are combined by Bayes' rule: how likely each language is
to produce the text's letters, which language the markup declares, and which
languages the text's host publishes. Priors of hosts are smoothed towards those of
their site, these towards those of their address suffix, and these towards the
whole collection, so a host with few texts borrows from its neighbours. A class
that finds all letter sequences equally likely stands for texts in none of the
known languages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.sources.storage import new_run_dir, write_snapshot

#: Labelled texts of each language that the letter model is fitted on: all, or a random choice of about this many.
SAMPLE_ROWS = 8000
#: A language needs this many labelled texts to be learned, however large the others are.
LEAST_TEXTS = 5
BUCKETS = 1 << 16
#: Neighbouring trigrams share letters, so they count as this much independent evidence.
EVIDENCE = 1 / 3
#: Texts by which a prior is held to the level above it.
PRIOR_TEXTS = 5.0
_PIECE = 1 << 20
_NOT_SHOWN = re.compile(r"<(script|style)\b.*?</\1\s*>|<[^>]*>", re.I | re.S)


@dataclass
class LetterModel:
    """Log-likelihood of every trigram bucket by language; the last row is the class of unknown languages."""

    languages: list[str]
    log_likelihood: np.ndarray


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the byte trigrams of a text, A-Z as lower case, a piece of the text at a time."""
    content = text.encode().lower()
    for at in range(0, max(len(content) - 2, 0), _PIECE):
        b = np.frombuffer(content, np.uint8, min(_PIECE + 2, len(content) - at), at).astype(np.uint32)
        yield ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def fit_letter_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LetterModel:
    """Count trigrams per language in a random choice of ``labelled`` (``id, text, language``).

    Each language has its own choice of about ``sample_rows`` texts, so a rare one
    is learned from all it has. Rows without a text or language are passed over.
    The choice depends on ids and texts only, so the same table always gives the
    same model.
    """
    rows = labelled.where("text is not null and language is not null").select("id", "text", "language")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch["text"], batch["language"].to_pylist()):
                total = counts.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
                for buckets in _trigrams(text.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for language, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["language", "bucket", "n"])

    texts = {row.language: row.n for row in rows.groupBy("language").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS).collect()}
    languages = sorted(texts)
    # The part of all hash values that chooses enough texts of the language; NULL for languages that are not learned.
    parts = F.get(F.array(*[F.lit(min(sample_rows / texts[name], 1.0)) for name in languages]), F.array_position(F.array(*map(F.lit, languages)), F.col("language")).cast("int") - 1)
    turn = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 32)) / float(1 << 32)
    sample = rows.where(turn < parts) if languages else rows.limit(0)
    counted = sample.select("text", "language").mapInArrow(count, "language string, bucket long, n long")
    table = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()  # languages x buckets rows at most
    counts = np.full((len(languages) + 1, BUCKETS), 0.5)
    at = np.array([languages.index(name) for name in table["language"].to_pylist()], dtype=np.int64)
    counts[at, table["bucket"].to_numpy()] += table["n"].to_numpy()
    counts[-1] = 1.0
    return LetterModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _text_evidence(rows: DataFrame, model: LetterModel) -> DataFrame:
    """``rows`` with ``text`` replaced by ``likelihood``, one log value per class; NULL if there is no text to judge."""
    table = np.ascontiguousarray(model.log_likelihood.T)
    others = [c for c in rows.columns if c not in ("text", "is_markup")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, is_markup in zip(batch["text"], batch["is_markup"].to_pylist()):
                text = text.as_py() or ""
                if is_markup:
                    text = html.unescape(_NOT_SHOWN.sub(" ", text))
                sums = [table[buckets[i : i + 65536]].sum(axis=0, dtype=np.float64) for buckets in _trigrams(text) for i in range(0, len(buckets), 65536)]
                found.append(np.sum(sums, axis=0) * EVIDENCE if sums else None)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(found, pa.list_(pa.float64()))], [*others, "likelihood"])

    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.mapInArrow(judge, f"{schema}, likelihood array<double>")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _softmax(scores: Column) -> Column:
    shifted = _once(scores, lambda s: _once(F.array_max(s), lambda top: F.transform(s, lambda x: F.exp(x - top))))
    return _once(shifted, lambda s: _once(_sum(s), lambda total: F.transform(s, lambda x: x / total)))


def _smoothed(own: Column, above: Column) -> Column:
    return _once(own, lambda n: _once(_sum(n) + PRIOR_TEXTS, lambda total: F.zip_with(n, above, lambda x, y: (x + PRIOR_TEXTS * y) / total)))


def _host_priors(judged: DataFrame, classes: int) -> DataFrame:
    """``of_host, n, above``: beliefs summed over each host's texts, and the smoothed prior of the levels above, by class."""
    names = [f"n_{i}" for i in range(classes)]
    sums = [F.sum(c).alias(c) for c in names]
    hosts = judged.groupBy("host", "site", "suffix").agg(*[F.sum(F.coalesce(F.get("belief", F.lit(i)), F.lit(0.0))).alias(c) for i, c in enumerate(names)])
    hosts = write_snapshot(hosts, new_run_dir(judged.sparkSession, "host_languages"))
    total = [(n or 0.0) + 1.0 for n in hosts.agg(*sums).first()]
    above = F.array(*[F.lit(n / sum(total)) for n in total])
    priors = hosts.select("host", "site", "suffix", F.array(*names).alias("n"))
    for column in ("suffix", "site"):
        of_level = hosts.groupBy(F.col(column).alias("_level")).agg(*sums).select("_level", F.array(*names).alias("_n"))
        priors = priors.join(of_level, F.col(column) == F.col("_level"))
        priors = priors.select("host", "site", "suffix", "n", _smoothed(F.col("_n"), above).alias("above"))
        above = F.col("above")
    return write_snapshot(priors.select(F.col("host").alias("of_host"), "n", "above"), new_run_dir(judged.sparkSession, "host_priors"))


def identify_languages(texts: DataFrame, model: LetterModel) -> DataFrame:
    """The most likely language of each row, with its probability.

    ``texts`` has ``text``, ``is_markup`` (HTML, of which only the shown text is
    judged), ``declared`` (a language tag or NULL), ``host``, ``site`` and
    ``suffix`` (each part of the one before); all other columns are returned,
    with ``language``, ``confidence`` and ``accepted``. ``accepted`` is false and
    ``language`` NULL if no known language is the most likely one, which also
    holds for NULL texts and those under three bytes.
    """
    classes = len(model.languages) + 1
    tag = F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), r"^\s*([A-Za-z]+)", 1))
    known = F.array(*map(F.lit, model.languages)) if model.languages else F.array().cast("array<string>")
    places = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("host", "site", "suffix")]
    others = [c for c in texts.columns if c not in ("text", "is_markup", "declared", "host", "site", "suffix")]
    # 0: nothing declared, -1: a language that is not known, else its place in the list from 1.
    declared = F.when(tag == "", 0).otherwise(F.coalesce(F.nullif(F.array_position(known, tag), F.lit(0)), F.lit(-1))).cast("int").alias("declared")
    rows = texts.select(*others, "text", "is_markup", declared, *places)
    judged = write_snapshot(_text_evidence(rows, model), new_run_dir(texts.sparkSession, "language_evidence"))
    judged = judged.withColumn("belief", _softmax(F.col("likelihood")))
    # How often each class comes with each declaration; classes x (classes + 1) values.
    told = {
        row.declared: row.n
        for row in judged.groupBy("declared").agg(F.array(*[F.sum(F.get("belief", F.lit(i))) for i in range(classes)]).alias("n")).collect()
    }
    counts = np.array([[(x or 0.0) + 1.0 for x in told.get(d, [0.0] * classes)] for d in range(-1, classes)])
    # One constant, read from text, as a table of literals would be slow to plan.
    table = F.split(F.lit(" ".join(map(repr, np.log(counts / counts.sum(axis=0)).ravel().tolist()))), " ").cast("array<double>")
    said = F.slice(table, (F.col("declared") + 1) * classes + 1, classes)
    joined = judged.join(_host_priors(judged, classes), F.col("host") == F.col("of_host"))
    others_n = F.zip_with("n", "belief", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    evidence = F.zip_with("likelihood", said, lambda a, b: a + b)
    scores = F.zip_with(evidence, _smoothed(others_n, F.col("above")), lambda a, prior: a + F.log(prior))
    scored = joined.select(*others, F.when(F.col("likelihood").isNotNull(), _softmax(scores)).alias("_chance"))
    best = F.array_max("_chance")
    place = F.array_position("_chance", best)
    return scored.select(
        *others,
        F.get(known, (place - 1).cast("int")).alias("language"),
        best.alias("confidence"),
        F.coalesce(place < classes, F.lit(False)).alias("accepted"),
    )


def document_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` with the evidence of plain documents: the language they are filed under, and their source as host."""
    source = F.col("source")
    return documents.select("doc_id", "text", F.lit(False).alias("is_markup"), F.col("lang").alias("declared"), source.alias("host"), source.alias("site"), F.lit("").alias("suffix"))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id`` with the evidence of web pages: the language their markup declares, and the host in their address."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([A-Za-z-]+)""", 1)
    return pages.select(
        "page_id",
        F.col("html").alias("text"),
        F.lit(True).alias("is_markup"),
        declared.alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("site"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )


def letter_model_of(documents: DataFrame) -> LetterModel:
    """Letter model of the languages under which ``documents`` are filed."""
    return fit_letter_model(documents.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("language")))


def keep_identified(documents: DataFrame, model: LetterModel) -> DataFrame:
    """``documents`` without those whose language is not known; rows of one ``doc_id`` go only if all of them do.

    A document that is filed under a language too rare to be learned cannot be judged, so it stays.
    """
    found = identify_languages(document_texts(documents), model)
    unknown = found.groupBy(F.col("doc_id").alias("unknown_id")).agg(F.max("accepted").alias("any")).where("not any").select("unknown_id")
    unknown = write_snapshot(unknown, new_run_dir(documents.sparkSession, "unknown_languages"))
    judged = F.coalesce(documents["lang"], F.lit("")).isin("", *model.languages)
    return documents.join(unknown, documents["doc_id"].eqNullSafe(unknown["unknown_id"]) & judged, "left_anti")


def corpus_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document (by ``doc_id``) and every web page (by ``page_id``)."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    texts = document_texts(documents).unionByName(page_texts(spark.read.parquet(f"{sf_dir}/pages.parquet")), allowMissingColumns=True)
    found = identify_languages(texts, letter_model_of(documents))
    return found.select("doc_id", "page_id", "language", "confidence", "accepted")
