"""Score texts with a class-based bigram model trained on the corpus itself.

The probability of a word is that of its class after the class of the word
before, times that of the word within its class. Classes are found by exchange:
words move, pass by pass, to the class that makes the corpus most likely. First
frequent words move by themselves and rare ones together with all that share
their last two bytes. Then every rare word moves by its own neighbours. Only
words not seen in training keep the class of their last two bytes.

Counts of frequent words go to every task; counts and classes of rare words are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.sources.storage import new_run_dir, write_snapshot

CLASSES = 32
PASSES = 8
#: Frequent words whose counts every task gets, and which are units of their own from the start.
OWN_UNITS = 4096
UNITS = 1 + OWN_UNITS + (1 << 16)
HASH_SEED = 42
#: Tokens of whole texts that are stored in one row.
BLOCK_TOKENS = 1 << 20
#: Such rows that a task holds at a time while it writes or reads them.
BLOCKS_HELD = 4
_HELD_WORDS = 500_000


@dataclass
class Vocabulary:
    """Words of the training texts: all in ``words`` (``word, n``), the frequent ones also in ``known`` and ``counts``."""

    words: DataFrame
    known: list[bytes]
    counts: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int


@dataclass
class ClassModel:
    """Log10 of transitions by (class before, class), and log10 of each class's emission total."""

    transitions: np.ndarray
    totals: np.ndarray


def split_text(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def count_words(texts: DataFrame) -> Vocabulary:
    """Vocabulary of all ``texts`` (column ``text``); each text also counts one end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(split_text(text.as_py()))
                if len(counts) > _HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    words = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = write_snapshot(words, new_run_dir(texts.sparkSession, "word_counts"))
    n_texts, totals = texts.count(), words.agg(F.count("*").alias("words"), F.sum("n").alias("n")).first()
    running = F.sum("words").over(Window.orderBy(F.desc("n")))
    enough = words.groupBy("n").agg(F.count("*").alias("words")).select("n", running.alias("words")).where(F.col("words") <= OWN_UNITS)
    least = enough.agg(F.min("n")).first()[0]
    known = sorted(((row.n, bytes(row.word)) for row in words.where(F.col("n") >= least).collect()), reverse=True) if least else []
    return Vocabulary(words, [w for _, w in known], np.array([n for n, _ in known], dtype=np.int64), n_texts, (totals.n or 0) + n_texts, totals.words + 1)


def _encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as numbers, many in one row: ``block, held_out, doc_id, size, tokens, words, endings``.

    A row holds whole texts, about :data:`BLOCK_TOKENS` tokens in all. Token 0 ends a
    text, the next :data:`OWN_UNITS` are frequent words, and those after them count
    through the rare words of this row, whose hashes and units are in ``words`` and
    ``endings``. So a rare word that is frequent nearby is looked up once for a row.
    """
    known = vocabulary.known
    names = ["held_out", "doc_id", "size", "tokens", "words", "endings"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {word: 1 + place for place, word in enumerate(known)}

        def block(held_out: bool, texts: list[tuple[int | None, np.ndarray]], rare: dict[bytes, int]) -> pa.RecordBatch:
            ids, tokens = zip(*texts)
            hashes = np.array([xxhash.xxh64_intdigest(word, HASH_SEED) for word in rare], dtype=np.uint64).view(np.int64)
            endings = np.array([1 + OWN_UNITS + int.from_bytes(word[-2:]) for word in rare], dtype=np.int32)
            lists = [(ids, pa.int64()), ([len(t) for t in tokens], pa.int32()), (np.concatenate(tokens), pa.int32()), (hashes, pa.int64()), (endings, pa.int32())]
            return pa.RecordBatch.from_arrays([pa.array([held_out]), *(pa.array([values], pa.list_(kind)) for values, kind in lists)], names)

        open_blocks: dict[bool, tuple[list, dict[bytes, int]]] = {True: ([], {}), False: ([], {})}
        sizes = {True: 0, False: 0}
        for batch in batches:
            for doc_id, held_out, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"]):
                texts, rare = open_blocks[held_out]
                tokens = [places.get(word) or 1 + OWN_UNITS + rare.setdefault(word, len(rare)) for word in split_text(text.as_py())]
                texts.append((doc_id, np.array([*tokens, 0], dtype=np.int32)))
                sizes[held_out] += len(tokens) + 1
                if sizes[held_out] >= BLOCK_TOKENS:
                    yield block(held_out, texts, rare)
                    open_blocks[held_out], sizes[held_out] = ([], {}), 0
        for held_out, (texts, rare) in open_blocks.items():
            if texts:
                yield block(held_out, texts, rare)

    encoded = documents.select("doc_id", "held_out", "text").mapInArrow(
        encode, "held_out boolean, doc_id array<long>, size array<int>, tokens array<int>, words array<long>, endings array<int>"
    )
    return write_snapshot(encoded.withColumn("block", F.monotonically_increasing_id()), new_run_dir(documents.sparkSession, "encoded_texts"), BLOCKS_HELD)


def _arrays(batch: pa.RecordBatch, *names: str) -> Iterator[list[np.ndarray]]:
    """The lists in these columns, row by row."""
    for row in range(len(batch)):
        yield [batch[name][row].values.to_numpy(zero_copy_only=False) for name in names]


def _neighbour_classes(encoded: DataFrame, class_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every unit, how often each class comes before it and after it."""
    names = [f"{side}_{k}" for side in ("before", "after") for k in range(CLASSES)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, UNITS * CLASSES), dtype=np.int64)
        for batch in batches:
            for tokens, endings in _arrays(batch, "tokens", "endings"):
                unit_of = np.concatenate((np.arange(1 + OWN_UNITS), endings))
                units = np.concatenate(([0], unit_of[tokens]))  # before a text is an end
                classes = class_of[units]
                total[0] += np.bincount(units[1:] * CLASSES + classes[:-1], minlength=UNITS * CLASSES)
                total[1] += np.bincount(units[:-1] * CLASSES + classes[1:], minlength=UNITS * CLASSES)
        table = np.concatenate(total.reshape(2, UNITS, CLASSES), axis=1)
        seen = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(table[seen, i]) for i in range(2 * CLASSES))], ["unit", *names])

    rows = encoded.select("tokens", "endings").mapInArrow(count, "unit long, " + ", ".join(f"{name} long" for name in names))
    found = rows.groupBy("unit").agg(*[F.sum(name).alias(name) for name in names]).toArrow()  # UNITS rows at most
    table = np.zeros((UNITS, 2 * CLASSES))
    table[found["unit"].to_numpy()] = np.stack([found[name].to_numpy() for name in names], axis=1)
    return table[:, :CLASSES], table[:, CLASSES:]


def _chances(after: np.ndarray, class_of: np.ndarray) -> np.ndarray:
    """How much more likely than by chance each class comes after each class, as a logarithm."""
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs, class_of, after)
    sizes = pairs.sum(axis=0) + 1.0
    return np.log((pairs + 0.1) / (sizes[:, None] * sizes))


def _exchange(before: np.ndarray, after: np.ndarray, class_of: np.ndarray, turn: int) -> np.ndarray:
    """Move every second unit to the class that makes its neighbours and itself most likely; ends keep class 0."""
    chances = _chances(after, class_of)
    gain = after @ chances.T + before @ chances
    gain[:, 0] = -np.inf
    moved = np.where(before.any(axis=1) & ((np.arange(UNITS) + turn) % 2 == 0), gain.argmax(axis=1), class_of)
    moved[0] = 0
    return moved


def fit_units(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Exchange units between classes over all training texts: the class of each unit, and the chances of class pairs."""
    class_of = 1 + np.arange(UNITS) % (CLASSES - 1)
    class_of[0] = 0
    for turn in range(PASSES):
        class_of = _exchange(*_neighbour_classes(encoded, class_of), class_of, turn)
    return class_of, _chances(_neighbour_classes(encoded, class_of)[1], class_of)


def place_rare_words(encoded: DataFrame, class_of: np.ndarray, chances: np.ndarray) -> DataFrame:
    """``word_hash, class, n`` of every rare word of the training texts: the class that suits its own neighbours best.

    Each row of texts sends a rare word once, with the pairs of classes it stands
    between; sorted by word, they are summed while they stream through a task.
    """
    gains = (chances[:, None, :] + chances.T[None, :, :]).reshape(CLASSES * CLASSES, CLASSES)  # by class before and after
    gains[:, 0] = -np.inf  # only ends have class 0

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, words, endings in _arrays(batch, "tokens", "words", "endings"):
                classes = np.concatenate(([0], np.concatenate((class_of[: 1 + OWN_UNITS], class_of[endings]))[tokens]))
                at = np.flatnonzero(tokens > OWN_UNITS)  # never the last one, which is an end
                at = at[np.argsort(tokens[at], kind="stable")]
                between = (classes[at] * CLASSES + classes[at + 2]).astype(np.int16)
                ends = np.cumsum(np.bincount(tokens[at] - 1 - OWN_UNITS, minlength=len(words)))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(between))
                yield pa.RecordBatch.from_arrays([pa.array(words), lists], ["word_hash", "between"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(words: np.ndarray, sums: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(sums.argmax(axis=1).astype(np.int32)), pa.array(n)], ["word_hash", "class", "n"])

        words, sums, n = np.zeros(0, dtype=np.int64), np.zeros((0, CLASSES)), np.zeros(0, dtype=np.int64)  # the word that may go on
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sizes = part["between"].value_lengths().to_numpy().astype(np.int64)
                own = np.add.reduceat(gains[part["between"].flatten().to_numpy()], np.cumsum(sizes) - sizes)
                words, sums, n = np.concatenate((words, part["word_hash"].to_numpy())), np.concatenate((sums, own)), np.concatenate((n, sizes))
                first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
                words, sums, n = words[first], np.add.reduceat(sums, first), np.add.reduceat(n, first)
                yield rows(words[:-1], sums[:-1], n[:-1])
                words, sums, n = words[-1:], sums[-1:], n[-1:]
        yield rows(words, sums, n)

    found = encoded.select("tokens", "words", "endings").mapInArrow(neighbours, "word_hash long, between array<smallint>")
    return found.repartition("word_hash").sortWithinPartitions("word_hash").mapInArrow(choose, "word_hash long, class int, n long")


def _listed(found: DataFrame) -> DataFrame:
    """``of_block, places, found_classes, found_n``: the rows of ``found`` (``of_block, place, class, n``) of each block as lists.

    Tasks send lists, sorted by block, so that few bytes are shuffled. Then a task
    holds one block's numbers; an aggregation would hold those of many, as an object each.
    """
    names = ["of_block", "places", "found_classes", "found_n"]
    kinds = (np.int32, np.int8, np.int64)

    def lists(blocks: np.ndarray, starts: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
        ends = pa.array(np.append(starts, len(columns[0])), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(blocks), *(pa.ListArray.from_arrays(ends, pa.array(column)) for column in columns)], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            blocks, *columns = (np.concatenate([part[i].to_numpy() for part in parts]) for i in range(4))
            order = np.argsort(blocks, kind="stable")
            blocks = blocks[order]
            starts = np.flatnonzero(np.concatenate(([True], blocks[1:] != blocks[:-1])))
            return lists(blocks[starts], starts, [column[order].astype(kind) for column, kind in zip(columns, kinds)])

        parts, size = [], 0
        for batch in batches:
            if len(batch):
                parts.append(batch)
                size += len(batch)
            if size >= BLOCK_TOKENS:
                yield packed(parts)
                parts, size = [], 0
        if parts:
            yield packed(parts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(block: int, parts: list[list[np.ndarray]]) -> pa.RecordBatch:
            return lists(np.array([block]), np.array([0]), [np.concatenate(values) for values in zip(*parts)])

        last, parts = None, []
        for batch in batches:
            for block, columns in zip(batch["of_block"].to_pylist(), _arrays(batch, *names[1:])):
                if parts and block != last:
                    yield joined(last, parts)
                    parts = []
                last = block
                parts.append(columns)
        if parts:
            yield joined(last, parts)

    schema = "of_block long, places array<int>, found_classes array<tinyint>, found_n array<long>"
    sent = found.select("of_block", "place", "class", "n").mapInArrow(send, schema)
    return sent.repartition("of_block").sortWithinPartitions("of_block").mapInArrow(gather, schema)


def _with_classes(encoded: DataFrame, rare_words: DataFrame, class_of: np.ndarray, vocabulary: Vocabulary) -> DataFrame:
    """``held_out, doc_id, size, n_known, count_score, classes``, many texts in one row.

    ``n_known`` counts a text's tokens that were seen in training, and ``count_score``
    sums log10(count + 1) over all of them.
    """
    wanted = encoded.select(F.col("block").alias("of_block"), F.posexplode("words").alias("place", "word"))
    found = _listed(wanted.join(rare_words, F.col("word") == F.col("word_hash")))
    kept, counts, n_texts = ["held_out", "doc_id", "size"], vocabulary.counts, vocabulary.n_texts
    joined = encoded.join(found, F.col("block") == F.col("of_block"), "left").select(
        *kept, "tokens", "endings", *[F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(c) for c, kind in (("places", "int"), ("found_classes", "tinyint"), ("found_n", "long"))]
    )

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.zeros(1 + OWN_UNITS, dtype=np.int64)
        frequent[: 1 + len(counts)] = np.concatenate(([n_texts], counts))
        for batch in batches:
            rows = _arrays(batch, "size", "tokens", "endings", "places", "found_classes", "found_n")
            for row, (sizes, tokens, endings, places, found_classes, found_n) in enumerate(rows):
                class_of_token = np.concatenate((class_of[: 1 + OWN_UNITS], class_of[endings])).astype(np.int8)
                class_of_token[1 + OWN_UNITS + places] = found_classes
                n_of_token = np.concatenate((frequent, np.zeros(len(endings), dtype=np.int64)))
                n_of_token[1 + OWN_UNITS + places] = found_n
                starts = np.cumsum(sizes, dtype=np.int64) - sizes
                known = np.add.reduceat((n_of_token > 0)[tokens].astype(np.int64), starts)
                scores = np.add.reduceat(np.log10(n_of_token + 1.0)[tokens], starts)
                lists = [pa.array([values], pa.list_(kind)) for values, kind in ((known, pa.int64()), (scores, pa.float64()), (class_of_token[tokens], pa.int8()))]
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(row, 1) for c in kept), *lists], [*kept, "n_known", "count_score", "classes"])

    schema = "held_out boolean, doc_id array<long>, size array<int>, n_known array<long>, count_score array<double>, classes array<tinyint>"
    return write_snapshot(joined.mapInArrow(classify, schema), new_run_dir(encoded.sparkSession, "classed_texts"), BLOCKS_HELD)


def count_classes(classed: DataFrame, words: np.ndarray) -> ClassModel:
    """Transitions and emissions of the training texts; ``words`` is the number of distinct words by class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, dtype=np.int64)
        for batch in batches:
            classes = np.concatenate(([0], batch["classes"].flatten().to_numpy())).astype(np.int64)
            total += np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=CLASSES * CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES * CLASSES)), pa.array(total)], ["pair", "n"])

    pairs = np.zeros(CLASSES * CLASSES)
    for row in classed.select("classes").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row.pair] = row.n
    pairs = pairs.reshape(CLASSES, CLASSES)
    tokens = pairs.sum(axis=0)
    shares = (tokens + 1) / (tokens + 1).sum()
    return ClassModel(np.log10((pairs + shares) / (pairs.sum(axis=1, keepdims=True) + 1)), np.log10(tokens + words + 1))


def _class_scores(classed: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id, held_out, n_known, count_score, n_tokens, class_score`` (without the part that word counts add), a text in a row."""
    names = ["doc_id", "held_out", "n_known", "count_score", "n_tokens", "class_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (sizes, classes) in enumerate(_arrays(batch, "size", "classes")):
                steps = model.transitions[np.concatenate(([0], classes[:-1])), classes] - model.totals[classes]
                sums = np.add.reduceat(steps, np.cumsum(sizes, dtype=np.int64) - sizes)
                held_out = pa.array(np.full(len(sizes), batch["held_out"][row].as_py()))
                doc_id, n_known, count_score = (batch[c][row].values for c in ("doc_id", "n_known", "count_score"))
                yield pa.RecordBatch.from_arrays([doc_id, held_out, n_known, count_score, pa.array(sizes.astype(np.int64)), pa.array(sums)], names)

    return classed.mapInArrow(score, "doc_id long, held_out boolean, n_known long, count_score double, n_tokens long, class_score double")


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every row of ``documents`` (``doc_id, text, held_out``) by a model of the rows that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by word counts alone) and ``score`` (by the
    class model), both log10 of the text's probability. Each text is its words and
    one end; a NULL text is an end alone. An unseen word gets the share of one
    more word, in the corpus and in its class. A NULL ``held_out`` is false.
    Perplexity is ``10 ** (-score / n_tokens)``.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    vocabulary = count_words(documents.where("not held_out"))
    encoded = _encode(documents, vocabulary)
    training = encoded.where("not held_out")
    class_of, chances = fit_units(training)
    rare_words = write_snapshot(place_rare_words(training, class_of, chances), new_run_dir(documents.sparkSession, "rare_words"))
    words = np.bincount(class_of[: 1 + len(vocabulary.known)], minlength=CLASSES)  # the end counts as a word
    for row in rare_words.groupBy("class").agg(F.count("*").alias("words")).collect():
        words[row["class"]] += row.words
    classed = _with_classes(encoded, rare_words, class_of, vocabulary)
    scored = _class_scores(classed, count_classes(classed.where("not held_out"), words))
    every_token = F.lit(float(np.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("count_score") - F.col("n_tokens") * every_token).alias("base_score"),
        (F.col("count_score") + F.col("class_score")).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; those whose id has a checksum of 2 modulo 7 are held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out))
