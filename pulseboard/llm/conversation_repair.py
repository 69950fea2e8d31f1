"""Repair conversations so that user and assistant take turns, with the fewest changes.

A repaired conversation is empty, or an optional system message and then pairs of a
user's and an assistant's message. Each message is kept, given the other role or
deleted, and missing ones are inserted empty. The cheapest edits are found by
dynamic programming while a conversation streams through its task in order of
turns: only a few partial solutions are carried from message to message, and what
is needed to trace the best one back goes to disk once it grows large. So a
conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACES = " \t\n\x0b\x0c\r"
#: What may come next: anything, a first user, an assistant, another user.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: From any partial solution one can go on as from any other for less than this.
_CATCH_UP = 12
_HELD_BYTES = 1 << 22
_BATCH_ROWS = 500
MESSAGES = "conv_id long, position long, edit string, role string, text string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


class Spool:
    """A list that keeps its end in memory and the rest in a temporary file; reads forwards and backwards."""

    def __init__(self) -> None:
        self.held: list = []
        self.bytes = 0
        self.file, self.ends = None, [0]

    def append(self, item, size: int) -> None:
        self.held.append(item)
        self.bytes += size
        if self.bytes > _HELD_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(self.ends[-1])
            pickle.dump(self.held, self.file, pickle.HIGHEST_PROTOCOL)
            self.ends.append(self.file.tell())
            self.held, self.bytes = [], 0

    def _stored(self, start: int) -> list:
        self.file.seek(start)
        return pickle.load(self.file)

    def __iter__(self) -> Iterator:
        for start in self.ends[:-1]:
            yield from self._stored(start)
        yield from self.held

    def __reversed__(self) -> Iterator:
        yield from reversed(self.held)
        for start in reversed(self.ends[:-1]):
            yield from reversed(self._stored(start))


def _insert(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


class Edits:
    """Steps between sets of partial solutions, each worked out once.

    A set holds ``(state, cost)`` by state reached, in the order of the solutions'
    letters, with the cheapest at cost 0. As costs stay within a bound, there are few sets.
    """

    def __init__(self) -> None:
        self.steps: dict[tuple, tuple[int, tuple, int]] = {}
        self.back: list[dict[int, tuple[int, str]]] = []

    @staticmethod
    def _choices(state: int, initial: str, fault: str) -> Iterator[tuple[str, int, int]]:
        yield "D", state, DELETE
        if fault not in ("blank", "duplicate"):
            price = TRUNCATED if fault == "truncated" else 0
            if initial == "s" and state == START:
                yield "K", AFTER_SYSTEM, price
            following = _insert(state)
            fits = initial == ("a" if following == AFTER_ASSISTANT else "u")
            yield ("K", following, price) if fits else ("R", following, price + RETYPE)

    def step(self, solutions: tuple, initial: str, fault: str) -> tuple[int, tuple, int]:
        """Number of the step, the solutions after one more message, and the cost that all of them have added."""
        key = (solutions, initial, fault)
        if key not in self.steps:
            best: dict[int, tuple] = {}
            for rank, (state, cost) in enumerate(solutions):
                reached = state
                for inserted in range(3):
                    for letter, new, price in self._choices(reached, initial, fault):
                        option = (cost + inserted * INSERT + price, rank, "I" * inserted + letter, state)
                        best[new] = min(best.get(new, option), option)
                    reached = _insert(reached)
            least = min(option[0] for option in best.values())
            kept = {new: option for new, option in best.items() if option[0] <= least + _CATCH_UP}
            order = sorted(kept, key=lambda new: kept[new][1:3])
            self.steps[key] = len(self.back), tuple((new, kept[new][0] - least) for new in order), least
            self.back.append({new: (option[3], option[2]) for new, option in kept.items()})
        return self.steps[key]


class Conversation:
    """Takes the messages of one conversation in order, then tells the repair."""

    def __init__(self, conv_id: int | None, edits: Edits):
        self.conv_id, self.edits = conv_id, edits
        self.messages, self.steps = Spool(), Spool()
        self.solutions: tuple = ((START, 0),)
        self.cost = self.illegal = self.distinct_turns = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first_turn = self.last_turn = self.last_initial = None

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        """``fault`` is blank, duplicate, truncated or empty."""
        initial = role[:1]
        self.illegal += self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au")
        self.last_initial = initial
        if fault:
            self.faults[fault] += 1
        if turn is not None:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.distinct_turns += turn != self.last_turn
            self.last_turn = turn
        step, self.solutions, cost = self.edits.step(self.solutions, initial, fault)
        self.cost += cost
        self.steps.append(step, 8)
        self.messages.append((role, text), len(role) + len(text) + 100)

    def letters(self) -> tuple[int, Spool, str]:
        """Cost of the best repair, its letters by message from the last to the first, and what it inserts at the end."""
        ends = {START: "", AFTER_SYSTEM: "II", AFTER_USER: "I", AFTER_ASSISTANT: ""}
        cost, _, end, state = min((cost + len(ends[state]) * INSERT, rank, ends[state], state) for rank, (state, cost) in enumerate(self.solutions))
        letters = Spool()
        for step in reversed(self.steps):
            state, own = self.edits.back[step][state]
            letters.append(own, 60)
        return self.cost + cost, letters, end

    def repaired(self, letters: Spool, end: str) -> Iterator[tuple[str, str | None, str | None]]:
        """``edit, role, text`` in order; deleted messages have neither role nor text."""
        following = "user"
        for (role, text), own in zip(self.messages, reversed(letters)):
            for letter in own:
                if letter == "D":
                    yield letter, None, None
                    continue
                given = role if letter == "K" else following
                yield letter, given, "" if letter == "I" else text
                following = "assistant" if given[:1] == "u" else "user"
        for letter in end:
            yield letter, following, ""
            following = "assistant" if following == "user" else "user"


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[Conversation]:
    """Conversations from sorted batches, each once its last message has come."""
    edits, current = Edits(), None
    for batch in batches:
        for at in range(0, len(batch), _BATCH_ROWS):
            part = batch.slice(at, _BATCH_ROWS)
            for conv_id, *message in zip(*(column.to_pylist() for column in part.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        yield current
                    current = Conversation(conv_id, edits)
                current.add(*message)
    if current:
        yield current


def _in_batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    types = {"long": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, types[kind]) for name, kind in map(str.split, schema.split(", "))])
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), fields)], schema=fields)

    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str)) + 100
        if size > _HELD_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _fault(repeated: Column) -> Column:
    rest = F.rtrim(F.col("text"), F.lit(SPACES))
    return (
        F.when(rest == "", "blank")
        .when(repeated, "duplicate")
        .when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )


def in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``: each conversation in one partition, in order of turns, NULL turns first.

    Messages of the same turn are in order of role and text. A fault is the first
    that holds: blank, duplicate (the conversation had this role and text before), or truncated (does not
    end in a full stop, exclamation or question mark). All windows and sorts use the same partitions.
    """
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    messages = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    marked = messages.withColumn("repeated", earlier).select("conv_id", "turn", "role", "text", _fault(F.col("repeated")).alias("fault"))
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault") == "duplicate")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired messages of ``conversations`` (``conv_id, turn, role, text``): ``conv_id, position, edit, role, text``.

    ``edit`` is K (kept), R (given another role) or I (inserted), and ``position`` counts from 0.
    Blank and repeated messages go; a truncated one stays if deleting it does not pay. Of equally
    cheap repairs, the one whose letters come first is taken. NULL roles and texts
    are empty, NULL ids are one conversation, other columns are ignored. A conversation
    with nothing worth keeping has no rows.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conversation in _read(batches):
                _, letters, end = conversation.letters()
                kept = (edit for edit in conversation.repaired(letters, end) if edit[0] != "D")
                yield from ((conversation.conv_id, position, *edit) for position, edit in enumerate(kept))

        yield from _in_batches(rows(), MESSAGES)

    return in_order(conversations).mapInArrow(repair, MESSAGES)


def report_repairs(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and what its repair costs.

    Returns ``conv_id``; ``gaps``, missing numbers between the first and last turn; messages that are
    ``blank``, ``duplicate`` or ``truncated``; ``illegal`` neighbours by role; the ``cost`` of the repair; ``audit``, a
    letter for each edit in order (also D, deleted); and ``repaired_sha256``, the digest of
    the repaired ``role:text`` lines. Ids in ``expected`` (``conv_id``) that have no message get zeros
    and an empty repair.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for c in _read(batches):
                cost, letters, end = c.letters()
                digest, audit, separator = hashlib.sha256(), [], ""
                for letter, role, text in c.repaired(letters, end):
                    audit.append(letter)
                    if letter != "D":
                        digest.update(f"{separator}{role}:{text}".encode())
                        separator = "\n"
                gaps = 0 if c.first_turn is None else c.last_turn - c.first_turn + 1 - c.distinct_turns
                yield c.conv_id, gaps, *c.faults.values(), c.illegal, cost, "".join(audit), digest.hexdigest()

        yield from _in_batches(rows(), REPORT)

    found = in_order(conversations).mapInArrow(report, REPORT)
    if expected is None:
        return found
    ids = expected.select(F.col("conv_id").cast("long").alias("expected_id")).distinct()
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in _names(REPORT)[1:-2]]
    texts = F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")
    return ids.join(found, F.col("expected_id").eqNullSafe(F.col("conv_id")), "left").select(F.col("expected_id").alias("conv_id"), *counts, *texts)
