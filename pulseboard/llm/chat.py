"""Turn conversations into token ids with a loss mask for chat training.

Every segment of a message is encoded by itself, so no token ever spans the
border between a text and the template, and turns are marked with reserved ids
that no text can produce. Control strings that occur inside a text are escaped as
well, which keeps the template unambiguous once the ids are written out as text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's authors split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MESSAGES = "conv_id long, turn long, role string, ids array<int>, mask array<boolean>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    r"""Put one more backslash into everything of the form ``<|``, ``<\|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class ChatFormat:
    """The template over one vocabulary; turn marks take the two ids after the last one of the vocabulary."""

    def __init__(self, vocabulary: bytes):
        self.encoding = _encoding(vocabulary)
        self.start = self.encoding.max_token_value + 1
        self.end = self.start + 1

    def encode(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of one message, and a mask that is true for its text if the trained role says it."""
        header, body, line_end = map(self.encoding.encode_ordinary, (escape(role) + "\n", escape(text), "\n"))
        ids = np.concatenate([[self.start], header, body, [self.end], line_end]).astype(np.int32)
        steps = np.zeros(len(ids) + 1, dtype=np.int8)
        if role == TRAINED_ROLE:
            steps[1 + len(header)] += 1
            steps[1 + len(header) + len(body)] -= 1
        return ids, np.cumsum(steps)[:-1].astype(bool)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids without turn marks, still escaped."""
        return self.encoding.decode_bytes(ids.tolist()).decode()


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """Contents of a vocabulary file (under 1 MB) in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def format_messages(conversations: DataFrame, vocabulary: bytes) -> DataFrame:
    """``conv_id, turn, role, ids, mask`` of every message; a conversation is its messages in order, end to end.

    Messages stay rows of their own, so a conversation of any length is formatted
    by many tasks. NULL texts and roles are empty; further columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatFormat(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):  # ids take more room than the text
                part = batch.slice(at, 500)
                messages = [chat.encode(role, text) for role, text in zip(part["role"].to_pylist(), part["text"].to_pylist())]
                ids, masks = zip(*messages)
                columns = [part["conv_id"], part["turn"], part["role"], pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "ids", "mask"])

    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text).mapInArrow(encode, MESSAGES)


class _Reader:
    """Reads one conversation back from its ids, message by message."""

    def __init__(self, chat: ChatFormat):
        self.chat, self.turns, self.loss = chat, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, ids: np.ndarray, mask: np.ndarray) -> None:
        end = int(np.flatnonzero(ids == self.chat.end)[0])
        content, after = self.chat.decode(ids[1:end]), self.chat.decode(ids[end + 1 :])
        role, text = map(unescape, content.split("\n", 1))
        trained = unescape(self.chat.decode(ids[mask]))
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(trained.encode())
        self.n_turns += 1
        self.loss_chars += len(trained)
        self.formatted_chars += len(TURN_START) + len(content) + len(TURN_END) + len(after)

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def read_back(messages: DataFrame, vocabulary: bytes) -> DataFrame:
    """What formatted messages say, one row per ``conv_id``, to compare with the conversations they came from.

    Returns ``n_turns``; ``turns_sha256``, the digest of role, line feed, text and
    line feed of all turns; ``loss_chars`` and ``loss_sha256`` of all text under
    the mask; and ``formatted_chars``, the length of the conversation with its
    template. Messages of equal turn are taken in order of their ids. A digest
    needs a conversation in order, so each is read by one task, but only a batch
    of its messages is in memory at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatFormat(vocabulary)
        names = [field.split()[0] for field in DIGESTS.split(", ")]
        current, reader = None, None
        for batch in batches:
            done = []
            for conv_id, ids, mask in zip(batch["conv_id"].to_pylist(), batch["ids"], batch["mask"]):
                if reader is None or conv_id != current:
                    done += [reader.row(current)] if reader else []
                    current, reader = conv_id, _Reader(chat)
                reader.add(ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
        if reader:
            yield pa.RecordBatch.from_arrays([pa.array([value], pa.int64() if i == 0 else None) for i, value in enumerate(reader.row(current))], names)

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
    return ordered.select("conv_id", "ids", "mask").mapInArrow(read, DIGESTS)
