"""Encode texts as the ids of a SentencePiece BPE vocabulary, and decode ids back to text.

An encoding built by merges has a local property: pieces encode a text exactly if
merging any two neighbours again from their characters gives these same two. So
each position takes the longest piece that is compatible with the one before it,
and goes back to a shorter one where nothing fits. A prefix of a text has only one
encoding, so a position that once failed never has to be tried again, which keeps
the work in proportion to the text.
"""

from __future__ import annotations

import codecs
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MODEL = "piece_bpe_32k.model"
#: Stands for a space within pieces.
SPACE = "▁"
LETTER = r"[^\W\d_]"
#: Encoded words and compared pairs of pieces that a Python worker remembers, and the longest such word.
REMEMBERED_WORDS, REMEMBERED_PAIRS, REMEMBERED_LENGTH = 800_000, 2_000_000, 40
_BATCH_ROWS = 500


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _replace_each_byte)


class Subwords:
    """One vocabulary; ``model`` is the content of its file.

    Takes BPE models that leave the text as it is but for a space in front, and
    that write unknown characters as bytes.
    """

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        trainer, normalizer = spec.trainer_spec, spec.normalizer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix:
            raise ValueError("not a BPE model with byte fallback and spaces before words")
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.add_dummy_prefix:
            raise ValueError("the model changes texts before it encodes them")
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if any(piece.type in (kinds.USER_DEFINED, kinds.UNUSED) for piece in spec.pieces):
            raise ValueError("the model has user-defined or unused pieces")
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end = library.eos_id()
        self.ids = {piece.piece: i for i, piece in enumerate(spec.pieces) if piece.type == kinds.NORMAL}
        self.scores = {piece.piece: piece.score for piece in spec.pieces if piece.type == kinds.NORMAL}
        self.byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.surfaces = [
            bytes([int(piece.piece[3:5], 16)]) if piece.type == kinds.BYTE
            else piece.piece.replace(SPACE, " ").encode() if piece.type == kinds.NORMAL
            else trainer.unk_surface.encode() if piece.type == kinds.UNKNOWN
            else b""
            for piece in spec.pieces
        ]
        self.space_first = frozenset(i for piece, i in self.ids.items() if piece.startswith(SPACE))
        self.silent = frozenset(i for i, piece in enumerate(spec.pieces) if piece.type == kinds.CONTROL)
        self.finder = ahocorasick.Automaton()
        self.shorter: dict[str, str | None] = {}  # the longest piece that a piece starts with
        reachable = {piece for piece in self.ids if self.merge(piece) == [piece]}  # others never come out of merges
        for piece in reachable:
            self.finder.add_word(piece, (piece, len(piece) - 1))
            self.shorter[piece] = next((piece[:end] for end in range(len(piece) - 1, 0, -1) if piece[:end] in reachable), None)
        self.finder.make_automaton()
        self.words = re.compile(self._word_pattern())
        self.alphabet = frozenset(piece for piece in self.ids if len(piece) == 1)
        self.compatible: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.n_compatible = 0
        self.remembered: dict[str, tuple[int, ...]] = {}

    def _word_pattern(self) -> str:
        """Finds words that can be encoded apart, as no piece reaches from one into the next."""
        neighbours = {pair for piece in self.ids for pair in pairwise(piece)}
        if "\n" in self.ids or any(right == SPACE != left for left, right in neighbours):
            return r"(?s).+"
        letter = re.compile(LETTER).match
        if any(bool(letter(left)) != bool(letter(right)) for left, right in neighbours if left != SPACE):
            return f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
        return rf"{SPACE}*{LETTER}+|{SPACE}*(?:(?![{SPACE}\n])[\W\d_])+|{SPACE}+|\n"

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text, merged one pair at a time: the best score first, then the leftmost."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits_after(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay as they are when their characters are merged together."""
        self.n_compatible += 1
        if self.n_compatible > REMEMBERED_PAIRS:
            self.compatible.clear()
            self.n_compatible = 0
        fits = self.compatible[left][right] = not left or self.merge(left + right) == [left, right]
        return fits

    def _encode_known(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        longest: list[str | None] = [None] * len(text)
        for last, (piece, back) in self.finder.iter(text):
            longest[last - back] = piece  # shorter ones come first
        failed = bytearray(len(text) + 1)
        pieces, at, length, shorter = [""], 0, len(text), self.shorter
        while at < length:
            left = pieces[-1]
            checked = self.compatible[left]
            piece = longest[at]
            while piece:
                if not failed[at + len(piece)]:
                    fits = checked.get(piece)
                    if fits if fits is not None else self._fits_after(left, piece):
                        pieces.append(piece)
                        at += len(piece)
                        break
                piece = shorter[piece]
            else:
                failed[at] = 1
                at -= len(pieces.pop())
        return pieces[1:]

    def _encode_word(self, word: str) -> tuple[int, ...]:
        if self.alphabet.issuperset(word):
            return tuple([self.ids[piece] for piece in self._encode_known(word)])
        ids: list[int] = []
        for known, part in groupby(word, self.alphabet.__contains__):
            text = "".join(part)
            ids += [self.ids[piece] for piece in self._encode_known(text)] if known else [self.byte_ids[byte] for byte in text.encode()]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, without an end."""
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        remembered = self.remembered
        new = set(words).difference(remembered)
        for word in new:
            remembered[word] = self._encode_word(word)
        ids = list(chain.from_iterable(map(remembered.__getitem__, words)))
        if len(remembered) > REMEMBERED_WORDS:
            remembered.clear()
        else:
            for word in new:
                if len(word) > REMEMBERED_LENGTH:
                    del remembered[word]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; control ids are silent, and each byte of a broken character becomes U+FFFD."""
        spoken = [list(run) for silent, run in groupby(ids, self.silent.__contains__) if not silent]
        text = "".join([b"".join([self.surfaces[i] for i in run]).decode(errors="replace_each_byte") for run in spoken])
        return text[1:] if spoken and spoken[0][0] in self.space_first else text


@lru_cache(maxsize=2)
def _subwords(model: bytes) -> Subwords:
    return Subwords(model)  # tasks of one worker share it


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """Content of a model file (under 1 MB) in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids`` of every row: its whole ``text`` as ids, and an end.

    A NULL text is empty. Rows stay apart even if they repeat an id; other columns
    are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _subwords(model)
        for batch in batches:
            for at in range(0, len(batch), _BATCH_ROWS):
                part = batch.slice(at, _BATCH_ROWS)
                ids = [np.array(subwords.encode(text.as_py()) + [subwords.end], dtype=np.int32) for text in part["text"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the ``text`` that its ids stand for; NULL ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _subwords(model)
        for batch in batches:
            for at in range(0, len(batch), _BATCH_ROWS):
                part = batch.slice(at, _BATCH_ROWS)
                texts = [subwords.decode(ids.as_py() or []) for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_subwords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text they decode to."""
    model = read_model()
    decoded = decode_texts(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
