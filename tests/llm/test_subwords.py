"""Subword ids against the library that defines them, over texts that the tests make up."""

from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece

from pulseboard.llm import subwords

PARTS = [*"  \n\tabcst,.▁\x00 é日😀�", "ing", "tion", "  ", " the", "<s>", "</s>", "<0x0A>", "<unk>", "é"]


@pytest.fixture(scope="module")
def model():
    return subwords.read_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def texts_of(seed: int, n: int, parts: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, parts))) for _ in range(n)]


def test_ids_equal_those_of_the_library(model, library):
    ours = subwords.Subwords(model)
    for text in [*texts_of(1, 20000, 25), "a" * 5000, " " * 5000, "ab" * 3000 + "日本" * 3000, *texts_of(2, 3, 20000)]:
        assert ours.encode(text) == library.encode(text)


def test_any_ids_decode_as_in_the_library(model, library):
    ours, rng = subwords.Subwords(model), random.Random(3)
    space = ours.ids["▁"]
    for _ in range(20000):
        ids = [rng.choice([0, 1, 2, space, rng.choice(ours.byte_ids), rng.randrange(len(ours.surfaces))]) for _ in range(rng.randint(0, 6))]
        assert ours.decode(ids) == library.decode(ids)


def test_rows_come_back_whole(spark, model, library):
    texts = [*texts_of(4, 300, 12), None, "", "same", "same", "long text " * 40000]
    rows = spark.createDataFrame([(i % 302, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    found = subwords.decode_texts(subwords.encode_texts(rows, model), model).collect()
    want = sorted((i % 302, library.encode(t or "", add_eos=True), t or "") for i, t in enumerate(texts))
    assert sorted((r.doc_id, r.ids, r.text.replace("▁", " ")) for r in found) == [(i, ids, t.replace("▁", " ")) for i, ids, t in want]
    assert subwords.encode_texts(rows.limit(0), model).count() == 0


def test_digests_of_all_documents(spark, sf0001, library):
    found = {r.doc_id: r for r in subwords.document_subwords(spark, sf0001).collect()}
    for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        ids, r = library.encode(row.text or "", add_eos=True), found[row.doc_id]
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_other_kinds_of_models_are_refused(model):
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="changes texts"):
        subwords.Subwords(spec.SerializeToString())
