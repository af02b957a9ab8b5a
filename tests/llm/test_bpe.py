"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm import bpe
from tests.llm.texts import ODD_TEXTS, documents, generate_prose
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows

EDGE_CASE_TEXTS = [
    "It's 2024: we'll SEE'S 'd ''ll ΟΔΟΣ ǅ ﬁ Å",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| </w> a</w>",
    "a" * 3001 + " " + "ab" * 2000 + " " + "!" * 777 + " hahahahaha .......",
    "日本語　テキスト 한국어 한 👩‍👩‍👧 \u0085x​ ́a",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return bpe._Encoder(
        bpe._build_bpe_tables(
            json.loads(Path(bpe.default_tokenizer_path()).read_text())
        )
    )


@pytest.fixture(scope="module")
def codec(spark):
    return bpe.BytePairCodec(spark)


def test_encode_and_decode_match_reference_tokenizer(spark, codec, library):
    rows = [
        *enumerate([*ODD_TEXTS, *EDGE_CASE_TEXTS, generate_prose(50_000, 1, "de")]),
        (None, "twice"),
        (None, "twice"),
    ]
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (doc_id, ids, library.decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in zip(rows, expected_ids)
    ]
    encoded_df = codec.encode(
        documents(spark, rows, "ids", "decoded"), with_decoded=True
    )
    assert_rows_equal(encoded_df, expected)
    assert_rows_equal(
        codec.decode(encoded_df), [(doc_id, text) for doc_id, _, text in expected]
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_readable_decoding_restores_normalized_words(spark, codec):
    text = "grüße aus 東京 , <|endoftext|> thshwhble !"
    assert_rows_equal(
        codec.decode(codec.encode(documents(spark, [(1, text)])), readable=True),
        [(1, text)],
    )


def test_handles_invalid_token_ids_and_empty_input(spark, codec):
    edge_case_df = create_df(
        spark,
        [(1, None), (2, []), (3, [None, -1, 10**6, 320])],
        "doc_id bigint, ids array<int>",
    )
    assert_rows_equal(codec.decode(edge_case_df), [(1, ""), (2, ""), (3, "a</w>")])
    assert collect_rows(codec.decode(codec.encode(documents(spark, [])))) == []


def test_encodes_concatenated_vocab_words_with_small_caches(
    encoder, library, monkeypatch
):
    for limit_name in ("REMEMBERED_WORDS", "REMEMBERED_PAIRS", "WORDS_PER_TRIE"):
        monkeypatch.setattr(bpe, limit_name, 500)
    rng = random.Random(1)
    subwords = sorted(token.removesuffix("</w>") for token in library.get_vocab())
    for _ in range(4):
        text = " ".join(
            "".join(rng.choices(subwords, k=rng.randint(1, 3))) for _ in range(5000)
        )
        assert (
            encoder.encode(pa.array([text]))[0].as_py()
            == library.encode(text, add_special_tokens=False).ids
        )


def test_encodes_code_points_across_latin_fast_path_boundary(encoder, library):
    texts = [
        f"{chr(code)} a{chr(code)}'s {chr(code)}1{chr(code)}." for code in range(0x400)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text("ab'sl. \n1"))
def test_arbitrary_text_matches_reference_tokenizer(encoder, library, text):
    assert (
        encoder.encode(pa.array([text]))[0].as_py()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_rejects_unsupported_tokenizer_model(spark):
    with pytest.raises(ValueError, match="ends of words"):
        bpe.BytePairCodec(
            spark,
            str(Path(bpe.default_tokenizer_path()).with_name("byte_bpe_50k.json")),
        )
