"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import base64
import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.bpe import ByteBpe, decode_ids, encode_texts
from tallymill.llm.pieces import SPLIT_PATTERN
from tallymill.llm.tables import VOCABULARY_FILE, load_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_documents

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = [*"  \n\t'sSé1٣½!😀\u2003\xa0\x1c\x85", "re", "ll"]


def make_tiktoken_encoder(ranks: dict[bytes, int] | None = None):
    if ranks is None:
        lines = (
            Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode(tokenizer: ByteBpe, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def both():
    return load_tokenizer(), make_tiktoken_encoder()


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(), max_size=8))
def test_matches_tiktoken_on_arbitrary_text(both, texts):
    assert encode(both[0], texts) == list(map(both[1], texts))


def test_matches_tiktoken_on_whitespace_contractions_and_varied_piece_lengths(both):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 10)))
        for _ in range(5000)
    ]
    texts += [
        "".join(rng.choices("thein", k=length))
        for length in [*range(140), 511, 512, 513, 4000]
    ]
    texts += [char * length for char in "a .0é" for length in (7, 500, 3001)]
    assert encode(both[0], texts) == list(map(both[1], texts))


@pytest.mark.parametrize("seed", range(3))
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 6))).encode() for _ in range(80)
    )
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("abc", k=length))
        for length in [*range(1, 9)] * 50 + [100, 900]
    ]
    assert encode(ByteBpe(ranks), texts) == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_vocabulary_requires_all_bytes_but_merges_are_optional():
    assert encode(ByteBpe(BYTE_RANKS), ["aé"]) == [list("aé".encode())]
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_edge_case_documents_round_trip(spark, both):
    tokenizer, tiktoken_encode = both
    decoded_df = decode_ids(
        encode_texts(documents(spark, edge_case_documents(), clashing=True), tokenizer),
        tokenizer,
    )
    rows = [(doc_id, text or "") for doc_id, text in edge_case_documents()]
    expected = [
        (doc_id, ids := tiktoken_encode(text), len(ids), text.encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        decoded_df.select("doc_id", "token_ids", "n_tokens", "decoded"), expected
    )


def test_null_and_unknown_ids_decode_to_replacement_character(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([97, None, 256, -1],)], "token_ids array<int>"
    )
    expected = [(b"",), (b"",), ("a\ufffd\ufffd\ufffd".encode(),)]
    assert_same_rows(decode_ids(df, ByteBpe(BYTE_RANKS)).select("decoded"), expected)
