from __future__ import annotations

import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hiremart.llm import queries
from hiremart.llm.bpe import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    Tokenizer,
    TreeEncoder,
    tokenize,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    frame,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_text(encoder: TreeEncoder, text: str) -> list[int]:
    return encoder.ids(pa.array(["à", text, " x"]))[1].as_py()


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def standard(ranks):
    return build_reference_encoding(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return TreeEncoder(ranks)


@settings(max_examples=500)
@given(
    st.text(
        st.characters(max_codepoint=0x7FF)
        | st.sampled_from("' \n\t\x1c\x85　stvel急🚂"),
        max_size=80,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoder, standard, text):
    assert encode_text(encoder, text) == standard.encode_ordinary(text)


@pytest.mark.parametrize(
    "unit", ["a", "ab", " ", " \n", "-", "7", "急募", "it's  \n\n", "<|endoftext|> "]
)
def test_encoding_matches_tiktoken_for_long_repeated_sequences(encoder, standard, unit):
    assert encode_text(encoder, unit * 20_001) == standard.encode_ordinary(
        unit * 20_001
    )


def test_encoding_matches_tiktoken_for_long_word(encoder, standard):
    word = "".join(generate_words(random.Random(1), 5000))
    assert encode_text(encoder, word) == standard.encode_ordinary(word)


@settings(max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc"), min_size=3, max_size=3),
)
def test_join_is_associative_for_any_vocabulary(merges, parts):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(merges, start=256)
    }
    encoder = TreeEncoder(ranks)
    full_text = "".join(parts)
    a, b, c = (encoder.encoding(part.encode()) for part in parts)
    assert (
        encoder.join(encoder.join(a, b), c)
        == encoder.join(a, encoder.join(b, c))
        == encoder.merged(full_text.encode())
    )
    assert encode_text(encoder, full_text) == build_reference_encoding(
        ranks
    ).encode_ordinary(full_text)


def test_tokenize_and_decode_round_trip(spark, standard):
    tokenizer = Tokenizer.from_file(spark)
    rows = make_edge_case_rows(1)
    result_df = tokenize(frame(spark, rows), tokenizer, verify=True).withColumn(
        "decoded", tokenizer.decode(F.col("ids"))
    )
    expected = [
        (doc_id, standard.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.collect(),
        [(doc_id, ids, len(ids), data) for doc_id, ids, data in expected],
    )
    assert tokenize(frame(spark, []), tokenizer).collect() == []


def test_decode_returns_null_for_unknown_token_ids(spark):
    ids_df = spark.createDataFrame(
        [([104, 105],), (None,), ([],), ([104, None],), ([-5],), ([999],)],
        "ids array<int>",
    )
    decoded_df = ids_df.coalesce(1).select(
        Tokenizer(spark, BYTE_RANKS).decode(F.col("ids"))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"hi",
        None,
        b"",
        None,
        None,
        None,
    ]


def test_verify_rejects_vocabulary_with_duplicate_ranks(spark):
    with pytest.raises(PythonException, match="share a rank"):
        tokenize(
            frame(spark, [(1, "a")]),
            Tokenizer(spark, BYTE_RANKS | {b"zz": ord("a")}),
            verify=True,
        ).collect()


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer(spark, {b"a": 0})


def test_token_round_trip_query_digests_match_tiktoken(spark, data_dir, standard):
    expected = []
    for doc_id, text, *_ in read_table_rows(f"{data_dir}/sf0.01", "documents"):
        ids = standard.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(
        queries.token_round_trip(spark, f"{data_dir}/sf0.01").collect(), expected
    )
