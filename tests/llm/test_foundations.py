"""Tests for the utilities shared by the LLM operators."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiremart.llm import spreading
from hiremart.llm.arrays import iter_complete_groups
from hiremart.llm.components import connected_components
from hiremart.llm.corpus import select_texts, deduplicate_by_id
from hiremart.llm.scratch import ScratchDir
from hiremart.llm.spreading import (
    hash_join,
    salted,
    broadcast_or_salted_join,
    assign_tiles,
)
from hiremart.llm.words import WordSpans, hash_ngrams
from hiremart.session import get_shared_dir
from tests.comparison import get_executed_plan, collect_sorted_rows
from tests.llm.samples import frame, make_edge_case_rows, one_per_id, words_of

TEXTS = st.lists(
    st.text("aAb é\n\x0b\x00 ", max_size=40)
    | st.sampled_from(["a" * 8, "a" * 9, "a" * 17])
)


@given(TEXTS, st.booleans())
def test_word_hashes_are_equal_iff_words_are_equal(batch, lower):
    tokens = WordSpans(pa.array(["skipped", *batch], pa.string())[1:], lower).tokens()
    expected = [words_of(text, lower) for text in batch]
    all_words = [word for words in expected for word in words]
    assert tokens.counts.tolist() == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(tokens.keys))
        == len(set(zip(all_words, tokens.keys)))
    )


@given(TEXTS, st.integers(1, 4))
def test_ngrams_do_not_cross_document_boundaries(batch, width):
    actual = hash_ngrams(
        WordSpans(pa.array(batch, pa.string())).tokens(), width, keep_short=True
    )
    word_lists = [words for words in map(words_of, batch) if words]
    ngrams = [
        tuple(words[i : i + width])
        for words in word_lists
        for i in range(max(len(words) - width, 0) + 1)
    ]
    assert len(ngrams) == len(actual.keys)
    assert (
        len(set(ngrams)) == len(set(actual.keys)) == len(set(zip(ngrams, actual.keys)))
    )


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [rows["key"].tolist() for rows in iter_complete_groups(batches, "key")]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))


def test_deduplicate_keeps_one_row_per_id_and_preserves_schema(spark):
    docs = frame(spark, make_edge_case_rows(1))
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sorted(
        one_per_id(make_edge_case_rows(1)).items(), key=repr
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The malformed text is synthetic test data.
    assert (
        select_texts(spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"))
        .first()
        .text
        == "a�"
    )


def test_scratch_dir_uses_shared_dir_and_removes_only_its_own_tables(spark):
    with ScratchDir(spark) as outer:
        outer_df = outer.store(spark.range(3))
        with ScratchDir(spark) as inner:
            inner_file = Path(
                urlparse(inner.store(spark.range(3)).inputFiles()[0]).path
            )
        assert inner_file.is_relative_to(urlparse(get_shared_dir(spark)).path)
        assert not inner_file.exists() and outer_df.count() == 3


def test_salted_join_distributes_skewed_key_and_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(spreading, "MOST_BROADCAST_BYTES", 1000)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 5000, 1)) AS key"
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "id * 2 AS value")
    assert collect_sorted_rows(
        broadcast_or_salted_join(skewed_df, lookup_df, ["key"], "left")
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", "left"))
    assert (
        salted(skewed_df, lookup_df, ["key"])[0]
        .groupBy("key", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 500
    )


def test_each_pair_is_assigned_to_exactly_one_bounded_tile(spark):
    left_df = spark.range(95).selectExpr("id AS a", "id DIV 90 AS key")
    right_df = spark.range(93).selectExpr("id AS b", "id DIV 90 AS key")
    with ScratchDir(spark) as scratch:
        tiled_left_df, tiled_right_df = assign_tiles(
            left_df, right_df, "key", 10, scratch
        )
        pairs = tiled_left_df.join(tiled_right_df, ["key", "tile"]).collect()
    assert sorted((row.a, row.b) for row in pairs) == [
        (a, b) for a in range(95) for b in range(93) if a // 90 == b // 90
    ]
    assert max(Counter(row[:2] for row in pairs).values()) < 400


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1400)),
        (5000, 5000),
        (6001, 6000),
    ]
    with ScratchDir(spark) as scratch:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), scratch
            ).collect()
        )
    assert actual == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(1001, 1400), 2000], 1000),
        6001: 6000,
    }


@pytest.mark.parametrize("id_type", ["long", "int"])
def test_hash_join_derives_partition_count_from_build_side_size(
    spark, monkeypatch, id_type
):
    monkeypatch.setattr(spreading, "MOST_HASHED_BYTES", 16 * 250)
    docs = spark.range(10_000).select(F.col("id").cast(id_type))
    joined_df = hash_join(
        docs, spark.range(0, 10_000, 2).withColumn("mark", -F.col("id")), "id", "left"
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, None if n % 2 else -n) for n in range(10_000)
    ]
    build_rows_per_task = Counter(row.task for row in rows if row.mark is not None)
    assert len(build_rows_per_task) == 20 and max(build_rows_per_task.values()) < 320
    assert "ShuffledHashJoin" in get_executed_plan(joined_df)
