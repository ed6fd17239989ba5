from __future__ import annotations

import random

import pytest

import corpus_pipeline
from hiremart.llm.scratch import stored
from tests.llm.samples import frame, make_edge_case_rows, generate_words, words_of


def documents() -> list[tuple]:
    """Return clean documents, followed by cases that exercise each of the first three stages."""
    rng = random.Random(12)
    clean_docs = [generate_words(rng, 120) for _ in range(12)]
    rewrapped = "\n".join(
        " ".join(clean_docs[2][start : start + 30]) for start in range(0, 120, 30)
    )
    cases = [
        "too short",
        " ".join(clean_docs[0]),
        " ".join(clean_docs[1]) + "\nits own last line",
        rewrapped,
    ]
    return [
        *(
            (doc_id, " ".join(words), "en", "ab"[doc_id % 2])
            for doc_id, words in enumerate(clean_docs)
        ),
        *((doc_id, text, "en", "a") for doc_id, text in enumerate(cases, start=100)),
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(
        [(0, 1, 0)], "doc_id long, quality int, toxic int"
    ).write.parquet(f"{path}/labels.parquet")
    frame(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs, outputs = frame(spark, documents()), []
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(docs := stored(stage(spark, docs, folder), name))
    assert all(output.dtypes == frame(spark, []).dtypes for output in outputs[:-1])

    filtered, line_deduped, deduped, mixed, encoded = (
        output.collect() for output in outputs
    )
    assert [
        sorted(row.doc_id for row in rows) for rows in (filtered, line_deduped, deduped)
    ] == [[*range(12), *case_ids] for case_ids in ([101, 102, 103], [102, 103], [102])]
    assert [row.text for row in deduped if row.doc_id == 102] == ["its own last line"]
    word_counts = [
        sum(len(words_of(row.text)) for row in mixed if row.source == source)
        for source in "ab"
    ]
    assert word_counts == [round(1444 * 5 / 7), round(1444 * 2 / 7)]
    assert sorted(row.doc_id for row in encoded if row.n_tokens) == sorted(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, folder, name, stage):
    all_ids = {1, 2, 3, 4, 5, 6, 7}
    expected = {
        "quality_rules": {5},
        "source_mixing": {4, 5, 6, 7},
        "bpe_encoding": {*all_ids, None},
    }
    result_df = stage(spark, frame(spark, make_edge_case_rows(1)), folder)
    assert {row.doc_id for row in result_df.collect()} == expected.get(name, all_ids)


def test_empty_corpus_produces_no_tokens(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
