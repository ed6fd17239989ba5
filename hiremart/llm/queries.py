"""Queries that run each operator with its production settings over the full Parquet tables in a directory.

The directory contains `documents`, `labels`, `embeddings` and `pages`. Large outputs are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.bpe import Tokenizer, tokenize
from hiremart.llm.identifiers import IDENTIFIER_KINDS
from hiremart.llm.language_model import score_ppm, score_unigrams, train_ppm
from hiremart.llm.line_dedup import dedup_lines
from hiremart.llm.main_text import (
    extract_main_text,
    label_pages_from_markup,
    learn_weights,
)
from hiremart.llm.mixing import plan_mix, assign_cyclic_weights
from hiremart.llm.near_duplicates import near_duplicate_classes
from hiremart.llm.nearest import top_inner_products
from hiremart.llm.passages import remove_repeated_passages
from hiremart.llm.personal_data import find_personal_data
from hiremart.llm.quality import assess_quality, calibrate
from hiremart.llm.quality_classifier import classify_quality, train_quality_classifier
from hiremart.llm.vectors import quantise

SOURCE_WEIGHTS = (5, 2, 1)
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
NUM_FOLDS = 10
LABEL_FOLDS, HELD_OUT_LABEL_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's well-formed identifiers, and all its spans as `kind:start:end`."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = F.concat(*(filter_by_kind(spans, kind) for kind in IDENTIFIER_KINDS))
        return F.array_join(
            F.transform(
                by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    spans = F.col("spans")
    well_formed = F.filter(spans, lambda span: span["well_formed"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(well_formed, kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(well_formed), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (F.size(spans) - F.size(well_formed)).cast("long").alias("n_discovered"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding, by inner product of the quantised vectors."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language's calibrated cutoffs."""
    docs = read_table(spark, data_dir, "documents")
    assessed = assess_quality(
        docs, calibrate(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assessed.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("reasons"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking at 80% Jaccard similarity of five-word shingles."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    tokenizer = Tokenizer.from_file(spark)
    return tokenize(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_weights(label_pages_from_markup(pages)))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with 80% word overlap with an earlier line, and count the lines removed per document."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "n_lines", F.size("removed_lines").alias("n_removed_lines")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models, both trained on 9 of 10 folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    train_docs = docs.where(~is_held_out)
    scores = score_unigrams(docs, train_docs).join(
        score_ppm(docs, train_ppm(train_docs)), "doc_id"
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report their sources."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, from an additive model trained on 3 of 4 label folds."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS == HELD_OUT_LABEL_FOLD
    )
    scores = classify_quality(
        docs, train_quality_classifier(docs, labels.where(~is_held_out))
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
