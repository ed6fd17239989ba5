"""Pipeline from raw documents to training tokens: quality filtering, line and document dedup, mixing and encoding.

Each stage's output is written to the shared directory and read back, so losing an executor does not force completed
stages to be recomputed.

All stages process texts of any length without truncation and treat null text as empty. Empty input produces empty
output. Extra columns are passed through regardless of name until the last stage drops them. The first stage drops
texts with no words. The second and third drop rows with a null id, deduplicate by id, and resolve duplicate lines or
texts by keeping the one with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremart.llm.bpe import Tokenizer, tokenize
from hiremart.llm.line_dedup import drop_repeated_lines
from hiremart.llm.mixing import mix, assign_cyclic_weights
from hiremart.llm.near_duplicates import drop_near_duplicates
from hiremart.llm.quality import calibrate, drop_low_quality
from hiremart.llm.queries import SOURCE_WEIGHTS, read_table
from hiremart.llm.scratch import ScratchDir, stored, use_small_batches


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds calibrated on the `labels` table in `sf_dir`."""
    use_small_batches(spark)
    return drop_low_quality(docs, calibrate(docs, read_table(spark, sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words."""
    use_small_batches(spark)
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document keeps its id and gets one row per epoch that samples it."""
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids` and `n_tokens` for each row, verifying the ids with a round-trip decode."""
    use_small_batches(spark)
    return tokenize(docs, Tokenizer.from_file(spark), verify=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final output is kept in the shared directory."""
    docs, (*upstream_stages, (final_name, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with ScratchDir(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), final_name)
