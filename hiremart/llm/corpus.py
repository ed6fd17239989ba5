"""Helpers for reading operator inputs from document DataFrames and applying the results to the original rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a sanitized, non-null `text`."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def deduplicate_by_id(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per non-null id. Among duplicates, keep the row whose JSON representation sorts first.

    The id column is checked for duplicates first, so full rows are not shuffled when the ids are already unique.
    """
    non_null_df = docs.where(F.col(key).isNotNull())
    if non_null_df.select(key).groupBy(key).count().where("count > 1").isEmpty():
        return non_null_df
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(F.to_json("row")))
    return (
        packed(non_null_df, key)
        .withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )


def packed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns plus the full input row as a `row` struct, which avoids column name collisions."""
    return docs.select(*columns, F.struct("*").alias("row"))


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the `row` struct and replace its text. If `n_chars` exists, recompute it where the text changed."""
    row = F.col("row").withField("text", text)
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(text).cast(row_schema["n_chars"].dataType)
        is_unchanged = text.eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return packed_df.select(row.alias("row")).select("row.*")
