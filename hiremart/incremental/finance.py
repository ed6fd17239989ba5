"""Incrementally update finance documents and placements from batches of postings and edits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.cleaning.records import clean_finance_documents
from hiremart.cleaning.schemas import SCHEMAS, conform
from hiremart.functions.dates import date_key
from hiremart.operators.rows import union_by_name
from hiremart.operators.skew import crowded_keys
from hiremart.session import checkpoint_to_shared_dir
from hiremart.sources.batches import BatchTable
from hiremart.star.finance import with_net_amount_gbp, with_original_invoice


class FeeLedger:
    """An incremental fee ledger. After every batch it matches a full rebuild over the documents seen so far.

    Related documents share the bucketing key `thread`: the placement reference or, if null, the document
    number. One lookup on that key finds both the duplicates in a batch and the credit notes to restate.
    """

    SCHEMA = (
        "doc_no string, doc_type string, placement_ref string, document_date_key int, original_invoice_date_key int, "
        "net_amount_local decimal(18,2), net_amount_gbp decimal(18,2), first_batch int, first_invoice_date_key int, "
        "thread string"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(
            spark, path, self.SCHEMA, ["doc_no"], bucket_by="thread"
        )

    def merge(self, raw_documents: DataFrame, rates: DataFrame, batch: int) -> bool:
        """Merge raw documents as batch number `batch`. Return False if that batch was already committed.

        A late-arriving invoice changes the original invoice date of its placement's stored
        credit notes. Only those credit notes and the new documents are written.
        """
        committed_batches = self.table.notes.get("batches", [])
        if batch in committed_batches:
            return False
        incoming_df = clean_finance_documents(raw_documents).withColumns(
            {
                "thread": F.coalesce("placement_ref", "doc_no"),
                "document_date_key": date_key("document_date"),
                "first_batch": F.lit(batch),
            }
        )
        existing_df = self.table.matching(incoming_df, ["thread"]).withColumnRenamed(
            "original_invoice_date_key", "stored_key"
        )
        # Only existing rows have a `stored_key`, so they take precedence over duplicates in the batch.
        preferred_row = F.max(
            F.struct("stored_key", *existing_df.drop("doc_no", "stored_key").columns)
        ).alias("kept")
        deduplicated_df = (
            union_by_name([with_net_amount_gbp(incoming_df, rates), existing_df])
            .groupBy("doc_no")
            .agg(preferred_row)
        )
        documents_df = checkpoint_to_shared_dir(
            deduplicated_df.select("doc_no", "kept.*")
        )
        enriched_df = with_original_invoice(
            documents_df, crowded=crowded_keys(documents_df, ["placement_ref"])
        )
        changes_df = enriched_df.where("NOT original_invoice_date_key <=> stored_key")
        first_date_key = F.coalesce(
            "first_invoice_date_key", "original_invoice_date_key"
        )
        self.table.commit(
            changes_df.withColumn("first_invoice_date_key", first_date_key),
            batches=[*committed_batches, batch],
        )
        return True

    def read(self) -> DataFrame:
        """Return the ledger. `restated` flags documents whose invoice date has changed since they were first stored."""
        is_restated = F.col("original_invoice_date_key") != F.col(
            "first_invoice_date_key"
        )
        return (
            self.table.read()
            .withColumn("restated", is_restated)
            .drop("first_invoice_date_key", "thread")
        )


class UpsertResult(NamedTuple):
    """Row counts from upserting one export."""

    inserted: int
    updated: int
    ignored: int


class PlacementStore:
    """A typed table holding the latest version of each placement. Rows are never deleted."""

    SCHEMA = ", ".join(
        f"{field.name} {field.style.data_type}" for field in SCHEMAS["fin_placements"]
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, self.SCHEMA, ["placement_ref"])

    def upsert(self, raw_placements: DataFrame) -> UpsertResult:
        """Upsert an export. Rows are only replaced by newer versions, so replaying an old export is safe."""
        typed_df = conform(raw_placements, "fin_placements")
        value_cols = [
            name
            for name in typed_df.columns
            if name not in ("placement_ref", "modified_at")
        ]
        latest_df = typed_df.groupBy("placement_ref").agg(
            F.max(F.struct("modified_at", *value_cols)).alias("version")
        )
        existing_df = self.table.matching(typed_df, ["placement_ref"]).selectExpr(
            "placement_ref", "modified_at AS stored_at"
        )
        changes_df = checkpoint_to_shared_dir(
            latest_df.select("placement_ref", "version.*")
            .join(existing_df, "placement_ref", "left")
            .where("stored_at IS NULL OR modified_at > stored_at")
        )
        self.table.commit(changes_df)
        changed_count, updated_count = changes_df.agg(
            F.count("*"), F.count("stored_at")
        ).first()
        return UpsertResult(
            changed_count - updated_count,
            updated_count,
            raw_placements.count() - changed_count,
        )

    def read(self) -> DataFrame:
        return self.table.read()
