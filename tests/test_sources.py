from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from hiremart.session import configured
from hiremart.sources import batches
from hiremart.sources.batches import DELETED_COLUMN, BatchTable
from hiremart.sources.releases import (
    begin_release,
    find_latest_release,
    list_superseded_folders,
)
from tests.comparison import collect_as_dict

# Synthetic edge-case field values.
SINGLE_LINE_VALUES = [
    'a, "b"',
    "back\\slash\\",
    '\\"',
    " padded ",
    "# hash",
    "NULL",
    "007",
    "naïve 急募 🚂",
    "x" * 20_000,
    None,
]
MULTILINE_VALUES = ["two\nlines", "two\r\nlines", "\n\n", 'ends in "\r', ",\n,", '"\n"']

# Number of filler rows before the rows under test, for a tiny file and a multi-block file.
PADDING = {"small": 0, "large": 60_000}


def write_padded_csv(folder: Path, size: str, text: str) -> str:
    (folder / "jobs.csv").write_text(
        "id,title\n" + f"0,{'Clerk' * 16}\n" * PADDING[size] + text
    )
    return str(folder / "jobs.csv")


def test_release_is_hidden_until_published_and_rejects_concurrent_publish(
    spark, tmp_path
):
    release = begin_release(spark, str(tmp_path))
    concurrent_release = begin_release(spark, str(tmp_path))
    release.write("numbers", spark.range(3))
    assert find_latest_release(spark, str(tmp_path)) is None
    release.publish(note="é")
    with pytest.raises(FileExistsError):
        concurrent_release.publish()
    latest_release = find_latest_release(spark, str(tmp_path))
    assert (latest_release.notes, latest_release.read("numbers").count()) == (
        {"note": "é"},
        3,
    )


def test_batches_upsert_and_delete_rows_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_AFTER", 2)
    expected: dict[int, int] = {}
    for batch_id in range(4):
        table = BatchTable(spark, str(tmp_path), "id bigint, batch int", ["id"])
        batch_df = spark.range(batch_id, batch_id + 3).withColumns(
            {"batch": F.lit(batch_id), DELETED_COLUMN: F.expr(f"id = {batch_id * 2}")}
        )
        table.commit(batch_df, position=batch_id)
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        expected.pop(batch_id * 2, None)
        assert collect_as_dict(table.read(), "id", "batch") == expected
        assert table.notes["position"] == batch_id and len(table.notes["parts"]) <= 2
    assert [
        Path(folder).name[:8]
        for folder in list_superseded_folders(spark, str(tmp_path))
    ] == [f"{version:08d}" for version in (1, 2, 3)]


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_AFTER", 2)
    table = BatchTable(spark, str(tmp_path), "id bigint, batch int", ["id"])
    table.commit(spark.range(100_000).withColumn("batch", F.lit(0)))
    [base_part] = table.notes["parts"]
    table.commit(
        spark.range(2).withColumns(
            {"batch": F.lit(1), DELETED_COLUMN: F.col("id") == 0}
        )
    )
    table.commit(spark.range(2, 3).withColumn("batch", F.lit(2)))
    assert table.notes["parts"][:-1] == [base_part]
    assert collect_as_dict(table.read().where("id < 4"), "id", "batch") == {
        1: 1,
        2: 2,
        3: 0,
    }


def test_small_batch_reads_only_matching_buckets(spark, tmp_path):
    with configured(spark, {"spark.hiremart.buckets": "100"}):
        table = BatchTable(spark, str(tmp_path), "id bigint, batch int", ["id"])
    table.commit(spark.range(100_000).withColumn("batch", F.lit(0)))
    files = list(tmp_path.rglob("*.parquet"))
    lookup_ids = range(0, 100_000, 10_000)
    # Corrupt every file that contains none of the lookup keys, so reading it would fail.
    unrelated_files = [
        file
        for file in files
        if set(lookup_ids).isdisjoint(pq.ParquetFile(file).read()["id"].to_pylist())
    ]
    for file in unrelated_files:
        file.write_bytes(b"ruined")
    matched_df = table.matching(
        spark.range(lookup_ids.start, lookup_ids.stop, lookup_ids.step).selectExpr(
            "int(id) AS id"
        ),
        ["id"],
    )
    assert collect_as_dict(matched_df, "id", "batch") == dict.fromkeys(lookup_ids, 0)
    table.commit(matched_df.withColumn("batch", F.lit(1)))
    assert len(unrelated_files) >= 0.9 * len(files)


def test_upsert_and_key_lookup_are_null_safe(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "team string, batch int", ["team"])
    for batch_id in range(2):
        table.commit(
            batch_df := spark.sql(f"SELECT string(NULL) AS team, {batch_id} AS batch")
        )
    assert (
        table.read().collect()
        == table.matching(batch_df, ["team"]).collect()
        == [(None, 1)]
    )
