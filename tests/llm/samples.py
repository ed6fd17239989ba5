"""Small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
# Names that collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = "row size count key salt place kept lines counts taken left ids spans score component_id a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 50_000
) -> list[str]:
    """Words of lower-case letters, some of them much more frequent than others."""

    def make_word(word_id: int) -> str:
        return "".join("aeitnsrolé"[int(digit)] for digit in str(word_id * 7919 + 100))

    return [make_word(int(vocabulary ** rng.random())) for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word], [new_word, words[index]], []]
        )
    return words


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Build rows with null, empty, blank and very long text, a null ID and duplicate IDs."""
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \n\t\r\n",
        "x" * 300_000,
        " ".join(generate_words(rng, 120_000)),
        "Ünï code\x0b🚂\x00 \x1c",
    ]
    duplicate_row = (first_id + len(texts), "this row comes twice")
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], "zealous rival of that row"),
        (None, "has no id"),
    ]


def frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of the leading `COLUMNS`, adding `n_chars` and `COLLIDING_COLUMN_NAMES`."""
    records = [dict(zip(COLUMNS, row)) for row in rows]
    for record in records:
        record.update(
            dict.fromkeys(COLLIDING_COLUMN_NAMES, "extra"),
            n_chars=record["text"] and len(record["text"]) or None,
        )
    schema = pa.schema(
        {
            **COLUMNS,
            "n_chars": pa.int64(),
            **dict.fromkeys(COLLIDING_COLUMN_NAMES, pa.string()),
        }
    )
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def one_per_id(rows: Iterable[tuple]) -> dict[int, str | None]:
    """Deduplicate rows by mapping each non-null ID to its lexicographically smallest text, in ID order."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: (row[0], row[1] or ""),
    )
    text_by_id: dict[int, str | None] = {}
    for doc_id, text, *_ in sorted_rows:
        text_by_id.setdefault(doc_id, text)
    return text_by_id


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}
