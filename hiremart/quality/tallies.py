"""Compute metrics for any number of data quality checks in one query that scans each table once.

Each check declares the counts it needs as probes. Every row is expanded into one record (a cell) per matching probe,
and the cells of all tables are aggregated by probe and key, with map-side partial aggregation. A probe and its parent
share grouping keys, so comparing them needs no join or sort. Probes with the same parent reuse its cells.

Integer keys are aggregated as bitmaps: 64 consecutive values share one word, so dense ids shrink 64-fold before the
shuffle. A word has duplicates exactly when its row count exceeds its set bits, and orphans exactly when it sets a bit
that the parent's word does not. Only words whose failure count is ambiguous are re-aggregated by individual value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.operators.rows import union_by_name
from hiremart.operators.skew import fits_in_broadcast
from hiremart.session import run_concurrently
from hiremart.sizing import sized_for
from hiremart.tables import Tables

# Aggregation key. For keys of up to two integers, the last is split into a word and a bit; other keys are encoded as text.
_GROUP_KEY = ("probe", "lead", "word", "text")
_CELL_DEFAULTS = {"lead": "0L", "last": "0L", "text": "''", "pennies": "bigint(NULL)"}
# Slot 0 holds a group's parent and the remaining slots hold its children. Each slot widens every shuffled row.
_NUM_SLOTS = 3

_ORPHAN_BITS_SQL = "(bits & ~parent_bits)"
# Failure count per bitmap word, or null if it cannot be determined from the aggregates.
_DUPLICATE_VALUES_SQL = """CASE
    WHEN n_rows - bit_count(bits) <= 1 THEN n_rows - bit_count(bits)
    WHEN bit_count(bits) = 1 THEN 1 END"""
_ORPHAN_ROWS_SQL = f"""CASE
    WHEN {_ORPHAN_BITS_SQL} = 0 OR n_rows = bit_count(bits) THEN bit_count({_ORPHAN_BITS_SQL})
    WHEN {_ORPHAN_BITS_SQL} = bits THEN n_rows END"""


@dataclass(frozen=True)
class Probe:
    """A count of the rows matching `where`, grouped by `key`, optionally summing `money` and comparing to a `parent`.

    Keys and conditions are SQL expressions, where `{settings.name}` is a settings placeholder. `reads` lists their columns.
    """

    table: str
    key: tuple[str, ...] = ()
    _: KW_ONLY
    reads: tuple[str, ...] = ()
    where: str = "true"
    money: str | None = None
    parent: Probe | None = None


class ProbeMetrics(NamedTuple):
    """Metrics for one probe, including its row count (`rows`) and distinct key count (`values`).

    Without a parent, `failures` counts duplicated keys. With one, it counts orphan rows, `missing_values` counts their
    distinct keys, and `differing` counts the keys whose row counts or amounts differ between the two sides.
    """

    rows: int = 0
    values: int = 0
    failures: int = 0
    missing_values: int = 0
    differing: int = 0


def compute_probe_metrics(
    tables: Tables, probes: Iterable[Probe]
) -> dict[Probe, ProbeMetrics]:
    """Compute exact metrics for every probe, collecting only the totals to the driver."""
    probes = list(dict.fromkeys(probes))
    with sized_for(words := build_bitmap_words(tables, probes)):
        totals = {
            probes[index]: result
            for index, result in _collect_probe_totals(words, probes).items()
        }
        ambiguous = {
            probe: num_words for probe, (_, num_words) in totals.items() if num_words
        }
        recounts = run_concurrently(
            tables.spark,
            lambda probe: _failures_in_doubt(tables, probe, ambiguous[probe]),
            ambiguous,
        )
    metrics = {
        probe: base._replace(failures=base.failures + recounts.get(probe, 0))
        for probe, (base, _) in totals.items()
    }
    return {probe: metrics.get(probe, ProbeMetrics()) for probe in probes}


def build_bitmap_words(
    tables: Tables, probes: Sequence[Probe], by_value: bool = False
) -> DataFrame:
    """Aggregate each probe and its parent by probe index and bitmap word, or by individual value if `by_value` is set."""
    return _aggregate_bitmap_words(tables, _groups(tables, probes), by_value)


class _ProbeGroup(NamedTuple):
    """Probes aggregated on the same keys. `sides` is indexed by slot, and `answers` maps slots to probe indexes."""

    of_integers: bool
    sides: list[Probe]
    answers: dict[int, int]

    def fields(self, side: Probe) -> dict[str, str]:
        money_fields = {"pennies": f"bigint({side.money} * 100)"} if side.money else {}
        return {**_key_fields(side.key, self.of_integers), **money_fields}


def _groups(tables: Tables, probes: Sequence[Probe]) -> list[_ProbeGroup]:
    """Group each parent probe with its children so that the parent's keys are shuffled once per group."""
    sides = [side for probe in probes for side in filter(None, (probe, probe.parent))]
    table_names = dict.fromkeys(side.table for side in sides)
    dtypes = run_concurrently(
        tables.spark,
        lambda table: dict(_read(tables, table, sides).dtypes),
        table_names,
    )
    groups_by_parent: dict[tuple[Probe, bool], list[_ProbeGroup]] = {}
    for probe_index, probe in enumerate(probes):
        parent = probe.parent or probe
        is_integer_key = _has_integer_key(probe, dtypes)
        groups = groups_by_parent.setdefault((parent, is_integer_key), [])
        if not groups or (
            len(groups[-1].sides) == _NUM_SLOTS
            if probe.parent
            else 0 in groups[-1].answers
        ):
            groups.append(_ProbeGroup(is_integer_key, [parent], {}))
        group = groups[-1]
        group.answers[len(group.sides) if probe.parent else 0] = probe_index
        if probe.parent:
            group.sides.append(probe)
    return [group for groups in groups_by_parent.values() for group in groups]


def _read(tables: Tables, table: str, sides: Iterable[Probe]) -> DataFrame:
    return tables.get(
        table,
        *(column for side in sides if side.table == table for column in side.reads),
    )


def _aggregate_bitmap_words(
    tables: Tables, groups: Sequence[_ProbeGroup], by_value: bool
) -> DataFrame:
    """Aggregate the cells of the given groups in one shuffle, pruning fields that no group uses."""
    used_fields = {
        name for group in groups for side in group.sides for name in group.fields(side)
    }
    slots = range(max(len(group.sides) for group in groups))
    cells = _cells(tables, groups).selectExpr(
        f"side DIV {_NUM_SLOTS} AS number",
        f"side % {_NUM_SLOTS} AS slot",
        "shiftright(last, 6) AS word",
        "shiftleft(1L, int(last & 63)) AS bit",
        *_CELL_DEFAULTS,
    )
    keys = [
        key
        for key, field in (("lead", "lead"), ("word", "last"), ("text", "text"))
        if field in used_fields
    ]
    agg_templates = {
        "rows": "count_if(slot = {})",
        "bits": "bit_or(IF(slot = {}, bit, 0L))",
    }
    if "pennies" in used_fields:
        agg_templates["pennies"] = "sum(IF(slot = {}, pennies, NULL))"
    aggregated = cells.groupBy("number", *keys, *(["bit"] if by_value else [])).agg(
        *(
            F.expr(f"{sql.format(slot)} AS {name}_{slot}")
            for name, sql in agg_templates.items()
            for slot in slots
        )
    )

    def build_side_exprs(name: str, alias: str, default: str) -> tuple[str, str]:
        parent, *children = (
            f"{name}_{slot}" if name in agg_templates else default for slot in slots
        )
        cases = " ".join(
            f"WHEN {slot} THEN {sql}" for slot, sql in enumerate([parent, *children])
        )
        return (
            f"CASE slot {cases} END AS {alias}",
            f"IF(slot = 0, {default}, {parent}) AS parent_{name}",
        )

    probe_indexes = ", ".join(
        str(group.answers.get(slot, -1))
        for group in groups
        for slot in range(_NUM_SLOTS)
    )
    words = aggregated.selectExpr(
        "*", f"explode(array({', '.join(map(str, slots))})) AS slot"
    ).selectExpr(
        f"array({probe_indexes})[int(number * {_NUM_SLOTS} + slot)] AS probe",
        *(
            key if key in keys else f"{_CELL_DEFAULTS.get(key, '0L')} AS {key}"
            for key in _GROUP_KEY[1:]
        ),
        *build_side_exprs("rows", "n_rows", "0L"),
        *build_side_exprs("bits", "bits", "0L"),
        *build_side_exprs("pennies", "pennies", _CELL_DEFAULTS["pennies"]),
    )
    return words.where("probe >= 0 AND n_rows + parent_rows > 0")


def _cells(tables: Tables, groups: Sequence[_ProbeGroup]) -> DataFrame:
    """Expand each row into one cell per matching side. The `side` column encodes both the group index and the slot."""
    sides = [side for group in groups for side in group.sides]
    specs_by_table: dict[str, list[tuple[int, str, dict[str, str]]]] = {}
    for group_index, group in enumerate(groups):
        for side_id, side in enumerate(group.sides, start=group_index * _NUM_SLOTS):
            condition = side.where.format(settings=tables.settings)
            specs_by_table.setdefault(side.table, []).append(
                (side_id, condition, group.fields(side))
            )

    def stack_cells(table: str) -> DataFrame:
        """Stack only the fields that this table's cells use, keeping the generated code small enough to compile."""
        df = _read(tables, table, sides)
        specs = specs_by_table[table]
        used_fields = [
            name
            for name in _CELL_DEFAULTS
            if any(name in fields for _, _, fields in specs)
        ]
        defaults = [
            f"{sql} AS {name}"
            for name, sql in _CELL_DEFAULTS.items()
            if name not in used_fields
        ]
        stack_args = ", ".join(
            sql
            for side_id, condition, fields in specs
            for sql in (
                f"IF({condition}, {side_id}, NULL)",
                *(fields.get(name, _CELL_DEFAULTS[name]) for name in used_fields),
            )
        )
        stacked = df.selectExpr(
            f"stack({len(specs)}, {stack_args}) AS ({', '.join(['side', *used_fields])})",
            *defaults,
        )
        return stacked.where("side IS NOT NULL")

    return union_by_name(
        run_concurrently(tables.spark, stack_cells, specs_by_table).values()
    )


def _has_integer_key(probe: Probe, dtypes: Mapping[str, Mapping[str, str]]) -> bool:
    key_types = {
        dtypes[side.table].get(part)
        for side in filter(None, (probe, probe.parent))
        for part in side.key
    }
    return len(probe.key) <= 2 and key_types <= {"int", "bigint"}


def _key_fields(key: Sequence[str], is_integer_key: bool) -> dict[str, str]:
    if is_integer_key:
        return {
            name: f"coalesce(bigint({part}), 0L)"
            for name, part in zip(("last", "lead"), reversed(key))
        }
    # Length-prefix each part to prevent collisions between distinct keys, or between a null and a string.
    parts = (
        f"coalesce(concat(octet_length(string({part})), ':', string({part})), '-')"
        for part in key
    )
    return {"text": f"concat({', '.join(parts)})"}


def _with_failures(words: DataFrame, probes: Sequence[Probe]) -> DataFrame:
    has_parent = (
        f"array({', '.join(str(probe.parent is not None) for probe in probes)})[probe]"
    )
    return words.withColumn(
        "failures",
        F.expr(f"IF({has_parent}, {_ORPHAN_ROWS_SQL}, {_DUPLICATE_VALUES_SQL})"),
    )


def _collect_probe_totals(
    words: DataFrame, probes: Sequence[Probe]
) -> dict[int, tuple[ProbeMetrics, int]]:
    """Collect the metrics and ambiguous word count per probe index. Ambiguous words are excluded from `failures`."""
    agg_exprs = (
        "count_if(failures IS NULL)",
        "sum(n_rows)",
        "sum(bit_count(bits))",
        "zeroifnull(sum(failures))",
        f"sum(bit_count({_ORPHAN_BITS_SQL}))",
        "count_if(n_rows <> parent_rows OR NOT pennies <=> parent_pennies)",
    )
    rows = (
        _with_failures(words, probes)
        .groupBy("probe")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )
    return {
        index: (ProbeMetrics(*metrics), num_ambiguous)
        for index, num_ambiguous, *metrics in rows
    }


def _failures_in_doubt(tables: Tables, probe: Probe, words_in_doubt: int) -> int:
    """Recount failures in ambiguous words by value. If the words fit in a broadcast, other rows are dropped at the scan."""
    ambiguous = (
        _with_failures(build_bitmap_words(tables, [probe]), [probe])
        .where("failures IS NULL")
        .select(*_GROUP_KEY)
    )
    if fits_in_broadcast(ambiguous, words_in_doubt):
        ambiguous = F.broadcast(ambiguous)
    value_counts = build_bitmap_words(tables, [probe], by_value=True).join(
        ambiguous, list(_GROUP_KEY), "left_semi"
    )
    return _with_failures(value_counts, [probe]).agg(F.sum("failures")).first()[0]
