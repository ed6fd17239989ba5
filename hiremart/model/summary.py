"""Evaluate measures by attributes across any of the five fact tables.

Each fact is pre-aggregated by its integer keys in a single scan. Only those partial sums are joined to the
dimensions, so a hot vacancy or client is one row by the time it is joined. Facts are then unioned,
never joined to each other, so one fact's figures cannot depend on another's row count.

Stored monthly aggregate tables are read instead of the fact when they give the same sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.dates import first_of_month_key
from hiremart.model.attributes import (
    LOW_CARDINALITY_ATTRIBUTES,
    attribute,
    get_link_columns,
)
from hiremart.model.measures import (
    MEASURES,
    SumMeasure,
    merge_partial_sums,
    evaluate_measures,
    get_base_measures,
)
from hiremart.model.monthly import find_aggregate_table
from hiremart.model.selection import Model
from hiremart.operators.grouping import (
    Groupings,
    aggregate_grouping_sets,
    get_grouping_columns,
)
from hiremart.operators.lookups import join_null_safe, with_scalar_columns
from hiremart.operators.rows import union_by_name
from hiremart.session import run_concurrently
from hiremart.star.calendar import MONTH_ATTRIBUTES
from hiremart.star.definitions import (
    FACT_APPLICATION,
    FACT_COLUMNS,
    FACT_APPLICATION_LINE,
)
from hiremart.star.keys import DIMENSION_KEYS, with_vacancy_keys

_JOB_KEY = "joborder_id"


def summarise(
    model: Model, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the measures for every combination of the `by` attributes that occurs in at least one fact.

    A fact that is unrelated to an attribute is not grouped by it: its total is repeated for each value.
    """
    base_measures, by = get_base_measures(measures), list(dict.fromkeys(by))
    partial_sums = _compute_labelled_sums(model, base_measures, by)
    full_grain_df = partial_sums.get(tuple(by))
    combined_df = union_by_name(
        (
            df
            if df is full_grain_df
            else _expand_over_unrelated_attributes(
                model, df, related, by, full_grain_df
            )
        )
        for related, df in partial_sums.items()
    )
    return (
        combined_df.groupBy(*by)
        .agg(*merge_partial_sums(base_measures))
        .select(*by, *evaluate_measures(measures))
    )


def drill(
    model: Model,
    measures: Sequence[str],
    groupings: Groupings,
    label: str = "level",
    always_total: bool = False,
) -> DataFrame:
    """Evaluate the measures over several grouping sets, such as all levels of a hierarchy.

    Column `label` identifies each row's grouping set. Attributes outside that set are null.
    """
    base_measures = get_base_measures(measures)
    by = get_grouping_columns(groupings)
    if all(
        _get_related_attributes(measure.fact, by) == tuple(by)
        for measure in base_measures.values()
    ):
        sums_df = _compute_labelled_sums(model, base_measures, by)[tuple(by)]
        df = aggregate_grouping_sets(
            sums_df,
            groupings,
            label,
            *merge_partial_sums(base_measures),
            always_total=always_total,
        )
        return df.select(label, *by, *evaluate_measures(measures))
    # Rolling up repeated totals would double-count them, so compute each grouping set from the facts.
    summaries = (
        summarise(model, measures, names).withColumn(label, F.lit(name))
        for name, names in groupings.items()
    )
    return union_by_name(summaries).select(label, *by, *measures)


def _get_related_attributes(fact: str, attributes: Sequence[str]) -> tuple[str, ...]:
    links = get_link_columns(fact)
    return tuple(name for name in attributes if attribute(name).link in links)


def _compute_labelled_sums(
    model: Model, base_measures: Mapping[str, SumMeasure], by: Sequence[str]
) -> dict[tuple[str, ...], DataFrame]:
    """Return partial sums with their attribute columns, keyed by the attributes their facts are related to."""
    facts = dict.fromkeys(measure.fact for measure in base_measures.values())
    # Analysing a fact's query plan from its raw sources is slow, so build the plans concurrently.
    sums_by_fact = run_concurrently(
        model.tables.spark,
        lambda fact: aggregate_fact_by_links(model, fact, base_measures, by),
        facts,
    )
    sums_by_grain: dict[tuple[str, ...], list[DataFrame]] = {}
    for fact, df in sums_by_fact.items():
        sums_by_grain.setdefault(_get_related_attributes(fact, by), []).append(df)
    return {
        related: model.label(union_by_name(dfs), related)
        for related, dfs in sums_by_grain.items()
    }


def aggregate_fact_by_links(
    model: Model, fact: str, base_measures: Mapping[str, SumMeasure], by: Sequence[str]
) -> DataFrame:
    """Sum a fact's selected rows by the link columns of its related attributes."""
    base_measures, by = {
        name: measure for name, measure in base_measures.items() if measure.fact == fact
    }, _get_related_attributes(fact, by)
    filtered_links = [
        link for link in model.filtered_links if link in get_link_columns(fact)
    ]
    # Push filters that need no join down to the scan. Apply the rest after aggregation, when there are fewer rows.
    pushdown_links = [
        link for link in filtered_links if attribute(link).dimension in (None, "date")
    ]
    join_links = [link for link in filtered_links if link not in pushdown_links]
    links = list(dict.fromkeys([*(attribute(name).link for name in by), *join_links]))
    # Facts derived from the event log are pre-aggregated per vacancy, so only those sums need a key lookup.
    is_from_log = fact in (
        FACT_APPLICATION,
        FACT_APPLICATION_LINE,
    ) and not model.tables.is_stored(fact)
    vacancy_links = [link for link in links if is_from_log and link in DIMENSION_KEYS]
    fact_links = list(
        dict.fromkeys(_JOB_KEY if link in vacancy_links else link for link in links)
    )

    if (df := find_aggregate_table(model, fact, base_measures, by)) is None:
        df = _project_links_and_values(
            model, fact, base_measures, list(dict.fromkeys(fact_links + pushdown_links))
        )
    df = model.restrict(df, pushdown_links)
    by_month = all(
        name in MONTH_ATTRIBUTES for name in by if attribute(name).dimension == "date"
    )
    keys = [
        (
            first_of_month_key(link).alias(link)
            if link == "date_key" and by_month
            else link
        )
        for link in fact_links
    ]
    sums_df = with_vacancy_keys(
        df.groupBy(*keys).agg(*merge_partial_sums(base_measures)),
        vacancy_links,
        model.tables,
    )
    if vacancy_links and "vacancy_key" not in vacancy_links:
        sums_df = sums_df.groupBy(*links).agg(*merge_partial_sums(base_measures))
    return model.restrict(sums_df.drop(_JOB_KEY), join_links)


def _project_links_and_values(
    model: Model,
    fact: str,
    base_measures: Mapping[str, SumMeasure],
    links: Sequence[str],
) -> DataFrame:
    """Project a fact to its link columns and the measure values to sum.

    When measures resolve a link through different keys, as ledger and attributed income do, each fact
    row is exploded into one row per key set, and each measure is null outside its own key set.
    """
    key_sets = {
        name: tuple(
            get_link_columns(fact, (*model.roles, *measure.roles)).get(link, link)
            for link in links
        )
        for name, measure in base_measures.items()
    }
    value_exprs = {
        name: measure.sql(model.settings) for name, measure in base_measures.items()
    }
    projections = [
        [f"{key} AS {link}" for key, link in zip(key_set, links)]
        + [
            f"{expr if key_sets[name] == key_set else 'NULL'} AS {name}"
            for name, expr in value_exprs.items()
        ]
        for key_set in dict.fromkeys(key_sets.values())
    ]
    columns = [key for key_set in key_sets.values() for key in key_set]
    columns += [
        column for measure in base_measures.values() for column in measure.columns
    ]
    date_keys = [
        get_link_columns(fact, (*model.roles, *measure.roles))["date_key"]
        for measure in base_measures.values()
    ]
    df = model.scan(fact, columns or date_keys, date_keys)
    if len(projections) == 1:
        return df.selectExpr(*projections[0])
    structs = ", ".join(
        f"struct({', '.join(projection)})" for projection in projections
    )
    return df.selectExpr(f"inline(array({structs}))")


def _expand_over_unrelated_attributes(
    model: Model,
    sums_df: DataFrame,
    related: Sequence[str],
    by: Sequence[str],
    full_grain_df: DataFrame | None,
) -> DataFrame:
    """Repeat sums grouped by the `related` attributes across the values of the remaining attributes.

    Low-cardinality attributes are fully expanded. Clients and vacancies are too numerous to cross join with
    every month or consultant, so the sums are instead joined to the groups in `full_grain_df`, which comes from
    the facts that have every attribute. A sum with no matching group appears once, with those attributes null.
    """
    sums_df = sums_df.groupBy(*related).agg(
        *merge_partial_sums(name for name in sums_df.columns if name in MEASURES)
    )
    unrelated: dict[str, list[str]] = {}
    for name in by:
        if name not in related:
            unrelated.setdefault(attribute(name).link, []).append(name)
    high_cardinality = [
        names
        for names in unrelated.values()
        if not LOW_CARDINALITY_ATTRIBUTES.issuperset(names)
    ]
    if high_cardinality and full_grain_df is not None:
        return _join_sums_to_groups(
            full_grain_df.select(*by).distinct(), sums_df, related
        )
    if len(high_cardinality) == 1 and not related:
        sums_df = _join_sums_to_groups(
            _values(model, high_cardinality.pop()).distinct(), sums_df, related
        )
    for names in unrelated.values():
        if LOW_CARDINALITY_ATTRIBUTES.issuperset(names):
            values_df = _values(model, names).agg(
                F.collect_set(F.struct(*names)).alias("_values")
            )
            sums_df = with_scalar_columns(sums_df, values_df).select(
                *sums_df.columns, F.inline("_values")
            )
    return union_by_name(
        [sums_df, *(_values(model, names).limit(0) for names in high_cardinality)]
    )


def _join_sums_to_groups(
    groups_df: DataFrame, sums_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join the sums to the groups on `join_keys`. With no keys, each sum matches every group."""
    if join_keys:
        return join_null_safe(sums_df, groups_df, join_keys, "left")
    unmatched_df = (
        with_scalar_columns(sums_df, groups_df.agg(F.count("*").alias("_groups")))
        .where("_groups = 0")
        .drop("_groups")
    )
    return union_by_name([with_scalar_columns(groups_df, sums_df), unmatched_df])


def _values(model: Model, names: Sequence[str]) -> DataFrame:
    """Return the selected attribute values of one dimension, or of a degenerate dimension stored on the facts."""
    if dimension := attribute(names[0]).dimension:
        return model.members(dimension, *names)
    return union_by_name(
        model.fact(fact, *names)
        for fact in FACT_COLUMNS
        if _get_related_attributes(fact, names)
    )
