"""The filter context of a report: attribute filters, date selection and row-level security."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.cleaning.crowds import get_skewed_keys
from hiremart.functions.dates import FiscalCalendar, date_key, key_to_date, date_to_key
from hiremart.model.attributes import attribute, get_link_columns
from hiremart.operators.lookups import distinct_keys
from hiremart.operators.ranges import key_range_predicate
from hiremart.operators.rows import append_row
from hiremart.operators.skew import skew_aware_filter, is_auto_broadcast
from hiremart.settings import UNKNOWN_KEY, Settings
from hiremart.star.calendar import HOLIDAY_ATTRIBUTES, with_date_attributes
from hiremart.star.definitions import FACT_COLUMNS, FACT_DATE_KEYS
from hiremart.tables import YEAR, Tables
from hiremart.warehouse import open_tables

Test = Callable[[Column], Column]

# Above this many selected consultants, predicate pushdown would skip little data, so their keys are not collected.
MAX_PUSHDOWN_CONSULTANTS = 1000


@dataclass(frozen=True)
class Model:
    """The star schema with a filter context. Every report takes one, so every report can be filtered and secured.

    A filter applies only to the facts that are related to its attribute: selecting an industry filters
    income but not targets, because targets have no industry.
    """

    tables: Tables
    filters: tuple[tuple[str, Test], ...] = ()
    roles: tuple[str, ...] = ()
    viewers: tuple[tuple[str, ...], ...] = ()

    @property
    def settings(self) -> Settings:
        return self.tables.settings

    def where(self, **choices: object) -> Model:
        """Add attribute filters. Each is a value, a list of values or a predicate on the column.

        A filter matches the rows that grouping by the attribute would show under those values. None matches nulls.
        """
        for name in choices:
            attribute(name)
        new_filters = tuple(
            (name, _to_predicate(filter_value))
            for name, filter_value in choices.items()
        )
        return replace(self, filters=self.filters + new_filters)

    def between(self, first: date = date.min, last: date = date.max) -> Model:
        """Filter facts to the dates from `first` to `last`, inclusive."""
        return self.where(
            date_key=lambda key: key.between(date_to_key(first), date_to_key(last))
        )

    def using(self, *keys: str) -> Model:
        """Relate facts to dates or stages through role-playing keys, such as `offer_date_key`."""
        known_keys = {
            column
            for columns in FACT_COLUMNS.values()
            for column in columns
            if column.endswith("_key")
        }
        if unknown_keys := set(keys) - known_keys:
            raise ValueError(f"No fact has the key {sorted(unknown_keys)}.")
        return replace(self, roles=self.roles + keys)

    def for_viewer(self, *emails: str) -> Model:
        """Restrict the model to the consultants in the teams granted to these viewers, and to their facts.

        A viewer without grants sees nothing. Securing an already secured model can only restrict it further.
        """
        return replace(
            self, viewers=(*self.viewers, tuple(email.lower() for email in emails))
        )

    @property
    def filtered_links(self) -> list[str]:
        """The link columns through which filters and row-level security restrict facts."""
        links = [attribute(name).link for name, _ in self.filters]
        if self.viewers:
            links.append("consultant_key")
        return list(dict.fromkeys(links))

    def grants(self, emails: Collection[str]) -> DataFrame:
        """Return the distinct `(email, team)` grants for the given lower-case email addresses."""
        return (
            self.tables.get("access_list", "email", "team")
            .where(F.col("email").isin(*emails))
            .distinct()
        )

    def members(self, dimension: str, *attributes: str) -> DataFrame:
        """Return the given attributes of a dimension's selected and visible members."""
        filters = self._tests_on(f"{dimension}_key")
        viewers = self.viewers if dimension == "consultant" else ()
        df = self._dimension(
            dimension,
            [
                *attributes,
                *(name for name, _ in filters),
                *(["team"] if viewers else []),
            ],
        )
        for name, predicate in filters:
            df = df.where(predicate(F.col(name)))
        for emails in viewers:
            df = df.join(
                distinct_keys(self.grants(emails), ["team"]), "team", "left_semi"
            )
        return df.select(*attributes)

    def fact(self, name: str, *columns: str) -> DataFrame:
        """Return the selected and visible rows of a fact table.

        For a stored fact, each skewed client, vacancy or consultant key is evaluated once, to avoid shuffling its rows
        into one partition.
        """
        columns = columns or FACT_COLUMNS[name]
        links = {
            link: key
            for link, key in get_link_columns(name, self.roles).items()
            if link in self.filtered_links
        }
        df = self.scan(
            name,
            [*columns, *links.values()],
            [get_link_columns(name, self.roles)["date_key"]],
        )
        if not links:
            return df
        df = df.withColumns({link: F.col(key) for link, key in links.items()})
        for link, key in links.items():
            needs_skew_check = self.tables.is_stored(name) and self._shuffles_by(link)
            skewed_keys = (
                get_skewed_keys(self.tables, name, key) if needs_skew_check else []
            )
            df = skew_aware_filter(
                df, link, partial(self.restrict, links=[link]), skewed_keys
            )
        return df.select(*columns)

    def scan(
        self, fact: str, columns: Sequence[str], date_keys: Collection[str]
    ) -> DataFrame:
        """Read a fact with partition pruning and predicate pushdown, before it is filtered through `date_keys`."""
        has_date_filter = bool(self._tests_on("date_key"))
        if not self.tables.is_stored(fact):
            df = self.tables.get(fact, *columns)
            # The generator blocks pushdown to the raw text, where each reference to the date would parse it again.
            return df.selectExpr("inline(array(struct(*)))") if has_date_filter else df
        if (
            has_date_filter
            and self.tables.is_stored_with(fact, YEAR)
            and set(date_keys) == {FACT_DATE_KEYS[fact]}
        ):
            df = (
                self.tables.get(fact, *columns, YEAR)
                .where(self._in_selected_years)
                .drop(YEAR)
            )
        else:
            df = self.tables.get(fact, *columns)
        return (
            df.where(self.near_selected_consultants)
            if "consultant_key" in self.filtered_links
            else df
        )

    @cached_property
    def near_selected_consultants(self) -> Column:
        """A pushdown predicate on `consultant_key`. It allows false positives, which `restrict` removes."""
        link = "consultant_key"
        lookup_model = replace(
            self,
            filters=tuple(
                (name, predicate)
                for name, predicate in self._tests_on(link)
                if name != link
            ),
        )
        if not lookup_model.filtered_links:
            return F.lit(True)
        # The null represents all keys missing from the dimension, which a filter on null attributes also matches.
        all_keys_df = append_row(
            self.tables.get("dim_consultant", link), consultant_key=None
        )
        keys = [
            key
            for (key,) in lookup_model.restrict(all_keys_df, [link])
            .orderBy(link)
            .take(MAX_PUSHDOWN_CONSULTANTS + 1)
        ]
        return (
            F.lit(True)
            if None in keys or len(keys) > MAX_PUSHDOWN_CONSULTANTS
            else key_range_predicate(link, keys)
        )

    def restrict(self, df: DataFrame, links: Iterable[str]) -> DataFrame:
        """Filter to the rows whose values in these link columns are selected and visible."""
        for link in links:
            filters = self._tests_on(link)
            for predicate in (predicate for name, predicate in filters if name == link):
                df = df.where(predicate(F.col(link)))
            if dim_filters := [
                (name, predicate) for name, predicate in filters if name != link
            ]:
                df = (
                    df.where(self._on_selected_days)
                    if link == "date_key"
                    else self._passing(df, link, dim_filters)
                )
            if link == "consultant_key" and self.viewers:
                df = df.join(self.members("consultant", link), link, "left_semi")
        return df

    def _shuffles_by(self, link: str) -> bool:
        """Return whether `restrict` joins a dimension that is too large for Spark to broadcast."""
        lookup_attributes = [name for name, _ in self._tests_on(link) if name != link]
        if link == "date_key" or not (
            lookup_attributes or (link == "consultant_key" and self.viewers)
        ):
            return False
        return not is_auto_broadcast(
            self._dimension(attribute(link).dimension, [link, *lookup_attributes])
        )

    def _passing(
        self, df: DataFrame, link: str, filters: Sequence[tuple[str, Test]]
    ) -> DataFrame:
        """Filter rows by dimension attributes. Unmatched keys have null attributes, as in `label`."""
        dim_df = self._dimension(
            attribute(link).dimension, [link, *(name for name, _ in filters)]
        )
        joined_df = df.join(
            dim_df.toDF(link, *(f"_{name}" for name in dim_df.columns[1:])),
            link,
            "left",
        )
        return joined_df.where(
            reduce(and_, (predicate(F.col(f"_{name}")) for name, predicate in filters))
        ).select(*df.columns)

    @cached_property
    def _on_selected_days(self) -> Column:
        """A predicate on `date_key` that matches the selected dates.

        Dates within the calendar are matched by key, with a range for pushdown. Other dates use computed attributes.
        """
        key, settings = F.col("date_key"), self.settings
        selected_keys = [
            row.date_key for row in self.members("date", "date_key").collect()
        ]
        in_calendar = key.between(
            date_to_key(settings.calendar_start), date_to_key(settings.calendar_end)
        )
        outside_calendar = key.isNull() | (~in_calendar & (key != UNKNOWN_KEY))
        filters = self._tests_on("date_key")
        holiday_conditions = (
            predicate(F.lit(None))
            for name, predicate in filters
            if name in HOLIDAY_ATTRIBUTES
        )
        matches_rules = reduce(
            and_, holiday_conditions, self._by_calendar_rules(key_to_date("date_key"))
        )
        in_range = key.between(
            min(selected_keys, default=0), max(selected_keys, default=0)
        )
        return (in_range | outside_calendar) & F.when(
            outside_calendar, matches_rules
        ).otherwise(key.isin(selected_keys))

    @cached_property
    def _in_selected_years(self) -> Column:
        """Whether any day of a `YEAR` can match the filters. Spark evaluates this once per partition, not per row."""
        year = F.col(YEAR)
        days = F.sequence(
            F.make_date(year, F.lit(1), F.lit(1)),
            F.make_date(year, F.lit(12), F.lit(31)),
        )
        return F.when(
            year > 0, F.exists(days, lambda day: self._by_calendar_rules(day))
        ).otherwise(True)

    def _by_calendar_rules(self, day: Column) -> Column:
        """Build a predicate from the filters on attributes that can be computed from the date alone."""
        rules = {
            "date_key": date_key,
            **FiscalCalendar(self.settings.fiscal_start_month).attributes(),
        }
        return reduce(
            and_,
            (
                predicate(rules[name](day))
                for name, predicate in self.filters
                if name in rules
            ),
            F.lit(True),
        )

    def label(self, df: DataFrame, attributes: Iterable[str]) -> DataFrame:
        """Add dimension attributes to `df` through its link columns. Unmatched keys get null attributes."""
        computed_attributes: list[str] = []
        lookup_attributes: dict[str, list[str]] = {}
        for name in dict.fromkeys(attributes):
            definition = attribute(name)
            if name == definition.link:
                continue
            if definition.dimension == "date" and name not in HOLIDAY_ATTRIBUTES:
                computed_attributes.append(name)
            else:
                lookup_attributes.setdefault(definition.dimension, []).append(name)
        if computed_attributes:
            df = with_date_attributes(df, computed_attributes, self.settings)
        for dimension, names in lookup_attributes.items():
            link = f"{dimension}_key"
            df = df.join(self._dimension(dimension, [link, *names]), link, "left")
        return df

    def _tests_on(self, link: str) -> list[tuple[str, Test]]:
        return [
            (name, predicate)
            for name, predicate in self.filters
            if attribute(name).link == link
        ]

    def _dimension(self, dimension: str, attributes: Iterable[str]) -> DataFrame:
        columns = {name: attribute(name).column for name in attributes}
        df = self.tables.get(f"dim_{dimension}", *columns.values())
        return df if list(columns) == list(columns.values()) else df.toDF(*columns)


def open_model(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> Model:
    """Open an unfiltered, firm-wide model from a published export, a warehouse or a folder of Parquet extracts."""
    return Model(open_tables(spark, folder, settings))


def _to_predicate(filter_value: object) -> Test:
    if callable(filter_value):
        return filter_value
    values = (
        list(filter_value)
        if isinstance(filter_value, list | tuple | set | frozenset)
        else [filter_value]
    )
    non_nulls = [value for value in values if value is not None]
    return lambda column: (
        column.isin(non_nulls) | column.isNull()
        if None in values
        else column.isin(non_nulls)
    )
