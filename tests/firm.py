"""Small recruitment firm datasets for tests. All people, addresses and amounts are synthetic."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hiremart.sources.layout import (
    DOCUMENT_SOURCES,
    EXTRACT_COLUMNS,
    ID_COLUMNS,
    LIST_SOURCES,
    RECORD_SOURCES,
    get_extract_name,
)

THEN = "2025-01-02 09:00:00"
AUDIT_DEFAULTS = {
    "date_created": THEN,
    "date_modified": THEN,
    "last_updated": THEN,
    "modified_at": "02/01/2025 09:00",
}

# Status code -> (funnel stage, stage order, stage type).
STAGES = {
    0: ("Not started", 0, "Start"),
    100: ("Pre-funnel", 0, "Pre-funnel"),
    400: ("CV Sent", 1, "Progress"),
    500: ("Interview", 2, "Progress"),
    600: ("Offer", 3, "Progress"),
    800: ("Placed", 4, "Progress"),
    650: ("Rejected", 5, "Exit"),
    700: ("Rejected", 5, "Exit"),
}


class FirmDataset:
    """Test data builder for the twelve extracts. Unspecified columns default to null, except audit timestamps."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {extract: [] for extract in EXTRACT_COLUMNS}

    def add(
        self, extract: str, *positional_values: object, **values: object
    ) -> FirmDataset:
        """Append a row. Positional values are assigned to the extract's columns in schema order."""
        columns = EXTRACT_COLUMNS[extract].split()
        provided = {**dict(zip(columns, positional_values)), **values}
        assert set(provided) <= set(columns)
        self.rows[extract].append(
            {name: provided.get(name, AUDIT_DEFAULTS.get(name)) for name in columns}
        )
        return self

    def event(
        self,
        history_id: int,
        candidate_id: int,
        joborder_id: int,
        event_at: str,
        status_from: int,
        status_to: int,
        **values: object,
    ) -> FirmDataset:
        return self.add(
            "crm_status_history",
            history_id,
            candidate_id,
            joborder_id,
            event_at,
            str(status_from),
            str(status_to),
            event_at,
            **values,
        )

    def entry(self, list_name: str, entry: object, **values: object) -> FirmDataset:
        string_values = {name: str(value) for name, value in values.items()}
        return self.add(
            "ref_lists",
            len(self.rows["ref_lists"]) + 1,
            list_name,
            str(entry),
            **string_values,
        )

    def document(self, filename: str, content: object) -> FirmDataset:
        self.remove("api_documents", filename=filename)
        return self.add(
            "api_documents",
            filename,
            content if isinstance(content, str) else json.dumps(content),
        )

    def remove(self, extract: str, **filters: object) -> FirmDataset:
        self.rows[extract] = [
            row for row in self.rows[extract] if not filters.items() <= row.items()
        ]
        return self

    def change(self, extract: str, position: int, **values: object) -> FirmDataset:
        self.rows[extract][position].update(values)
        return self

    def arrow(self, extract: str, rows: Iterable[dict] | None = None) -> pa.Table:
        fields = [
            (name, pa.int64() if name in ID_COLUMNS else pa.string())
            for name in EXTRACT_COLUMNS[extract].split()
        ]
        return pa.Table.from_pylist(
            list(self.rows[extract] if rows is None else rows), pa.schema(fields)
        )

    def frame(self, spark: SparkSession, extract: str) -> DataFrame:
        return spark.createDataFrame(self.arrow(extract))

    def write_extracts(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for extract in EXTRACT_COLUMNS:
            pq.write_table(self.arrow(extract), output_dir / f"{extract}.parquet")
        return str(output_dir)

    def write_exports(self, output_dir: Path) -> str:
        """Write one CSV or JSON file per non-empty source."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for source, rows in self._tabular_sources():
            with open(
                output_dir / f"{source}.csv", "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.DictWriter(
                    file, EXTRACT_COLUMNS[get_extract_name(source)].split()
                )
                writer.writeheader()
                writer.writerows(rows)
        source_by_filename = {
            filename: source for source, filename in DOCUMENT_SOURCES.items()
        }
        for row in self.rows["api_documents"]:
            (output_dir / f"{source_by_filename[row['filename']]}.json").write_text(
                row["content"], encoding="utf-8"
            )
        return str(output_dir)

    def _tabular_sources(self) -> Iterator[tuple[str, list[dict]]]:
        rows_by_source = {source: self.rows[source] for source in RECORD_SOURCES}
        for source, list_name in LIST_SOURCES.items():
            rows_by_source[source] = [
                row for row in self.rows["ref_lists"] if row["list_name"] == list_name
            ]
        return ((source, rows) for source, rows in rows_by_source.items() if rows)


def make_small_firm() -> FirmDataset:
    """Build a dataset that is small enough to verify by hand and passes the checks for publishing.

    One vacancy has three applications. Candidate 1, duplicated as candidate 9, is placed at EUR 100,000 with a
    20% fee and leaves in week 5, triggering a 50% refund. A second credit note has no matching placement.
    """
    firm = FirmDataset()
    for code, (stage, stage_order, stage_type) in STAGES.items():
        firm.entry("status", code, short_description=f"Status {code}")
        firm.entry(
            "funnel_stage",
            code,
            funnel_stage=stage,
            funnel_stage_order=stage_order,
            stage_type=stage_type,
        )
    firm.entry(
        "office",
        "Southport",
        city="Sud",
        region="Mainland",
        region_sort_order=1,
        currency_code="EUR",
    )
    firm.entry(
        "office",
        "Northgate",
        city="Nord",
        region="Isles",
        region_sort_order=2,
        currency_code="GBP",
    )
    firm.entry(
        "industry", "Rail", industry_id=1, industry="Transport", valid_from="2022-10-01"
    )
    firm.entry(
        "industry",
        "Dairy",
        industry_id=2,
        industry="Food",
        valid_from="2022-10-01",
        valid_to="2024-02-29",
    )
    firm.entry("discipline", "Rail Signalling", valid_from="2022-10-01")
    fx_rates = {
        "2025-03-03": {"EUR": 1.2},
        "2025-03-04": {"EUR": 1.3},
        "2025-04-01": {"EUR": 1.0},
    }
    firm.document("fx_rates.json", {"base": "GBP", "rates": fx_rates})
    firm.document(
        "bank_holidays.json",
        {"england-and-wales": {"events": [{"title": "Fête", "date": "2025-01-06"}]}},
    )

    hired_at = "2020-01-15 08:00:00"
    firm.add(
        "crm_user",
        1,
        "Ada",
        "Ash",
        "A@Example.com",
        "Manager",
        hired_at,
        "Northgate",
        "A",
    )
    firm.add(
        "crm_user",
        2,
        "Bo",
        "Birch",
        "bo@example.com",
        "Recruiter",
        hired_at,
        "Northgate",
        "A",
        1,
    )
    firm.add(
        "crm_user",
        3,
        "Cy",
        "Cedar",
        "cy@example.com",
        "Recruiter",
        hired_at,
        "Southport",
        "B",
    )
    for team in ("A", "B", "Unknown"):
        firm.add("sec_user_team", "CEO@example.com", team, "Board member")
    firm.add("sec_user_team", "a@example.com", "A", "Team Manager")

    firm.add(
        "crm_company",
        7,
        "Railco",
        "Nord",
        "XA",
        1,
        industry="Transport",
        sub_sector="Rail",
    )
    job_details = {
        "openings": "1",
        "work_arrangement": "Hybrid",
        "owning_office": "Northgate",
    }
    firm.add(
        "crm_joborder",
        10,
        7,
        2,
        1,
        "Signaller",
        "H",
        "£70k - £85k",
        "Full",
        **job_details,
    )
    for candidate_id, flag in ((1, "1"), (2, "0"), (3, None), (9, "0")):
        firm.add("crm_candidate", candidate_id, flag)
    firm.add("crm_candidate_duplicates", 1, 9)
    firm.event(1, 1, 10, "2025-01-06 23:59:00", 0, 400)
    firm.event(2, 9, 10, "2025-01-07 00:01:00", 400, 500)
    firm.event(3, 1, 10, "2025-01-27 10:00:00", 500, 600)
    firm.event(4, 1, 10, "2025-03-03 10:00:00", 600, 800)
    firm.event(5, 2, 10, "2025-01-08 10:00:00", 0, 400)
    firm.event(6, 2, 10, "2025-01-08 10:00:00", 400, 999)
    firm.event(7, 3, 10, "2025-01-09 10:00:00", 0, 400)

    placement_dates = ("03/03/2025", "10/3/2025", "7/4/2025")  # Placed, started, left.
    firm.add(
        "fin_placements",
        "P1",
        10,
        9,
        2,
        "Southport",
        *placement_dates,
        "100000",
        "20",
        "EUR",
    )
    firm.add("fin_transactions", "I1", "INV", "P1", "14/03/2025", "20000", "EUR")
    firm.add("fin_transactions", "C1", "CRN", "P1", "20/04/2025", "10000", "EUR")
    firm.add("fin_transactions", "C2", "CRN", "P404", "22/04/2025", "500", "GBP")
    return firm.add("fin_targets", 2, "2025-03", "20000")


def make_edge_case_firm() -> FirmDataset:
    """Extend the small dataset with edge cases that still parse: nulls, duplicates, cycles, ties and very large IDs."""
    firm, large_id = make_small_firm(), 2**62 + 5
    firm.entry("office", "de Éa").entry("discipline", "Unknown").add(
        "ref_lists", large_id, "industry", "Loose"
    )
    firm.entry("status", 675).entry("funnel_stage", 675).entry("status", 42).entry(
        "funnel_stage", 725
    )
    fx_rates = {
        "2025-03-03": {"EUR": 1.2, "USD": None, "CHF": 2.0},
        "2025-03-04": {"EUR": 1.3},
        "2025-04-01": {"EUR": 1},
    }
    firm.document(
        "fx_rates.json",
        {"rates": {**fx_rates, "2026-09-01": {"USD": 1.3333}, "2026-08-03": {}}},
    )
    holidays = [
        {"title": "Zed", "date": "2025-01-06"},
        {"title": "Fête", "date": "2025-01-06"},
        {"date": "2025-01-10"},
    ]
    divisions = {
        "england-and-wales": {"events": [*holidays, {"title": "Undated"}]},
        "isles": {},
    }
    firm.document(
        "bank_holidays.json",
        {**divisions, "scotland": {"events": [{"title": "Up", "date": "2025-01-07"}]}},
    )

    firm.add(
        "crm_user",
        4,
        "Bo",
        "Birch",
        "BO@example.com",
        None,
        "2024-01-31 23:00:00",
        None,
        "Old Harrow",
        5,
    )
    firm.add(
        "crm_user",
        5,
        "Éa",
        None,
        manager_user_id=4,
        office="Nowhere",
        date_left="2024-12-01 00:00:00",
    )
    firm.add(
        "crm_user",
        6,
        "Self",
        "Made",
        team="Unknown",
        manager_user_id=6,
        date_left="2027-01-01 00:00:00",
    )
    firm.add(
        "crm_user",
        7,
        "Late",
        "Comer",
        team="B",
        manager_user_id=404,
        date_created="2026-10-01 00:00:00",
    )
    firm.add(
        "crm_user", large_id, "Big", "Id", team="B", manager_user_id=5, office="Unknown"
    )
    for email, team in (
        (None, "A"),
        ("a@example.com ", "B"),
        ("A@example.com", "A"),
        ("isles.lead@example.com", "B"),
    ):
        firm.add("sec_user_team", email, team, "Team Manager, acting")
    firm.add("sec_user_team", "nobody@example.com", None).add(
        "sec_user_team", "nobody@example.com", "Gone"
    )

    firm.add("crm_company", 8, ' "Railco", Ltd ', sub_sector="Loose").add(
        "crm_company", 9, None, sub_sector="rail"
    )
    firm.add(
        "crm_joborder",
        11,
        404,
        404,
        title='Two\r\nlines, "quoted" \\ 急募 🚂',
        salary="72.5k",
        status="OnHold",
    )
    firm.add(
        "crm_joborder",
        100010,
        None,
        4,
        discipline="Unknown",
        owning_office="de Éa",
        openings="0",
    )
    firm.add(
        "crm_joborder",
        12,
        9,
        5,
        salary="70K",
        discipline="Rail Signalling",
        date_created="2021-01-01 00:00:00",
    )
    firm.add(
        "crm_joborder",
        large_id,
        8,
        large_id,
        discipline="Gone",
        status="Active",
        date_created="2026-06-30 00:00:00",
    )
    for candidate_id in (4, 20, 21, 30, 40, large_id):
        firm.add("crm_candidate", candidate_id, "1")
    for surviving_id, duplicate_id in (
        (20, 21),
        (21, 22),
        (22, 23),
        (30, 31),
        (31, 30),
        (31, 32),
        (40, 40),
        (404, 50),
    ):
        firm.add(
            "crm_candidate_duplicates",
            surviving_id,
            duplicate_id,
            "2026-01-01 00:00:00",
        )

    firm.event(1, 1, 10, "2025-01-06 23:59:00", 0, 400)
    firm.event(8, 1, 10, "2025-04-08 10:00:00", 800, 675)
    firm.event(9, 1, 100010, "2025-03-09 02:30:00", 42, 600)
    firm.event(10, 20, 12, "2026-09-07 10:00:00", 0, 400)
    firm.event(11, 21, 12, "2026-09-01 10:00:00", 675, 500)
    firm.event(
        12, 21, 12, "2023-03-31 10:00:00", 0, 100, date_modified="2026-09-02 10:00:00"
    )
    firm.event(13, 23, 11, "2029-04-01 00:00:00", 0, 400)
    firm.event(14, 31, 404, "2026-08-31 23:59:59", 0, 800)
    firm.event(15, 4, 11, "2025-03-10 10:00:00", 0, 800)
    firm.event(16, 20, 12, "2026-09-07 10:00:00", 999, 600)
    firm.event(large_id, large_id, large_id, "2026-06-01 10:00:00", 0, 600)

    firm.add(
        "fin_placements",
        "P2",
        11,
        4,
        404,
        "northgate",
        "1/3/2025",
        None,
        "1/4/2025",
        "0.05",
        "10",
        "CHF",
    )
    firm.add(
        "fin_placements",
        "P3",
        11,
        4,
        None,
        None,
        "2/3/2025",
        "30/5/2026",
        "21/5/2026",
        None,
        "0",
        "USD",
    )
    firm.add(
        "fin_placements",
        "P4",
        large_id,
        large_id,
        5,
        "de Éa",
        "12/9/2026",
        "31/5/2026",
        None,
        "88.88",
        None,
        "USD",
    )
    firm.add(
        "fin_placements",
        "P5",
        12,
        21,
        4,
        "Northgate",
        "1/8/2026",
        "1/1/2030",
        None,
        "1000",
        "-1.5",
        "GBP",
    )
    firm.add(
        "fin_placements",
        "P6",
        404,
        2,
        3,
        None,
        "5/3/2025",
        "1/4/2025",
        "28/4/2025",
        "10",
        "12.25",
        "GBP",
    )
    firm.change("fin_placements", -1, modified_at="1/5/2025 9:00")
    firm.add("fin_transactions", "I1", "INV", "P1", "14/03/2025", "20000", "EUR")
    firm.add(
        "fin_transactions",
        "I2",
        "INV",
        "P1",
        "1/3/2025",
        "0.01",
        "CHF",
        "01/01/2026 00:00",
    )
    firm.add("fin_transactions", "I3", "INV", None, "1/9/2026", "7", "USD")
    firm.add("fin_transactions", "I4", "INV", "P6", "1/8/2026", "1.23", "GBP")
    firm.add(
        "fin_transactions",
        "C3",
        "CRN",
        None,
        "2/9/2026",
        "1",
        "GBP",
        "31/12/2024 23:59",
    )
    firm.add("fin_transactions", "C4", "CRN", "P4", "3/3/2025", "0.03", "CHF")
    firm.add("fin_transactions", "C5", "crn", "p1", "3/3/2025", "5", "eur")
    firm.add("fin_targets", 2, "2025-03", "0.01").add(
        "fin_targets", 404, "2026-09", None
    )
    return firm.add("fin_targets", 5, "2025-03", "0").add(
        "fin_targets", 3, "2023-04", "30000"
    )
