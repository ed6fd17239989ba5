from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from hiremart.cleaning import queries
from hiremart.cleaning.schemas import conform
from hiremart.errors import UnreadableSource
from hiremart.operators.rows import literal_rows
from tests.comparison import collect_as_dict, collect_sorted_rows
from tests.firm import FirmDataset, make_small_firm


def test_credit_notes_reduce_net_income(spark, tmp_path):
    firm = FirmDataset().add(
        "fin_transactions", "I", "INV", "P", "1/3/2025", "18537.70", "GBP"
    )
    firm.add("fin_transactions", "C", "CRN", "P", "1/4/2025", "9268.85", "GBP")
    amounts = collect_as_dict(
        queries.clean_transactions(spark, firm.write_extracts(tmp_path)),
        "doc_no",
        "net_amount_local",
    )
    assert sum(amounts.values()) == Decimal("9268.85")


def test_candidate_merges_resolve_only_one_hop(spark, awkward_folder):
    resolved_ids = collect_as_dict(
        queries.clean_status_history(spark, awkward_folder),
        "source_candidate_id",
        "candidate_id",
    )
    assert (resolved_ids[9], resolved_ids[21], resolved_ids[23], resolved_ids[31]) == (
        1,
        20,
        22,
        30,
    )
    can_relocate_by_id = collect_as_dict(
        queries.clean_candidates(spark, awkward_folder), "candidate_id", "can_relocate"
    )
    assert not {9, 21, 30, 40} & set(can_relocate_by_id)
    assert (can_relocate_by_id[1], can_relocate_by_id[2], can_relocate_by_id[3]) == (
        True,
        False,
        None,
    )


def test_deduplication_keeps_distinct_transactions_with_same_doc_no(spark, tmp_path):
    firm = make_small_firm().add(
        "fin_transactions", "I1", "INV", "P1", "14/03/2025", "20001", "EUR"
    )
    assert (
        queries.clean_transactions(spark, firm.write_extracts(tmp_path))
        .where("doc_no = 'I1'")
        .count()
        == 2
    )


# The invalid values are synthetic.
@pytest.mark.parametrize(
    ("query", "extract", "values"),
    [
        (queries.clean_status_history, "crm_status_history", {"status_to": "offer"}),
        (queries.clean_candidates, "crm_candidate", {"can_relocate": "maybe"}),
        (queries.clean_job_orders, "crm_joborder", {"salary": "9" * 15 + "k"}),
        (queries.clean_placements, "fin_placements", {"leave_date": "2025-04-07"}),
        (queries.clean_transactions, "fin_transactions", {"doc_date": "31/02/2025"}),
        (queries.clean_targets, "fin_targets", {"target_month": "March"}),
    ],
)
def test_unparseable_value_fails_job(spark, tmp_path, query, extract, values):
    folder = make_small_firm().change(extract, -1, **values).write_extracts(tmp_path)
    with pytest.raises(Exception, match="Unreadable value in"):
        query(spark, folder).collect()


# The malformed JSON documents are synthetic.
@pytest.mark.parametrize(
    "content",
    [
        '{"rates": {"2025-03-03": {"EUR": 1.2}',
        '{"rates": {}} and more',
        "",
        '{"rates": {"May": {"EUR": 1}}}',
    ],
)
def test_malformed_json_fails_job(spark, tmp_path, content):
    folder = FirmDataset().document("fx_rates.json", content).write_extracts(tmp_path)
    with pytest.raises(Exception, match="Unreadable value in|MALFORMED_RECORD"):
        queries.fx_daily_rates(spark, folder).collect()


def test_date_profile_counts_unparseable_dates_without_failing(spark, tmp_path):
    folder = (
        make_small_firm()
        .change("fin_transactions", 0, doc_date="31/02/2025")
        .write_extracts(tmp_path)
    )
    profile = queries.source_date_profile(spark, folder).where(
        "column_name = 'fin_transactions.doc_date'"
    )
    assert collect_sorted_rows(profile)[0][1:] == (
        0,
        2,
        1,
        datetime(2025, 4, 20),
        datetime(2025, 4, 22),
    )


def test_conform_accepts_reference_table_column_aliases(spark):
    row = {
        "discipline_id": "4",
        "discipline": "Audit",
        "valid_from": "2022-10-01",
        "valid_to": None,
    }
    row["date_modified"] = "2022-10-01 09:00:00"
    raw_df = literal_rows(spark, [row], ", ".join(f"{name} string" for name in row))
    assert collect_sorted_rows(conform(raw_df, "ref_discipline")) == [
        (4, "Audit", date(2022, 10, 1), None, datetime(2022, 10, 1, 9))
    ]
    with pytest.raises(UnreadableSource, match="valid_to"):
        conform(raw_df.drop("valid_to"), "ref_discipline")
