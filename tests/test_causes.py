"""Test exit reasons and Unknown dimension member causes against hand-calculated results."""

from __future__ import annotations

from hiremart.analyses.queries import exit_reasons
from hiremart.quality.causes import LINEAGE_BY_FACT
from hiremart.quality.queries import unknown_member_causes
from hiremart.star.definitions import FACT_COLUMNS, get_dimension_for_key
from hiremart.star.keys import DIMENSION_KEYS
from tests.comparison import assert_same_rows
from tests.firm import make_small_firm


def test_every_non_date_fact_key_has_lineage():
    for fact, columns in FACT_COLUMNS.items():
        assert LINEAGE_BY_FACT[fact].keys() == {
            key
            for key in columns
            if key.endswith("_key") and get_dimension_for_key(key) != "date"
        }


def test_unknown_keys_are_traced_to_root_cause(spark, small_folder):
    null_discipline = ("discipline_key", "crm_joborder.discipline", None)
    expected = [
        ("fact_application", *null_discipline, 3, None),
        ("fact_application_line", *null_discipline, 7, None),
        ("fact_placement", *null_discipline, 1, 16000),
        ("fact_fee_transaction", *null_discipline, 2, 6000),
        (
            "fact_application",
            "current_stage_key",
            "crm_status_history.status_to",
            "999",
            1,
            None,
        ),
        (
            "fact_application_line",
            "status_to_key",
            "crm_status_history.status_to",
            "999",
            1,
            None,
        ),
        *(
            (
                "fact_fee_transaction",
                key,
                "fin_transactions.placement_ref",
                "P404",
                1,
                -500,
            )
            for key in DIMENSION_KEYS
        ),
    ]
    assert_same_rows(unknown_member_causes(spark, small_folder).collect(), expected)


def test_exit_reasons_count_only_first_exit_per_application(spark, tmp_path):
    firm = make_small_firm().event(8, 2, 10, "2025-02-01 10:00:00", 400, 650)
    firm.event(10, 3, 10, "2025-01-12 09:00:00", 400, 650).event(
        9, 3, 10, "2025-01-12 09:00:00", 400, 700
    )
    firm.event(11, 3, 10, "2025-03-01 09:00:00", 700, 800).event(
        12, 4, 10, "2025-01-01 09:00:00", 0, 100
    )
    expected = [
        ("FY24/25", 400, -1, "CV Sent", "Unknown status", 1, 0.5, 1 / 3, 0.0),
        ("FY24/25", 400, 700, "CV Sent", "Status 700", 1, 0.5, 1 / 3, 3.0),
        ("Unknown", 0, 100, "Not started", "Status 100", 1, 1.0, 1.0, None),
    ]
    assert_same_rows(
        exit_reasons(spark, firm.write_extracts(tmp_path)).collect(), expected
    )
