from __future__ import annotations

import pyarrow.parquet as pq

from hiremart import cli
from hiremart.cli import BLOCKED, MISUSED, SUCCESS, main, discover_queries
from hiremart.session import SMALL_JOB_SETTINGS
from hiremart.streaming.totals import TeamIncomeTable
from hiremart.warehouse import open_tables
from tests.comparison import collect_sorted_rows
from tests.firm import make_small_firm


def test_list_command_prints_all_queries(capsys):
    assert main(["list"]) == SUCCESS
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.split("\n\n")[0].splitlines()
    ]
    assert query_names == list(discover_queries())


def test_pipeline_steps_can_run_individually(spark, tmp_path):
    sources = make_small_firm().write_exports(tmp_path / "in")
    warehouse = f"{tmp_path}/wh"
    export = f"{tmp_path}/out"
    steps = (
        ["load", sources, warehouse],
        ["clean", warehouse],
        ["build", warehouse],
        ["check", warehouse],
    )
    assert [main(step) for step in (*steps, ["export", warehouse, export])] == [
        SUCCESS
    ] * 5

    query_args = [
        "income_gbp",
        "--by",
        "team",
        "--where",
        "month_number=4",
        "--viewer",
        "a@example.com",
    ]
    assert (
        main(["ask", export, *query_args, "--output", f"{tmp_path}/answer"]) == SUCCESS
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("A", -10000)
    ]


def test_refresh_returns_blocked_exit_code_for_invalid_source(spark, tmp_path):
    sources = (
        make_small_firm()
        .change("crm_user", 0, user_id="one")
        .write_exports(tmp_path / "in")
    )
    assert main(["refresh", sources, f"{tmp_path}/wh", f"{tmp_path}/out"]) == BLOCKED


def test_small_job_jvm_settings_are_opt_in(spark, small_folder, monkeypatch):
    captured_overrides = []
    monkeypatch.setattr(
        cli,
        "build_session",
        lambda master, overrides: captured_overrides.append(overrides) or spark,
    )
    for options in (
        [],
        ["--small"],
        ["--small", "--conf", "spark.driver.extraJavaOptions=-Xss4m"],
    ):
        assert main(["query", "bank_holidays", small_folder, *options]) == SUCCESS
    assert captured_overrides == [
        {},
        SMALL_JOB_SETTINGS,
        {"spark.driver.extraJavaOptions": "-Xss4m"},
    ]


def test_query_results_and_violations_are_printed(spark, small_folder, capsys):
    assert main(["query", "funnel_steps", small_folder]) == SUCCESS
    assert (
        main(
            [
                "violations",
                small_folder,
                "check_source_references",
                "document_placement",
            ]
        )
        == SUCCESS
    )
    assert main(["query", "horoscope", small_folder]) == MISUSED
    captured = capsys.readouterr()
    assert (
        "Reached Offer" in captured.out
        and "P404" in captured.out
        and "horoscope" in captured.err
    )


def test_named_query_accepts_viewer_filter_and_metric_only_if_supported(
    spark, small_folder, tmp_path
):
    options = [
        "--viewer",
        "A@example.com",
        "--where",
        "can_relocate=",
        "--metric",
        "Open",
    ]
    assert (
        main(
            [
                "query",
                "metric_by_industry",
                small_folder,
                *options,
                "--output",
                f"{tmp_path}/answer",
            ]
        )
        == SUCCESS
    )
    assert set(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/answer"), "cvs_sent", "metric_value"
        )
    ) == {(1, 1)}
    assert (
        main(["query", "fact_placement", small_folder, "--viewer", "a@example.com"])
        == MISUSED
    )


def test_incremental_commands_accept_file_inputs(spark, small_folder, tmp_path, capsys):
    firm = make_small_firm()
    lookups = ["--lookups", small_folder]
    sources = firm.write_exports(tmp_path / "in")
    (tmp_path / "inbox").mkdir()
    pq.write_table(firm.arrow("fin_transactions"), tmp_path / "inbox" / "today.parquet")
    for command in (
        ["load-modified", sources, f"{tmp_path}/store"],
        [
            "upsert",
            "placements",
            f"{sources}/fin_placements.csv",
            f"{tmp_path}/placements",
        ],
        [
            "upsert",
            "fees",
            f"{sources}/fin_transactions.csv",
            f"{tmp_path}/fees",
            "--batch",
            "1",
            *lookups,
        ],
        [
            "upsert",
            "applications",
            f"{sources}/crm_status_history.csv",
            f"{tmp_path}/apps",
            "--batch",
            "1",
            *lookups,
        ],
        [
            "stream",
            "income-vs-target",
            f"{tmp_path}/inbox",
            f"{tmp_path}/income",
            *lookups,
        ],
    ):
        assert main(command) == SUCCESS
    assert "inserted=1" in capsys.readouterr().out
    assert (
        TeamIncomeTable(open_tables(spark, small_folder), f"{tmp_path}/income")
        .read()
        .count()
        == 3
    )
