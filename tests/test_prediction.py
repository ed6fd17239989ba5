from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from hiremart.functions.keys import APPLICATION_KEY
from hiremart.model import Model, open_model
from hiremart.operators.rows import literal_rows
from hiremart.plans.layers import build_gold
from hiremart.prediction import forecast, outcomes, queries
from hiremart.prediction.scoring import evaluate_scores, fit_and_score
from hiremart.warehouse import open_tables
from tests.comparison import collect_as_dict, collect_sorted_rows
from tests.firm import FirmDataset, make_small_firm


@pytest.fixture(scope="module")
def large(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("large"))
    build_gold(open_tables(spark, f"{data_dir}/sf0.1"), folder)
    return open_model(spark, folder)


def assert_beats_group_rates(scores_df, groups_df, join_keys):
    """Assert that the model is calibrated and beats a baseline of per-group training label rates on test ROC AUC."""
    group_col = F.to_json(
        F.struct(*(name for name in groups_df.columns if name not in join_keys))
    ).alias("group")
    labels_df = scores_df.drop("score").join(
        groups_df.select(*join_keys, group_col), join_keys
    )
    rates_df = (
        labels_df.where("split = 'train'")
        .groupBy("group")
        .agg(F.avg("label").alias("score"))
    )
    model_metrics = {row.split: row for row in evaluate_scores(scores_df).collect()}
    baseline_df = labels_df.join(rates_df, "group", "left").fillna(
        model_metrics["train"].label_rate, ["score"]
    )
    assert model_metrics["train"].mean_score == pytest.approx(
        model_metrics["train"].label_rate, abs=0.01
    )
    assert (
        model_metrics["test"].roc_auc
        > collect_as_dict(evaluate_scores(baseline_df), "split", "roc_auc")["test"]
    )


def test_offer_propensity_beats_baseline_on_holdout_period(large):
    groups_df = large.fact(
        "fact_application", *APPLICATION_KEY, "industry_key", "can_relocate"
    )
    assert_beats_group_rates(
        outcomes.predict_offer_propensity(large), groups_df, APPLICATION_KEY
    )


def test_fall_off_risk_beats_baseline_on_holdout_period(large):
    groups_df = large.label(
        large.fact("fact_placement", "placement_ref", "vacancy_key"),
        ["work_arrangement"],
    )
    assert_beats_group_rates(
        outcomes.predict_fall_off_risk(large),
        groups_df.drop("vacancy_key"),
        ["placement_ref"],
    )


def test_only_training_labels_influence_scores(spark):
    def compute_scores(holdout_label):
        df = spark.range(400).selectExpr(
            "id",
            "IF(id < 300, 'train', 'test') AS split",
            f"IF(id < 300, int(id % 4 = 0 OR id % 7 = 0), {holdout_label}) AS label",
            "nullif(IF(id < 390, id % 4, 99), 1) AS kind",
        )
        return collect_as_dict(
            fit_and_score(df, ["id"], {"kind": F.col("kind")}), "id", "score"
        )

    scores = compute_scores(0)
    assert scores == pytest.approx(compute_scores(1), abs=1e-9)
    assert scores[304] > scores[399] > scores[302] > 0


def test_scores_every_row_with_insufficient_training_data(
    spark, awkward_folder, empty_folder
):
    for query, expected_count in (
        (queries.offer_propensity, 2),
        (queries.fall_off_risk, 6),
    ):
        assert (
            query(spark, awkward_folder).where("score BETWEEN 0 AND 1").count()
            == expected_count
        )
    assert queries.prediction_accuracy(spark, empty_folder).count() == 0


def test_roc_auc_matches_pairwise_calculation(spark):
    rng = random.Random(4)
    rows = [
        {"split": "test", "label": rng.randint(0, 1), "score": rng.randint(0, 20) / 20}
        for _ in range(200)
    ]
    positives, negatives = (
        [row["score"] for row in rows if row["label"] == label] for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    metrics = evaluate_scores(
        literal_rows(spark, rows, "split string, label int, score double")
    ).first()
    assert metrics.roc_auc == pytest.approx(
        u_statistic / len(positives) / len(negatives)
    )


def make_monthly_placement_firm() -> FirmDataset:
    """Build a firm with one CV per month, each placed after one month, billed after two and half refunded after three."""
    months = [(2022 + i // 12, i % 12 + 1) for i in range(9, 60)]
    firm = FirmDataset().document(
        "fx_rates.json", {"rates": {f"{y}-{m:02}-01": {"EUR": 1.2} for y, m in months}}
    )
    for i, (year, month) in enumerate(months[:-3]):
        placed_date, invoice_date, refund_date = (
            f"5/{m}/{y}" for y, m in months[i + 1 : i + 4]
        )
        firm.event(i, i, 1, f"{year}-{month:02}-05 10:00:00", 0, 400)
        firm.add(
            "fin_placements",
            f"P{i}",
            1,
            i,
            None,
            None,
            placed_date,
            invoice_date,
            None,
            "10000",
            "10",
            "GBP",
        )
        firm.add(
            "fin_transactions", f"I{i}", "INV", f"P{i}", invoice_date, "1000", "GBP"
        )
        firm.add("fin_transactions", f"C{i}", "CRN", f"P{i}", refund_date, "500", "GBP")
    return firm


def test_unbilled_forecast_includes_exact_fee_of_second_placement(spark, tmp_path):
    firm = make_monthly_placement_firm().add(
        "fin_placements",
        "X",
        1,
        34,
        None,
        None,
        "9/9/2025",
        None,
        None,
        "5005",
        "10",
        "GBP",
    )
    forecast_df = forecast.income_forecast(
        open_model(spark, firm.write_extracts(tmp_path)), date(2025, 9, 12), horizon=2
    )
    assert (
        collect_as_dict(forecast_df, "month_start", "unbilled_placements_gbp")[
            date(2025, 10, 1)
        ]
        == 1500.5
    )


def test_forecast_is_exact_for_constant_monthly_activity(spark, tmp_path):
    firm = make_monthly_placement_firm()
    forecast_df = forecast.income_forecast(
        open_model(spark, firm.write_extracts(tmp_path)), date(2025, 9, 12), horizon=4
    )
    assert [row[1:] for row in forecast_df.orderBy("month_start").collect()] == [
        (500, 0, 0, 0, 0, 0, 500),
        (0, 0, 1000, -500, 0, 500, 500),
        (0, 1000, 0, -500, 0, 500, 500),
        (0, 0, 0, -500, 1000, -500, 500),
    ]


@pytest.mark.parametrize(
    ("made_on", "horizon"), [(date(2026, 3, 12), 3), (date(2025, 9, 12), 6)]
)
def test_backtest_error_is_within_tolerance(spark, data_dir, made_on, horizon):
    """The tolerance is wider after three months, when most income comes from business unknown at the forecast date."""
    backtest_df = forecast.backtest(
        open_model(spark, f"{data_dir}/sf0.1"), made_on, horizon
    )
    errors = [abs(row.relative_error) for row in sorted(backtest_df.collect())]
    assert (
        len(errors) == horizon and max(errors[:3]) < 0.15 and max(errors) < 0.25
    ), errors


def test_backtest_excludes_late_arriving_records_and_later_merges(spark, tmp_path):
    firm = make_small_firm().change(
        "crm_candidate_duplicates", 0, date_modified="2025-05-01 00:00:00"
    )
    firm.change("fin_transactions", 1, modified_at="01/05/2025 00:00")
    firm.change("crm_status_history", 6, date_modified="2025-05-01 00:00:00")
    snapshot = forecast.get_tables_as_of(
        open_tables(spark, firm.write_extracts(tmp_path)), date(2025, 4, 30)
    )
    assert collect_sorted_rows(snapshot.get("fact_application", "candidate_id")) == [
        (1,),
        (2,),
        (9,),
    ]
    assert collect_sorted_rows(snapshot.get("fact_fee_transaction", "doc_no")) == [
        ("C2",),
        ("I1",),
    ]


def test_forecast_does_not_leak_future_data(spark, sample_folder):
    as_of_date = date(2025, 6, 20)
    tables = open_tables(spark, sample_folder)
    date_columns = {
        "clean_status_history": "event_at",
        "clean_placements": "placed_date",
    }
    date_columns["clean_transactions"] = "document_date"
    as_of_loaders = {
        name: lambda n=name: tables.get(n).where(
            F.to_date(date_columns[n]) <= as_of_date
        )
        for name in date_columns
    }
    as_of_df, full_history_df = (
        forecast.income_forecast(Model(source), as_of_date)
        for source in (tables.with_stored(as_of_loaders), tables)
    )
    assert collect_sorted_rows(as_of_df) == collect_sorted_rows(full_history_df)


def test_forecast_is_zero_for_empty_input(spark, empty_folder):
    assert [
        row.forecast_gbp
        for row in queries.income_forecast(spark, empty_folder).collect()
    ] == [0] * 6
