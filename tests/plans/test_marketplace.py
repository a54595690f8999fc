"""Tests for bulk write output tables. Request outcomes are checked against SQL elsewhere."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.plans.marketplace.accounts import (
    delete_accounts,
    import_account_batches,
    register_accounts,
    update_accounts,
)
from millrace.plans.marketplace.offers import (
    create_offers,
    delete_offers,
    update_offers,
)
from millrace.plans.marketplace.pricing import (
    TEST_SPLIT_START,
    offer_price_model,
    train_and_predict_prices,
)
from millrace.plans.marketplace.startup import load_seed_data, read_seed_data
from millrace.plans.requests import REQUESTS_TABLE
from millrace.sources.tables import read_tables
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("job", "inputs", "key"),
    [
        (register_accounts, ["accounts"], "username"),
        (import_account_batches, ["accounts"], "username"),
        (create_offers, ["offers", "vehicle_models", "accounts"], "offer_id"),
    ],
)
def test_inserts_add_exactly_the_accepted_rows(
    spark, data_dir, output, job, inputs, key
):
    requests_df, before_df, *other_dfs = read_tables(
        spark, data_dir, REQUESTS_TABLE, *inputs
    )
    result = job(requests_df, before_df, *other_dfs, output)
    after_df = result.tables[inputs[0]]
    accepted_df = result.tables["accepted"]
    assert after_df.dtypes == before_df.dtypes
    assert_same_rows(after_df.exceptAll(before_df).select(key), accepted_df.select(key))
    for unique_key in (key, after_df.columns[0]):
        assert (
            after_df.select(unique_key).distinct().count()
            == before_df.count() + accepted_df.count()
        )
    invalid_rows = result.tables["refused"].where("outcome = 'invalid'").collect()
    assert invalid_rows and all(row.violations for row in invalid_rows)
    assert "password" not in result.outcomes.columns


@pytest.mark.parametrize(
    ("job", "inputs"),
    [(update_accounts, ["accounts"]), (update_offers, ["offers", "vehicle_models"])],
)
def test_updates_are_idempotent(spark, data_dir, output, job, inputs):
    requests_df, before_df, *other_dfs = read_tables(
        spark, data_dir, REQUESTS_TABLE, *inputs
    )
    updated_df = job(requests_df, before_df, *other_dfs, output).tables[inputs[0]]
    expected = updated_df.toArrow()
    assert_same_rows(
        job(requests_df, updated_df, *other_dfs, output).tables[inputs[0]], expected
    )


@pytest.mark.parametrize(
    ("job", "inputs"),
    [(delete_accounts, ["accounts", "offers"]), (delete_offers, ["offers"])],
)
def test_union_of_remaining_and_removed_rows_equals_input(
    spark, data_dir, output, job, inputs
):
    requests_df, before_df, *other_dfs = read_tables(
        spark, data_dir, REQUESTS_TABLE, *inputs
    )
    tables = job(requests_df, before_df, *other_dfs, output).tables
    assert_same_rows(tables[inputs[0]].union(tables["removed"]), before_df)
    assert tables["removed"].count() == tables["accepted"].count() > 0


def test_load_seed_data_is_idempotent(spark, data_dir, output):
    tables = read_seed_data(spark, data_dir)
    row_counts = {name: df.count() for name, df in tables.items()}
    assert_same_rows(
        load_seed_data(tables, output), [(t, 0, n, n) for t, n in row_counts.items()]
    )
    assert_same_rows(
        load_seed_data(tables, output), [(t, n, 0, n) for t, n in row_counts.items()]
    )


def test_price_model_beats_mean_baseline_on_held_out_offers(spark, samples):
    prices_pdf = offer_price_model(spark, str(samples / "sf0.01")).toPandas()
    actual = np.log(prices_pdf.price)
    test_mask = prices_pdf.split == "test"

    def compute_rmse(predicted) -> float:
        return np.sqrt(((actual - predicted)[test_mask] ** 2).mean())

    assert compute_rmse(np.log(prices_pdf.predicted_price)) < 0.4 * compute_rmse(
        actual[~test_mask].mean()
    )


def test_held_out_prices_do_not_leak_into_predictions(spark, data_dir, output):
    offers_df, models_df = read_tables(spark, data_dir, "offers", "vehicle_models")
    factor = F.when(F.col("created") >= TEST_SPLIT_START, 100).otherwise(1)
    baseline, inflated = (
        train_and_predict_prices(df, models_df, output)
        .select("offer_id", "predicted_price")
        .toArrow()
        for df in (offers_df, offers_df.withColumn("price", F.col("price") * factor))
    )
    assert_same_rows(inflated, baseline)
    assert (
        spark.read.parquet(f"{output}/errors")
        .where("split = 'test' AND error > 4")
        .count()
        == 1
    )
