"""Seed data loading for the marketplace store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.maintenance import load_if_empty
from millrace.operators.rows import merge_labelled
from millrace.sources.store import Store
from millrace.sources.tables import read_tables


def read_seed_data(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the marketplace tables from ``data_dir`` in dependency order, parent tables first."""
    accounts, code_lists, models, offers = read_tables(
        spark, data_dir, "accounts", "code_lists", "vehicle_models", "offers"
    )
    brands = code_lists.filter(F.col("list_name") == "brand").drop("list_name")
    return {"accounts": accounts, "brands": brands, "models": models, "offers": offers}


def get_table_store(spark: SparkSession, location: str, table_name: str) -> Store:
    """Return the store for one marketplace table under ``location``."""
    return Store(spark, f"{location}/{table_name}")


def load_seed_data(tables: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Seed the missing or empty tables under ``location``, in the given order.

    Idempotent, so it is safe to run on every startup. Returns each table's row counts before and
    after, and the number of rows loaded.
    """
    reports = {
        name: load_if_empty(get_table_store(df.sparkSession, location, name), df)
        for name, df in tables.items()
    }
    return merge_labelled(reports, "table_name")
