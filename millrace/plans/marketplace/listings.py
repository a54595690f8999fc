"""Buyer-facing listings: brands with their models, and a details card for each offer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import is_finite, whole_number_text
from millrace.functions.text import capitalise
from millrace.functions.times import format_utc_date
from millrace.operators.joins import nest_children
from millrace.operators.ordered import sort_rows
from millrace.sources.tables import get_code_list, read_table, read_tables

# Format strings for the lines of an offer details card.
PRICE_LINE_FORMAT = "$%s • %d km"
DRIVETRAIN_LINE_FORMAT = "%s, %s transmission"
CREATED_LINE_FORMAT = "'Offer created: 'dd MMM, yyyy"


def read_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vehicle brand code list as ``brand_id`` and ``brand`` (the brand name)."""
    brands = get_code_list(read_table(spark, data_dir, "code_lists"), "brand")
    return brands.select(
        F.col("code_id").alias("brand_id"), F.col("name").alias("brand")
    )


def brand_model_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brands with their models, both sorted by name (case-insensitive, nulls last)."""
    models = read_table(spark, data_dir, "vehicle_models").select(
        "brand_id", "model_id", "name"
    )
    name_order = [F.col("name").isNull(), F.lower("name"), F.col("model_id")]
    brands = nest_children(
        read_brands(spark, data_dir), models, "brand_id", name_order, "models"
    )
    return sort_rows(brands, [F.lower("brand").asc_nulls_last(), "brand_id"]).select(
        "brand_id",
        "brand",
        "sort_no",
        F.col("models.model_id").alias("model_ids"),
        F.col("models.name").alias("model_names"),
    )


def offer_details_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the details card for each offer with a known model and brand and a finite price."""
    offers, models = read_tables(spark, data_dir, "offers", "vehicle_models")
    brand_models = models.join(read_brands(spark, data_dir), "brand_id")
    priced_offers = offers.filter(is_finite(F.col("price")))
    price_text = whole_number_text(F.col("price"))
    drivetrain_cols = capitalise(F.col("engine")), capitalise(F.col("transmission"))
    return priced_offers.join(
        brand_models.select("model_id", "brand", "name"), "model_id"
    ).select(
        "offer_id",
        F.concat_ws(" ", "build_year", "brand", "name").alias("heading"),
        F.format_string(PRICE_LINE_FORMAT, price_text, "mileage").alias("price_line"),
        F.format_string(DRIVETRAIN_LINE_FORMAT, *drivetrain_cols).alias("drive_line"),
        format_utc_date(F.col("created"), CREATED_LINE_FORMAT).alias("created_line"),
    )
