"""Schemas and readers for the tables in a data directory, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.topics import RECORD_SCHEMA, filter_topics

TEMPERATURE_LOG = "temperature_log"
TOPIC_LOG = "topic_log"

SCHEMAS = {
    TEMPERATURE_LOG: RECORD_SCHEMA,
    TOPIC_LOG: RECORD_SCHEMA,
    "offset_ledger": "consumer string, topic string, partition_no bigint, next_offset bigint",
    "stock_prices": (
        "price_id bigint, symbol string, name string, price double, quoted_at timestamp"
    ),
    "code_lists": "code_id bigint, list_name string, list_pos int, name string, notes string",
    "authors": "author_id bigint, first_name string, last_name string",
    "books": """
        book_id bigint, title string, publisher_id bigint, format_id bigint, published_date date,
        isbn decimal(13,0), price decimal(5,2), description string, tags array<string>
    """,
    "book_authors": "book_id bigint, author_id bigint",
    "accounts": """
        account_id bigint, first_name string, last_name string, age int, phone string,
        username string, password string, user_role string, market_roles array<string>,
        active boolean, created timestamp, modified timestamp
    """,
    "vehicle_models": """
        model_id bigint, brand_id bigint, name string, category string, start_year int,
        end_year int, image_url string
    """,
    "offers": """
        offer_id bigint, model_id bigint, seller_id bigint, category string, build_year int,
        mileage int, engine string, transmission string, description string, price double,
        image_url string, created timestamp, modified timestamp
    """,
    "write_requests": """
        request_id bigint, received_at timestamp, entity string, verb string, batch_id bigint,
        account_id bigint, offer_id bigint, book_id bigint, author_id bigint,
        nested_seller_id bigint, flat_seller_id bigint,
        account struct<first_name: string, last_name: string, age: int, phone: string,
            username: string, password: string, user_role: string, market_roles: array<string>,
            active: boolean>,
        offer struct<category: string, model: string, build_year: int, mileage: int,
            engine: string, transmission: string, description: string, price: double,
            created_on: string>,
        book struct<title: string, author: string, pub_year: int, publisher: string,
            price: decimal(5,2), description: string, tags: array<string>>
    """,
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_topics(
    spark: SparkSession, data_dir: str, log_table: str, *topics: str
) -> DataFrame:
    """Read the records of ``topics`` (default: all) from ``log_table``."""
    return filter_topics(read_table(spark, data_dir, log_table), *topics)


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the temperature log and the topic log."""
    temperature_log, topic_log = read_tables(
        spark, data_dir, TEMPERATURE_LOG, TOPIC_LOG
    )
    return temperature_log.unionByName(topic_log)


def get_code_list(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Return ``code_id``, ``list_pos`` and ``name`` for the entries of one code list."""
    return code_lists.filter(F.col("list_name") == list_name).select(
        "code_id", "list_pos", "name"
    )
