"""Schema helpers. Every function accepts a schema as a DDL string or a ``StructType``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Schema = StructType | str


def as_struct(*schemas: Schema) -> StructType:
    """Concatenate the fields of ``schemas``, in order, into a new ``StructType``."""
    structs = [StructType.fromDDL(s) if isinstance(s, str) else s for s in schemas]
    return StructType([field for struct in structs for field in struct])


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .select(F.inline(F.array(F.lit(None).cast(as_struct(schema)))))
        .limit(0)
    )
