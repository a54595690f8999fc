"""Expressions for row positions within DataFrame partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
MAX_ROWS_PER_PARTITION = 1 << 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(MAX_ROWS_PER_PARTITION - 1)
