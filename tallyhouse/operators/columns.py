"""Helpers for validating and transforming DataFrame columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingColumnsError


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing every missing column."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"missing required columns in {table_name}: {', '.join(missing_cols)}"
        )
    return df


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown, for expensive expressions filtered on later.

    Spark pushes a filter below a plain projection by inlining the expression, which would evaluate
    it twice per row. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_binary_search(
    df: DataFrame, name: str, sorted_array: Column, value: Column, max_length: int
) -> DataFrame:
    """Add the count of elements <= ``value`` in an ascending array, or null if the array is null.

    The binary search is unrolled into projections, so it runs in generated code.
    """
    position = F.col(name)
    df = df.withColumns({name: F.when(sorted_array.isNotNull(), 0), "_sought": value})
    for power in reversed(range(max_length.bit_length())):
        next_position = position + 2**power
        can_advance = F.get(sorted_array, next_position - 1) <= F.col("_sought")
        df = df.withColumn(name, F.when(can_advance, next_position).otherwise(position))
    # Block predicate pushdown: a filter on the result would triple in size at each projection.
    return with_column_no_pushdown(df.drop("_sought"), name, position)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(null_cols).limit(0)
