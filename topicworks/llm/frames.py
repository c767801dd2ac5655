"""DataFrame helpers shared by several operators. None of them runs Python on executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_STRUCT_COLUMN = "row"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def hash_to_uniform(column: str) -> Column:
    """Hash a column to a uniform value in [0, 1] that is deterministic across task retries."""
    return F.xxhash64(column) / 2.0**64 + 0.5


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element recomputation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack the input columns into a struct to avoid name collisions with working columns."""
    return df.select(F.struct("*").alias(ROW_STRUCT_COLUMN), *working_cols)


def unpack_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed columns and add `results`, replacing any columns with the same name."""
    names = df.schema[ROW_STRUCT_COLUMN].dataType.names
    original_cols = {
        name.lower(): F.col(ROW_STRUCT_COLUMN)[name].alias(name) for name in names
    }
    result_cols = {name: result.alias(name) for name, result in results.items()}
    return df.select(*(original_cols | result_cols).values())


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    stripe: Column
) -> DataFrame:
    """Add `before`: the sum of `value_col` over preceding rows, by `order`, with the same `keys`.

    `stripe` range-partitions the rows and must be non-decreasing in `order`. Stripes are summed in
    parallel, each starting from an offset row that holds the total of all preceding stripes.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    striped = df.withColumn("_stripe", stripe)
    stripe_offsets = (
        striped.groupBy(*keys, "_stripe")
        .agg(F.sum(value_col).alias(value_col))
        .withColumn(
            value_col,
            F.sum(value_col).over(preceding.partitionBy(*keys).orderBy("_stripe")),
        )
        .withColumn("_opens", F.lit(True))
    )
    window = preceding.partitionBy(*keys, "_stripe").orderBy(
        F.desc_nulls_last("_opens"), *order
    )
    return (
        striped.unionByName(stripe_offsets, allowMissingColumns=True)
        .withColumn("before", F.zeroifnull(F.sum(value_col).over(window)))
        .where(F.isnull("_opens"))
        .drop("_stripe", "_opens")
    )
