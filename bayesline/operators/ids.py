"""Dense 0-based positions in a global order, computed without a
single-partition window.

The rows are range-partitioned and sorted, each row takes its position inside
its partition, and the partitions' row counts (one small row per partition)
give cumulative offsets. The sorted rows are written to the shared work folder
first, so offsets and positions always come from the same partitions and
nothing stays in the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayesline.session import work_path

_LOW_BITS = (1 << 33) - 1


def dense_positions(
    df: DataFrame,
    order_cols: list[str],
    position_col: str = "position",
) -> DataFrame:
    """Add ``position_col`` = 0-based rank of each row in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely; positions are then 0..n-1
    with no gaps and do not depend on how the input is partitioned.
    """
    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_row_tag", F.monotonically_increasing_id())
    )
    path = work_path(spark, "ordered-rows")
    ordered.write.parquet(path)
    ordered = spark.read.parquet(path)
    part = F.shiftright(F.col("_row_tag"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, so a global window over it is fine.
    offsets = counts.select(
        "_part",
        (
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(
            position_col,
            (F.col("_offset") + F.col("_row_tag").bitwiseAND(F.lit(_LOW_BITS))).cast(
                "bigint"
            ),
        )
        .drop("_row_tag", "_part", "_offset")
    )


def dense_ids_of_values(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Distinct values of ``value_col`` with a 0-based id in binary order."""
    distinct = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    return dense_positions(distinct, [value_col], id_col)
