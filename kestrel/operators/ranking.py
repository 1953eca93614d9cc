"""Top-k per group and global top-k.

``row_number() <= k`` over a partitioned window lets Spark insert a group limit before the
shuffle (``WindowGroupLimit``), so each task forwards at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k inside each group by ``order_cols`` (a total order), with their rank."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k: each task keeps its best k, then one final merge of those few rows."""
    limited = df.orderBy(*order_cols).limit(k)
    w = Window.orderBy(*order_cols)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))
