"""SQL over the platform tables: every raw table as a temporary view, then plain Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import SCHEMAS, read_table


def register_views(spark: SparkSession, base: str, names=None, global_scope: bool = False) -> list[str]:
    """Create a view per raw table under ``base`` (session views, or global ones readable as
    global_temp.<name> from other sessions)."""
    done = []
    for name in names or SCHEMAS:
        df = read_table(spark, base, name)
        (df.createOrReplaceGlobalTempView if global_scope else df.createOrReplaceTempView)(name)
        done.append(name)
    return done


def run_sql(spark: SparkSession, base: str, sql: str) -> DataFrame:
    """Run a query (CTEs allowed) over the raw tables registered as views."""
    register_views(spark, base)
    return spark.sql(sql)


# Average of per-user order money sums, written with a common table expression.
AVERAGE_USER_SPEND = """
WITH per_user AS (
  SELECT user_id, sum(CAST(money AS DECIMAL(18,2))) AS total
  FROM (SELECT DISTINCT * FROM shop_orders) WHERE money IS NOT NULL GROUP BY user_id)
SELECT avg(total) AS avg_total FROM per_user
"""



def average_user_spend(spark: SparkSession, base: str) -> DataFrame:
    """The average of per-user order money totals, as SQL with a common table expression."""
    return run_sql(spark, base, AVERAGE_USER_SPEND)
