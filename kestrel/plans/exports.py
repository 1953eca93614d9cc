"""Export jobs: order copies in several file formats, each read back to prove it lossless."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import work_path
from kestrel.sources.formats import read_copy, write_copy
from kestrel.sources.tables import read_table

EXPORT_FORMATS = ("json", "csv", "orc", "avro", "xml")


def export_roundtrip(df: DataFrame, out_dir: str, formats=EXPORT_FORMATS, row_tag: str = "Row") -> DataFrame:
    """Write ``df`` once per format under ``out_dir`` and return every copy read back,
    tagged with a ``fmt`` column."""
    spark = df.sparkSession
    copies = []
    for fmt in formats:
        path = os.path.join(out_dir, fmt)
        write_copy(df, fmt, path, row_tag)
        back = read_copy(spark, fmt, path, df.schema, row_tag)
        copies.append(back.select(F.lit(fmt).alias("fmt"), *df.columns))
    out = copies[0]
    for c in copies[1:]:
        out = out.unionByName(c)
    return out


def order_format_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Orders exported as JSON lines, CSV, ORC, Avro and XML (tags like OrderId), read back."""
    orders = read_table(spark, base, "shop_orders")
    return export_roundtrip(orders, work_path(spark, "order_exports"), row_tag="Order")


def xml_layout(spark: SparkSession, path: str, row_tag: str) -> DataFrame:
    """``path`` and ``rows`` for every element of the XML files in a folder: its tags from the
    root down, and in how many ``row_tag`` elements it lies or is found (all, for the root).

    Files are read in records that end with a row's closing tag, so one large file is shared by
    many tasks.  Text holds no angle brackets in XML, so whatever stands in them is a tag."""
    records = spark.read.option("lineSep", f"</{row_tag}>").text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    tags = F.regexp_extract_all("value", F.lit("<(/?[^?!<>][^<>]*)>"), 1)
    nothing = F.struct(F.array().cast("array<string>").alias("open"), F.array().cast("array<string>").alias("found"))

    def follow(state, tag):
        name = F.regexp_extract(tag, r"^/?([^\s/]+)", 1)
        inside = F.concat(state["open"], F.array(name))
        met = F.array_union(state["found"], F.array(F.array_join(inside, "/")))
        return (
            F.when(tag.startswith("/"), F.struct(F.slice(state["open"], 1, F.greatest(F.size(state["open"]) - 1, F.lit(0))).alias("open"), state["found"].alias("found")))
            .when(tag.endswith("/"), F.struct(state["open"].alias("open"), met.alias("found")))
            .otherwise(F.struct(inside.alias("open"), met.alias("found"))))

    rows = records.select("file", F.aggregate(tags, nothing, follow).alias("s")).select("file", "s.open", "s.found")
    rows = rows.where(F.try_element_at("open", F.lit(-1)) == row_tag)
    # the first row of a file comes with the tags around all rows
    around = rows.groupBy("file").agg(F.max_by("open", F.size("open")).alias("around"))
    rows = rows.join(around, "file").withColumn("outer", F.slice("around", 1, F.size("around") - 1))
    parents = F.transform(F.sequence(F.lit(1), F.size("outer")), lambda k: F.array_join(F.slice("outer", 1, k), "/"))
    prefix = F.array_join("outer", "/")
    whole = F.when(F.size("open") == F.size("around"), F.col("found")).otherwise(
        F.array_union(parents, F.transform("found", lambda p: F.concat_ws("/", prefix, p))))
    return rows.select(F.explode(whole).alias("path")).groupBy("path").agg(F.count("*").alias("rows"))


def order_exports_xml_shape(spark: SparkSession, base: str) -> DataFrame:
    """Export all orders to XML, and tell from the written files which elements they hold."""
    path = os.path.join(work_path(spark, "order_exports"), "xml")
    write_copy(read_table(spark, base, "shop_orders"), "xml", path, "Order")
    return xml_layout(spark, path, "Order").select("path", F.col("rows").alias("orders"))


ORDER_EXPORTS_XML_SHAPE_SQL = """
SELECT path, n AS orders FROM (
  SELECT unnest(['Orders', 'Orders/Order', 'Orders/Order/OrderId', 'Orders/Order/UserId', 'Orders/Order/Category', 'Orders/Order/Money',
                 'Orders/Order/CreateMs', 'Orders/Order/Status']) AS path,
         unnest([count(*), count(*), count(order_id), count(user_id), count(category), count(money), count(create_ms), count(status)]) AS n
  FROM shop_orders) WHERE n > 0
"""
