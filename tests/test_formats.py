"""File format round trips: every copy gives back the input multiset, types and text."""

from kestrel.plans import exports
from kestrel.session import work_path

from conftest import rows_of_spark

SCHEMA = "order_id string, user_id string, category string, money double, create_ms long, status string"


def test_odd_rows_survive_every_format(spark):
    # made-up orders with awkward text for the round trip
    rows = [
        ("o1", "u1", "  Phones ", 12.5, 1, "SUCCESS"),
        ("o2", "u2", None, None, 2, "fail"),
        ("o3", "u3", "家电", 0.0, 3, "PENDING"),
        ("o4", "u4", 'say "hi", ok', 1e-2, 4, "SUCCESS"),
        ("o4", "u4", 'say "hi", ok', 1e-2, 4, "SUCCESS"),
        ("o5", "u5", "two\nlines", 99.99, 5, "SUCCESS"),
        ("o6", "u6", "bell \x07, zero \x00, \r\n, \ufffe\uffff end", 1.0, 6, ""),
        ("o7", "", "_x0007_ and _x005F_x0007_ and </Order> & <b>", 1.0, 7, " "),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    back = exports.export_roundtrip(df, work_path(spark, "roundtrip_test"))
    want = rows_of_spark(df)
    for fmt in exports.EXPORT_FORMATS:
        got = rows_of_spark(back.where(f"fmt = '{fmt}'").drop("fmt"))
        assert got == want, fmt
    assert back.drop("fmt").schema == df.schema


def test_orders_table_round_trip(spark, sf001):
    back = exports.order_format_roundtrip(spark, sf001)
    from kestrel.sources.tables import read_table

    want = rows_of_spark(read_table(spark, sf001, "shop_orders"))
    for fmt in exports.EXPORT_FORMATS:
        assert rows_of_spark(back.where(f"fmt = '{fmt}'").drop("fmt")) == want, fmt


def test_the_layout_of_an_xml_export_is_that_of_its_files(spark):
    rows = [("o1", "u1", None, 1.0, 1, "a < b > c"), ("o2", "u2", "", None, 2, "x\ny"), ("o3", "u3", "</Order>", None, 3, "<Order>")]
    path = work_path(spark, "xml_layout")
    exports.write_copy(spark.createDataFrame(rows, SCHEMA).drop("user_id").repartition(2), "xml", path, "Order")
    got = {r.path: r.rows for r in exports.xml_layout(spark, path, "Order").collect()}
    assert got == {"Orders": 3, "Orders/Order": 3, "Orders/Order/OrderId": 3, "Orders/Order/Category": 2, "Orders/Order/Money": 1,
                   "Orders/Order/CreateMs": 3, "Orders/Order/Status": 3}
