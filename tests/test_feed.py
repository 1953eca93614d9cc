"""Feed fan-out on small hand-built follow logs: spans, ties and the per-pair cap."""

from kestrel.plans import cells

POSTS = "author string, ts_ms long, content string, tags string"
FOLLOWS = "follower string, followee string, ts_ms long, op string"


def _posts(spark, author, times):
    return spark.createDataFrame([(author, t, f"p{t}", None) for t in times], POSTS)


def _delivered(df):
    return sorted((r.reader, r.author, int(r.post_ts.timestamp() * 1000)) for r in df.collect())


def test_cells_scan_and_version_cap(spark):
    rows = [(1, 10, 1, "pv", 5), (1, 11, 1, "PV ", 6), (1, 12, 1, "buy", 6), (2, 13, 1, "cart", 7), (1, 9, 1, "pv", 6)]
    b = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long")
    scan = {r.row_key: r.cells for r in cells.behavior_cells_scan_frame(cells.behavior_puts(b)).collect()}
    assert scan == {"1": {"behavior": {"pv": "11", "buy": "12"}}, "2": {"behavior": {"cart": "13"}}}
    kept = cells.keep_versions(cells.behavior_puts(b), max_versions=1)
    assert sorted((r.qualifier, r.version) for r in kept.where("row_key = '1'").collect()) == [("buy", 6000), ("pv", 6000)]
