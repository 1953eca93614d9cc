"""Product catalogue jobs (products, product_changes): index maintenance from a change
stream, bulk upserts, patches, deletes and lookups, and product search.

Changes are applied in change_seq order, but no job replays them one by one: the state of
each id after all changes follows from per-id aggregates (its last index or delete, then
the last supplied value of every field among the updates after it).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.search import analyze_query, has_token, highlight, within_one_edit
from kestrel.functions.text import norm_code, search_tokens
from kestrel.operators.ranking import top_k
from kestrel.session import work_path
from kestrel.sources.sinks import counting, write_report
from kestrel.sources.tables import read_table

DOC_FIELDS = ["title", "category", "brand", "price", "stock"]
PRODUCT_COLUMNS = ["id", "title", "category", "brand", "price", "stock", "images"]


def _products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "products")


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_changes")


def normalized_changes(changes: DataFrame) -> DataFrame:
    return changes.withColumn("op", norm_code("op"))


def _last_field_values(updates: DataFrame) -> DataFrame:
    """Per id, the value of each field in its latest update supplying it (NULL if none)."""
    aggs = [
        F.max(F.when(F.col(f).isNotNull(), F.struct("change_seq", f))).getField(f).alias(f"u_{f}")
        for f in DOC_FIELDS
    ]
    return updates.groupBy("id").agg(*aggs)


def _patched(base: DataFrame, patches: DataFrame) -> DataFrame:
    return base.join(patches, "id", "left").select(
        "id", *[F.coalesce(f"u_{f}", f).alias(f) for f in DOC_FIELDS], "images"
    )


# --- index maintenance ---------------------------------------------------------------------


def product_index_sync_frame(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The document set after applying every index, update and delete change in order."""
    ch = normalized_changes(changes)
    resets = ch.where(F.col("op").isin("index", "delete")).groupBy("id").agg(
        F.max(F.struct("change_seq", "op", *DOC_FIELDS)).alias("r")
    )
    updates = ch.where(F.col("op") == "update").join(
        resets.select("id", F.col("r.change_seq").alias("_reset_seq")), "id", "left"
    ).where(F.col("_reset_seq").isNull() | (F.col("change_seq") > F.col("_reset_seq")))
    patches = _last_field_values(updates)
    indexed = resets.where(F.col("r.op") == "index").select(
        "id", *[F.col(f"r.{f}").alias(f) for f in DOC_FIELDS], F.lit(None).cast("string").alias("images")
    )
    untouched = products.join(resets.select("id"), "id", "left_anti").select(*PRODUCT_COLUMNS)
    return _patched(untouched.unionByName(indexed), patches).select(*PRODUCT_COLUMNS)


def product_index_sync_batch(spark: SparkSession, base: str) -> DataFrame:
    return product_index_sync_frame(_products(spark, base), _changes(spark, base))


_CH = "(SELECT * REPLACE (lower(trim(op)) AS op) FROM product_changes)"

PRODUCT_INDEX_SYNC_SQL = f"""
WITH ch AS {_CH},
r AS (SELECT id, arg_max(op, change_seq) AS op, max(change_seq) AS seq FROM ch WHERE op IN ('index', 'delete') GROUP BY id),
ri AS (SELECT c.id, c.title, c.category, c.brand, c.price, c.stock, NULL::VARCHAR AS images
       FROM ch c JOIN r ON c.id = r.id AND c.change_seq = r.seq WHERE r.op = 'index'),
b AS (SELECT * FROM products WHERE id NOT IN (SELECT id FROM r) UNION ALL SELECT * FROM ri),
u AS (SELECT c.* FROM ch c LEFT JOIN r ON c.id = r.id WHERE c.op = 'update' AND (r.seq IS NULL OR c.change_seq > r.seq)),
p AS (SELECT id, arg_max(title, change_seq) FILTER (WHERE title IS NOT NULL) AS title,
             arg_max(category, change_seq) FILTER (WHERE category IS NOT NULL) AS category,
             arg_max(brand, change_seq) FILTER (WHERE brand IS NOT NULL) AS brand,
             arg_max(price, change_seq) FILTER (WHERE price IS NOT NULL) AS price,
             arg_max(stock, change_seq) FILTER (WHERE stock IS NOT NULL) AS stock FROM u GROUP BY id)
SELECT b.id, coalesce(p.title, b.title) AS title, coalesce(p.category, b.category) AS category,
       coalesce(p.brand, b.brand) AS brand, coalesce(p.price, b.price) AS price, coalesce(p.stock, b.stock) AS stock, b.images
FROM b LEFT JOIN p ON b.id = p.id
"""


def compact_changes(changes: DataFrame) -> DataFrame:
    """An equivalent, smaller change log: per id, its last 'index' or 'delete' change and one
    'update' merging every later update (each field's latest supplied value, at the latest
    update's change_seq).  Applying it gives the same documents as the full log."""
    ch = normalized_changes(changes).where(F.col("op").isin("index", "update", "delete"))
    cols = changes.columns
    resets = ch.where(F.col("op") != "update").groupBy("id").agg(
        F.max(F.struct("change_seq", *[c for c in cols if c not in ("change_seq", "id")])).alias("r")
    )
    last_resets = resets.select("id", *[F.col(f"r.{c}").alias(c) for c in cols if c != "id"])
    upd = ch.where(F.col("op") == "update").join(
        last_resets.select("id", F.col("change_seq").alias("_reset_seq")), "id", "left"
    ).where(F.col("_reset_seq").isNull() | (F.col("change_seq") > F.col("_reset_seq")))
    merged = upd.groupBy("id").agg(
        F.max("change_seq").alias("change_seq"), F.max("changed_at").alias("changed_at"),
        *[F.max(F.when(F.col(f).isNotNull(), F.struct("change_seq", f))).getField(f).alias(f) for f in DOC_FIELDS],
    ).withColumn("op", F.lit("update"))
    return last_resets.select(*cols).unionByName(merged.select(*cols))


def product_upsert_frame(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Products replaced or added by their latest 'index' change (images become NULL)."""
    idx = normalized_changes(changes).where(F.col("op") == "index").groupBy("id").agg(
        F.max(F.struct("change_seq", *DOC_FIELDS)).alias("r")
    ).select("id", *[F.col(f"r.{f}").alias(f) for f in DOC_FIELDS], F.lit(None).cast("string").alias("images"))
    kept = products.join(idx.select("id"), "id", "left_anti").select(*PRODUCT_COLUMNS)
    return kept.unionByName(idx.select(*PRODUCT_COLUMNS))


def product_upsert(spark: SparkSession, base: str) -> DataFrame:
    return product_upsert_frame(_products(spark, base), _changes(spark, base))


PRODUCT_UPSERT_SQL = f"""
WITH ch AS {_CH}, i AS (SELECT * FROM ch WHERE op = 'index' QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1)
SELECT * FROM products WHERE id NOT IN (SELECT id FROM i)
UNION ALL SELECT id, title, category, brand, price, stock, NULL FROM i
"""


def product_patch_frame(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Products with each field set by its latest supplying 'update' change."""
    upd = normalized_changes(changes).where(F.col("op") == "update")
    return _patched(products, _last_field_values(upd)).select(*PRODUCT_COLUMNS)


def product_patch(spark: SparkSession, base: str) -> DataFrame:
    return product_patch_frame(_products(spark, base), _changes(spark, base))


PRODUCT_PATCH_SQL = f"""
WITH u AS (SELECT * FROM {_CH} WHERE op = 'update'),
p AS (SELECT id, arg_max(title, change_seq) FILTER (WHERE title IS NOT NULL) AS title,
             arg_max(category, change_seq) FILTER (WHERE category IS NOT NULL) AS category,
             arg_max(brand, change_seq) FILTER (WHERE brand IS NOT NULL) AS brand,
             arg_max(price, change_seq) FILTER (WHERE price IS NOT NULL) AS price,
             arg_max(stock, change_seq) FILTER (WHERE stock IS NOT NULL) AS stock FROM u GROUP BY id)
SELECT b.id, coalesce(p.title, b.title), coalesce(p.category, b.category), coalesce(p.brand, b.brand),
       coalesce(p.price, b.price), coalesce(p.stock, b.stock), b.images
FROM products b LEFT JOIN p ON b.id = p.id
"""


def product_delete_frame(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Products without a 'delete' change."""
    deletes = normalized_changes(changes).where(F.col("op") == "delete").select("id").distinct()
    return products.join(deletes, "id", "left_anti").select(*PRODUCT_COLUMNS)


def product_delete(spark: SparkSession, base: str) -> DataFrame:
    return product_delete_frame(_products(spark, base), _changes(spark, base))


PRODUCT_DELETE_SQL = f"""
SELECT * FROM products WHERE id NOT IN (SELECT id FROM {_CH} WHERE op = 'delete')
"""

# Ids fetched by the lookup job.
GET_IDS = (1000017, 1000000, 1000001, 42)


def product_get_frame(products: DataFrame, ids=GET_IDS) -> DataFrame:
    """Products with the given ids (an IN filter pushed down to the scan)."""
    return products.where(F.col("id").isin(*ids)).select(*PRODUCT_COLUMNS)


def product_get(spark: SparkSession, base: str) -> DataFrame:
    return product_get_frame(_products(spark, base))


PRODUCT_GET_SQL = "SELECT * FROM products WHERE id IN (1000017, 1000000, 1000001, 42)"


# --- search ------------------------------------------------------------------------------------

TERM = "ta"
CATEGORY_TERM = "c2301"
MATCH_QUERY = "Marnix LUM"
FUZZY_TERM = "lumm"
EXCLUDED_BRAND = "Norvik"
PRICE_RANGE = (10, 50)


def _analysed(products: DataFrame) -> DataFrame:
    return products.withColumn("_tok", search_tokens("title"))


def search_all_frame(products: DataFrame) -> DataFrame:
    """Every product, with only the chosen fields."""
    return products.select("id", "title", "price")


def search_all_run(products: DataFrame, out_dir: str) -> dict[str, int]:
    """Write every product's chosen fields, and return the number of hits, gathered meanwhile."""
    hits, seen = counting(search_all_frame(products), hits=F.count("*"))
    hits.write.mode("errorifexists").parquet(os.path.join(out_dir, "hits"))
    return write_report(products.sparkSession, os.path.join(out_dir, "counts"), seen.get)


def search_all(spark: SparkSession, base: str) -> DataFrame:
    out = work_path(spark, "search_all")
    search_all_run(_products(spark, base), out)
    return spark.read.parquet(os.path.join(out, "hits"))


SEARCH_ALL_SQL = "SELECT id, title, price FROM products"


def search_term_frame(products: DataFrame, category=CATEGORY_TERM, term=TERM) -> DataFrame:
    """Products whose category equals ``category`` or whose title has the token ``term``."""
    p = _analysed(products)
    by_cat = F.coalesce(F.col("category") == F.lit(category), F.lit(False))
    by_title = has_token(F.col("_tok"), term)
    matched = F.when(by_cat & by_title, "both").when(by_cat, "category").otherwise("title")
    return p.where(by_cat | by_title).select("id", matched.alias("matched"))


def search_term(spark: SparkSession, base: str) -> DataFrame:
    return search_term_frame(_products(spark, base))


def search_match_frame(products: DataFrame, query=MATCH_QUERY) -> DataFrame:
    """Products whose title shares a token with the analysed query."""
    q = F.array(*[F.lit(t) for t in analyze_query(query)])
    n = F.size(F.array_intersect(F.col("_tok"), q))
    return _analysed(products).withColumn("matched_tokens", n).where(F.col("matched_tokens") > 0).select(
        "id", F.col("matched_tokens").cast("int")
    )


def search_match(spark: SparkSession, base: str) -> DataFrame:
    return search_match_frame(_products(spark, base))


def search_bool_frame(products: DataFrame) -> DataFrame:
    """must: title token; must_not: brand (a NULL brand stays); should clauses give the score."""
    p = _analysed(products)
    must = has_token(F.col("_tok"), TERM)
    must_not = F.coalesce(F.col("brand") == F.lit(EXCLUDED_BRAND), F.lit(False))
    lo, hi = PRICE_RANGE
    s1 = F.coalesce(F.col("price").between(lo, hi), F.lit(False)).cast("int")
    s2 = F.coalesce(F.col("category") == F.lit(CATEGORY_TERM), F.lit(False)).cast("int")
    return p.where(must & ~must_not).select("id", (s1 + s2).alias("score"))


def search_bool(spark: SparkSession, base: str) -> DataFrame:
    return search_bool_frame(_products(spark, base))


def search_range_frame(products: DataFrame, lo=PRICE_RANGE[0], hi=PRICE_RANGE[1]) -> DataFrame:
    """Products priced within [lo, hi]; the range filter is pushed down to the scan."""
    return products.where(F.col("price").between(lo, hi)).select("id", "price")


def search_range(spark: SparkSession, base: str) -> DataFrame:
    return search_range_frame(_products(spark, base))


SEARCH_RANGE_SQL = "SELECT id, price FROM products WHERE price BETWEEN 10 AND 50"


def search_fuzzy_frame(products: DataFrame, term=FUZZY_TERM) -> DataFrame:
    """Products with a title token within one edit of ``term``, and the smallest such token."""
    best = F.array_min(F.filter("_tok", lambda t: within_one_edit(t, term)))
    return _analysed(products).select("id", best.alias("best_token")).where(F.col("best_token").isNotNull())


def search_fuzzy(spark: SparkSession, base: str) -> DataFrame:
    return search_fuzzy_frame(_products(spark, base))


def search_highlight_frame(products: DataFrame, term=TERM) -> DataFrame:
    """Hits for ``term`` with every occurrence of it in the title wrapped in tags."""
    p = _analysed(products).where(has_token(F.col("_tok"), term))
    return p.select("id", highlight(F.col("title"), term).alias("highlighted"))


def search_highlight(spark: SparkSession, base: str) -> DataFrame:
    return search_highlight_frame(_products(spark, base))


def search_page_frame(products: DataFrame, offset: int = 0, size: int = 2) -> DataFrame:
    """One page of match hits sorted by price (NULLs last), then id."""
    hits = search_match_frame(products).join(products.select("id", "title", "price"), "id")
    order = [F.col("price").desc_nulls_last(), F.col("id").asc()]
    page = top_k(hits, order, offset + size, "pos").where(F.col("pos") > offset)
    return page.select((F.col("pos") - offset).cast("int").alias("pos"), "id", "title", "price")


def search_page(spark: SparkSession, base: str) -> DataFrame:
    return search_page_frame(_products(spark, base))


def search_metric_frame(products: DataFrame, term=TERM) -> DataFrame:
    """Hit count and highest price among products with the title token ``term``."""
    hits = _analysed(products).where(has_token(F.col("_tok"), term))
    return hits.agg(F.count("*").alias("hits"), F.max("price").alias("max_price"))


def search_metric(spark: SparkSession, base: str) -> DataFrame:
    return search_metric_frame(_products(spark, base))


def search_facets_frame(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with most products, ties to the smaller category."""
    counts = products.groupBy("category").agg(F.count("*").alias("docs"))
    return top_k(counts, [F.col("docs").desc(), F.col("category").asc()], k).select("category", "docs", "rank")


def search_facets(spark: SparkSession, base: str) -> DataFrame:
    return search_facets_frame(_products(spark, base))


SEARCH_FACETS_SQL = """
SELECT category, docs, rk::INTEGER AS rank FROM (
  SELECT category, count(*) AS docs, row_number() OVER (ORDER BY count(*) DESC, category) AS rk FROM products GROUP BY category)
WHERE rk <= 10
"""


# --- polling ---------------------------------------------------------------------------------------


def product_table_poll(spark: SparkSession, base: str, polls: int = 2, every: str = "5 seconds") -> DataFrame:
    """Poll the product table on a 5 s clock and emit its whole content on each poll; this run
    stops after ``polls`` polls and returns every poll's rows with poll_id and poll_time."""
    from kestrel.sources.tables import SCHEMAS
    from kestrel.streaming.connectors import poll_table_stream, read_polls

    out = work_path(spark, "product_poll")
    poll_table_stream(spark, lambda: _products(spark, base), out, every=every, polls=polls)
    schema = SCHEMAS["products"].add("poll_time", "timestamp")
    return read_polls(spark, out, schema)
