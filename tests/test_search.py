"""Product search against a plain Python analyser over the sf0.01 catalogue, plus small
hand-built cases for the analyser's edges."""

import os

import pyarrow.parquet as pq
import pytest
import regex
from kestrel.plans import catalog

TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{Nd}--\p{Han}]+", flags=regex.V1)


def toks(s):
    return [t.lower() for t in TOKEN.findall(s or "")]


@pytest.fixture(scope="module")
def products(sf001):
    return pq.read_table(os.path.join(sf001, "products.parquet")).to_pylist()


def osa_within_one(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        diff = [i for i in range(len(a)) if a[i] != b[i]]
        if len(diff) == 1:
            return True
        return len(diff) == 2 and diff[1] == diff[0] + 1 and a[diff[0]] == b[diff[1]] and a[diff[1]] == b[diff[0]]
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def test_fuzzy_example(spark):
    rows = [(1, "spark"), (2, "Spork plate"), (3, "sprak"), (4, "stork"), (5, None)]
    df = spark.createDataFrame(rows, "id long, title string")
    got = {r.id: r.best_token for r in catalog.search_fuzzy_frame(df, "spark").collect()}
    assert got == {1: "spark", 2: "spork", 3: "sprak"}


def test_term(spark, sf001, products):
    got = {r.id: r.matched for r in catalog.search_term(spark, sf001).collect()}
    want = {}
    for p in products:
        c, t = p["category"] == "c2301", "ta" in toks(p["title"])
        if c or t:
            want[p["id"]] = "both" if c and t else ("category" if c else "title")
    assert want and got == want


def test_match(spark, sf001, products):
    got = {r.id: r.matched_tokens for r in catalog.search_match(spark, sf001).collect()}
    want = {}
    for p in products:
        n = len({"marnix", "lum"} & set(toks(p["title"])))
        if n:
            want[p["id"]] = n
    assert want and got == want


def test_bool(spark, sf001, products):
    got = {r.id: r.score for r in catalog.search_bool(spark, sf001).collect()}
    want = {}
    for p in products:
        if "ta" in toks(p["title"]) and p["brand"] != "Norvik":
            price_ok = p["price"] is not None and 10 <= p["price"] <= 50
            want[p["id"]] = int(price_ok) + int(p["category"] == "c2301")
    assert want and got == want


def test_fuzzy(spark, sf001, products):
    got = {r.id: r.best_token for r in catalog.search_fuzzy(spark, sf001).collect()}
    want = {}
    for p in products:
        near = sorted(t for t in toks(p["title"]) if osa_within_one(t, "lumm"))
        if near:
            want[p["id"]] = near[0]
    assert want and got == want


def _highlight(title, term):
    out, last = [], 0
    for m in TOKEN.finditer(title):
        if m.group(0).lower() == term:
            out.append(title[last:m.start()] + "<font color='red'>" + m.group(0) + "</font>")
            last = m.end()
    return "".join(out) + title[last:]


def test_highlight(spark, sf001, products):
    got = {r.id: r.highlighted for r in catalog.search_highlight(spark, sf001).collect()}
    want = {p["id"]: _highlight(p["title"], "ta") for p in products if "ta" in toks(p["title"])}
    assert want and got == want


def test_page_and_metric(spark, sf001, products):
    hits = [p for p in products if {"marnix", "lum"} & set(toks(p["title"]))]
    hits.sort(key=lambda p: (p["price"] is None, -(p["price"] or 0), p["id"]))
    got = [(r.pos, r.id) for r in catalog.search_page(spark, sf001).orderBy("pos").collect()]
    assert got == [(i + 1, p["id"]) for i, p in enumerate(hits[:2])]
    m = catalog.search_metric(spark, sf001).collect()
    ta = [p for p in products if "ta" in toks(p["title"])]
    prices = [p["price"] for p in ta if p["price"] is not None]
    assert [(r.hits, r.max_price) for r in m] == [(len(ta), max(prices) if prices else None)]
