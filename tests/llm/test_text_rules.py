"""Native text operators against plain-Python versions, on small rows with odd cases.

All texts here are made up for the tests.
"""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.llm import decontaminate, line_dedup, line_quality, url_rules

LONG = "A line that is certainly longer than forty characters, Ünïcode too"
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
TEXTS = [
    None, "", "   \n\t ", "one", "one two", LONG, f"  {LONG.lower().replace('ü', 'Ü')}\t\nshort\n\n{LONG}", f"x\n{LONG}\n", LONG, f"{LONG}\n{LONG}",
    "a b c a b c a b c", "the cat sat. " * 40, f"ÉCOLE {PASSAGE.upper()}! and more", PASSAGE, f"{PASSAGE} {PASSAGE}", "alpha-beta;gamma",
    "w " * 3000, " ".join(f"w{i % 700}" for i in range(2500)), "#### $$$ <b>&nbsp;</b>", PASSAGE, "\n\n\n", "ends with newline\n",
]


def low(s):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), s)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", "clash") for i, t in enumerate(TEXTS)] + [(3, "one", "kept", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_lines string, kept string")


def test_repeated_lines_leave_all_but_the_last_document(docs):
    out = sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs, min_docs=4).collect())
    held, rows = defaultdict(set), [(r.doc_id, (r.text or "").split("\n")) for r in docs.collect()]

    def key(line):
        return low(line.strip(" \t\n\x0b\f\r"))

    for i, lines in rows:
        for x in lines:
            held[key(x)].add(i)
    want = []
    for i, lines in rows:
        kept = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 4 or max(held[key(x)]) == i]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert out == sorted(want)
    assert any(r[3] for r in out)


def test_line_dedup_of_an_empty_table(docs):
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def windows(items, width):
    found = defaultdict(set)
    for i, text in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text or ""))
        for j in range(max(1, len(w) - width + 1) if w else 0):
            found[tuple(w[j : j + width])].add(str(i))
    return found


@pytest.mark.parametrize("limit", [1000, 0])
def test_benchmark_words_are_found_by_broadcast_and_by_shuffle(spark, docs, limit):
    items = [(1, PASSAGE), (2, "beta gamma"), (3, None), (4, "..."), (10, PASSAGE.title()), (10, PASSAGE.title())]
    bench = spark.createDataFrame(items, "item_id long, text string")
    known, want = windows(items, 10), []
    for r in docs.collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(r.text or ""))
        hits, found = set(), set()
        for n in {len(k) for k in known}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in known:
                    hits |= set(range(j + 1, j + n + 1))
                    found |= known[tuple(w[j : j + n])]
        want.append((r.doc_id, len(w), sorted(hits), sorted(found)))
    out = decontaminate.mark_benchmark_words(docs, bench, max_broadcast=limit).collect()
    assert sorted((r.doc_id, r.n_words, list(r.hit_words), list(r.hit_items)) for r in out) == sorted(want)


def test_an_empty_benchmark_hits_nothing(spark, docs):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(docs, bench).count() == docs.count()


def test_spans_are_cut_and_the_rest_stays(spark):
    docs = spark.createDataFrame([(1, f"Keep this. {PASSAGE.title()}, and THIS too."), (2, "Untouched  text\n")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    out = {r.doc_id: r.text for r in decontaminate.cut_benchmark_spans(docs, bench).collect()}
    assert out == {1: "Keep this. and THIS too.", 2: "Untouched  text\n"}


def test_quality_counts(docs):
    for r in line_quality.judge_documents(docs).collect():
        text = r.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(w[j : j + 3]) for j in range(len(w) - 2))
        repeated = {k for j in range(len(w) - 2) if seen[tuple(w[j : j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), text[:60]
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.base_failed and r.kept)


def test_long_texts_compare_whole_hashes(spark, monkeypatch):
    words = [f"w{i}" for i in range(20_000)]
    docs = spark.createDataFrame([(1, " ".join([*words, *words[50:54]]))], "doc_id long, text string")
    assert line_quality.judge_documents(docs).first().n_repeat_words == 8
    # hashes that differ in their lowest bits only
    monkeypatch.setattr(line_quality, "probe_hashes", lambda words, n: F.transform(words, lambda w, i: i.cast("long")))
    assert line_quality.judge_documents(docs).first().n_repeat_words == 0


def test_bad_lines_go_first_and_then_poor_documents(spark):
    prose = "\n".join(f"Sentence number {i} tells something new about topic {i * 7}." for i in range(12))
    menu = "Home | News | Sports | Weather | Contact us now"
    rows = [(1, f"{menu}\n{prose}\nAll rights reserved 2020 by nobody."), (2, "\n".join([prose[:200], *[f"News{i} | Sports{i} | Weather{i} | Contact{i}" for i in range(30)]]))]
    out = {r.doc_id: r for r in line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1].clean_text == prose and out[1].kept
    assert not out[2].base_failed and not out[2].kept


def test_prose_may_mention_what_boilerplate_says(spark):
    topics = "design in|catalog in|analog in|the cookie jar of|copyright law and".split("|")
    article = " ".join(f"Chapter{i} explains{i} {topics[i % 5]} town{i} to readers{i} who{i} like{i} long stories{i}." for i in range(20))
    short = "They teach design in Rome."
    banner = "We use cookies to improve your visit; by going on you accept our privacy policy and terms of use."
    licence = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it without restriction"
    rows = [(1, article), (2, "\n".join([short, banner, article, licence, "©2020 Nobody", "Log in"]))]
    out = {r.doc_id: r for r in line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1].clean_text == article and out[1].kept
    assert out[2].clean_text == f"{short}\n{article}"


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("a.example.org", "/", "block"), ("com", "/de/", "block"), ("com", "/de/", "block")]
URLS = [
    None, "", "no scheme", "http://", "https://EXAMPLE.org/es/1?x#y", "http://www.example.org/en/12", "http://example.org", "http://example.org/en/2",
    "http://a.example.org/", "http://b.a.example.org/es/", "http://notexample.org/es/", "http://x.com/de/", "http://x.com/fr/", "http://com/de/a", "http://x.community/de/",
    "ftp://org?a", "http://example.org/es/1?x#y", "http://a..org/", "http://.org/", "http://example.net/http://x.com/de/",
]


@pytest.mark.parametrize("rules", [RULES, []])
def test_longest_fitting_rule_decides(spark, rules):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 3)], "page_id long, url string, rule string")
    out = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()}
    assert len(got) == 3 * len(URLS)
    for i, url in enumerate(URLS * 3):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.match(r"[^/?#]*", rest)[0]
            path, host = re.match(r"[^?#]*", rest[len(host) :])[0], low(host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert got[i] == (host, path, *(max(fits)[1:] if fits else (None, "allow"))), url


def test_digest_of_kept_lines_is_of_the_joined_text(spark, tmp_path):
    rows = [(i, f"{LONG}\nown {i}") for i in range(6)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r.kept_sha256 for r in line_dedup.repeated_line_report(spark, str(tmp_path)).collect()}
    assert out[0] == hashlib.sha256(b"own 0").hexdigest()
    assert out[5] == hashlib.sha256(f"{LONG}\nown 5".encode()).hexdigest()
