"""Fill-in-the-middle, piece encoding and exact clustering against plain-Python or library results.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

from kestrel.llm import centroids, infill, pieces

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SYMBOLS = ["a", "é", "漢", " ", "\n", "\t", "\x0b", "\xa0", "bcd", "🎉", "\x1c", "  ", "\x00"]


def rearranged_plainly(text, doc_id):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text, None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    parts = len(prefix), len(middle)
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", *parts
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", *parts


@pytest.mark.parametrize("bits", [1, 3, 10])
def test_documents_are_cut_at_word_ends_whatever_the_chunks(spark, monkeypatch, bits):
    monkeypatch.setattr(infill, "CHUNK_BITS", bits)
    monkeypatch.setattr(infill, "PIECE_BYTES", 64)
    monkeypatch.setattr(infill, "REMEMBERED_BYTES", 500)
    rng, memory = random.Random(bits), infill.ChunkMemory()
    for doc_id in range(3000):
        text = "".join(rng.choice(SYMBOLS) for _ in range(rng.randrange(120)))
        assert tuple(infill.rearranged(text, doc_id, 42, 50, 80, memory)) == rearranged_plainly(text, doc_id)


def test_infill_gives_the_text_back(spark):
    texts = [None, "", " ", "\n\n", "word", " word ", "has <P> inside", "ends with <", "P> begins", "a b c " * 30_000, "x" * 5000, "same text", "same text"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts * 4)], "doc_id long, text string, n_units int")
    out = infill.fill_in_middle(docs).withColumn("restored", infill.original_text(infill.F.col("infill_text"), infill.F.col("infill_form")))
    forms = set()
    for r in out.collect():
        assert (r.n_units, r.infill_form, r.infill_text, r.prefix_chars, r.middle_chars) == rearranged_plainly(r.text, r.doc_id)
        assert r.restored == (r.text or "")
        forms.add(r.infill_form)
    assert forms == {"plain", "spm", "psm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def piece_model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_pieces_equal_those_of_the_library(spark, piece_model):
    rng = random.Random(12)
    parts = [*SYMBOLS, "the", "ing", "▁", "é", "<s>", "</s>", "<0x0A>", "ﬁ", "​", "�", "      ", "\r\n", ".", "Ω", "﻿"]
    texts = [None, "", " ", "  two  blanks  ", "a" * 3000, "漢字" * 3000, "\n" * 50]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, piece_ids string")
    library = pieces.sentencepiece.SentencePieceProcessor(model_file=piece_model)
    for r in pieces.tokenize(docs, piece_model).collect():
        ids = library.encode(r.text or "", add_eos=True)
        assert r.piece_ids == ids, r.text
        assert r.decoded_text == library.decode(ids)
    assert pieces.tokenize(docs.limit(0), piece_model).count() == 0


def test_any_ids_are_decoded_as_by_the_library(piece_model):
    with open(piece_model, "rb") as f:
        tokenizer = pieces.PieceTokenizer(f.read())
    rng = random.Random(13)
    for _ in range(3000):  # byte ids alone need not make whole characters
        ids = [rng.choice([0, rng.randint(3, 258), rng.randint(259, 31_999), 259]) for _ in range(rng.randrange(8))] + [2]
        assert tokenizer.decode(ids) == tokenizer.library.decode(ids)


def test_ids_that_differ_from_the_library_end_the_job(piece_model):
    with open(piece_model, "rb") as f:
        tokenizer = pieces.PieceTokenizer(f.read())
    tokenizer.encode("all right, ▁ then\n\n x" + "long" * 50)
    tokenizer.check_new_words()
    tokenizer.known.encode = lambda word: (5,)
    tokenizer.encode("all wrong")
    with pytest.raises(ValueError, match="wrong"):
        tokenizer.check_new_words()


def clustered_plainly(rows, clusters=8, rounds=10, width=64):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(usable, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r))
    points, middle = np.array([p for _, p in usable]), np.array([p for _, p in drawn[:clusters]])
    for k in range(rounds + 1):
        apart = ((points[:, None] - middle) ** 2).sum(axis=2)
        best, least = apart.argmin(axis=1), apart.min(axis=1)
        if k < rounds:
            middle = np.array([points[best == j].sum(axis=0) // (best == j).sum() if (best == j).any() else m for j, m in enumerate(middle)])
    return sorted((i, int(b), int(d), int(least[best == b].sum()), int(least.sum()), tuple(middle[b].tolist()))
                  for (i, _), b, d in zip(usable, best, least, strict=True))


def vectors(kind):
    rng = random.Random(kind)
    own = {
        "spread": [[rng.gauss(0, 1) for _ in range(64)] for _ in range(400)],
        "copies": [[0.5] * 64] * 200 + [[rng.choice([-1.0, 1.0])] * 64 for _ in range(50)],
        "flat": [[float(rng.randrange(5)), float(rng.randrange(5))] + [0.0] * 62 for _ in range(300)],
        "few": [[1.0] * 64, [2.0] * 64],
        "large": [[rng.gauss(0, 20_000) for _ in range(64)] for _ in range(100)],
    }[kind]
    odd = [None, [], [1.0] * 63, [1.0] * 63 + [None], [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    return list(enumerate(own + odd)) + [(0, own[0])]


@pytest.mark.parametrize("kind", ["spread", "copies", "flat", "few", "large"])
def test_clusters_equal_plain_comparison(spark, kind):
    rows = vectors(kind)
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    out = centroids.cluster(table).collect()
    assert sorted((*r[:5], tuple(r.centroid)) for r in out) == clustered_plainly(rows)


def test_bounds_rule_out_most_centroids_and_never_the_nearest():
    rng = np.random.default_rng(5)
    middle = rng.integers(-4000, 4000, (8, 64))
    points = middle[rng.integers(0, 8, 500)] + rng.integers(-500, 500, (500, 64))
    simplex = centroids.Simplex(middle)
    compared = []
    plain = centroids.squared_distances
    try:
        centroids.squared_distances = lambda v, p: compared.append(len(v)) or plain(v, p)
        own, outlines = simplex.apexes(points), simplex.apexes(middle)
        compared.clear()
        best, _ = centroids.nearest(points, own, middle, outlines)
    finally:
        centroids.squared_distances = plain
    assert (best == ((points[:, None] - middle) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert sum(compared) < 1.5 * len(points)


def test_clustering_nothing_and_too_much(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert centroids.cluster(empty).columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert centroids.cluster(empty).count() == 0
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>"))
