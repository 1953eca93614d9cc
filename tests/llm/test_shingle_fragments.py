"""How shingles are dealt to fragments.  All texts are made up for the tests."""

import random

import pyarrow as pa

from kestrel.llm import shingle_join


def test_chunks_that_begin_with_copies_of_one_text_are_spread():
    passage = "a passage of some words that several texts of each chunk share"
    chunks = [pa.RecordBatch.from_pydict({"text": ["the same text at every start", *[f"{passage} {i} {k}" for k in range(3)]]}) for i in range(40)]
    parts = [p for batch in shingle_join._fragments(iter(chunks), 5, 16) for p in batch.column("part").to_pylist() if p < 0]
    assert len(parts) == 40 and len(set(parts)) > 8


def test_texts_that_share_a_form_do_not_all_meet(spark, monkeypatch):
    rng, met, meetings = random.Random(4), [], shingle_join._meetings
    monkeypatch.setattr(shingle_join, "_meetings", lambda posts, share: met.append(meetings(posts, share)) or met[-1])
    form = [f"form{k}" for k in range(84)]
    counts = []
    for size in (100, 400):
        texts = [(i, " ".join(form + [f"own{rng.randrange(10**9)}" for _ in range(20)])) for i in range(size)]
        groups = shingle_join.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
        assert all(r.component_id == r.doc_id for r in groups)
        counts.append(met[-1].count())
    assert counts[1] <= 5 * max(counts[0], 100)
