"""Operators that drop or cut texts leave all other columns alone.  All texts are made up for the tests."""

from kestrel.llm import decontaminate, line_dedup, toxicity

PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa"


def test_columns_with_the_operators_own_names_survive(spark):
    names = ["n_words", "hit_words", "_key", "n_lines", "n_dropped", "_drop", "_kept", "p_toxic"]
    docs = spark.createDataFrame([(i, t, *range(8)) for i, t in enumerate(["clean text", PASSAGE, None])],
                                 "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    bench = spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")
    labelled = spark.createDataFrame([("clean text", 0, 0), ("foul words", 1, 1)] * 5, "text string, poor int, toxic int")
    results = {
        "drop": (decontaminate.drop_contaminated(docs, bench), {0, 2}), "cut": (decontaminate.cut_benchmark_spans(docs, bench), {0, 1, 2}),
        "lines": (line_dedup.without_repeated_lines(docs), {0, 1, 2}), "toxic": (toxicity.drop_toxic(docs, labelled), None),
    }
    for name, (out, ids) in results.items():
        rows = out.collect()
        assert out.columns == docs.columns and rows, name
        assert all(tuple(r)[2:] == tuple(range(8)) for r in rows), name
        assert ids is None or {r.doc_id for r in rows} == ids, name
