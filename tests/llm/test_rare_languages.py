"""Languages that few documents have.  All texts are made up for the tests."""

import random

from kestrel.llm import language_id


def test_a_rare_language_is_learnt_beside_many_copies_of_common_ones(spark):
    letters, rng = {"aa": "abcde", "bb": "fghij", "cc": "éèàçù"}, random.Random(6)

    def text(k):
        return "".join(rng.choice(letters[k] + " ") for _ in range(60))

    learn = [(text(k), k) for k in ("aa", "bb") for _ in range(1500)] + [(text("cc"), "cc") for _ in range(6)] + [(text("aa"), "aa")] * 1000
    docs = spark.createDataFrame([(text(k), k) for k in letters for _ in range(20)], "text string, truth string")
    out = language_id.identify_languages(docs, spark.createDataFrame(learn, "text string, lang string"), max_training_rows=100).collect()
    assert all(r.lang_pred == r.truth for r in out)
