import os

import numpy as np
import pyarrow as pa

from glucoflow.llm import language


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = {k: v.astype(np.float64) for k, v in language._init(3, 2).items()}
    steps, labels = rng.integers(97, 105, (7, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        p = language.position_probabilities({k: v.astype(np.float32) for k, v in model.items()}, steps).astype(float)
        return -np.log(p[:, labels, np.arange(5)]).mean()

    found = language.gradients({k: v.astype(np.float32) for k, v in model.items()}, steps, labels)
    for name, g in found.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        model[name][at] += 1e-2
        high = loss()
        model[name][at] -= 2e-2
        low = loss()
        model[name][at] += 1e-2
        assert abs((high - low) / 2e-2 - g[at]) < 2e-2 * max(abs(g[at]), 0.01), name


def test_held_out_texts_and_odd_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    names, model = language.fit_languages(docs.where("doc_id % 3 <> 0"))
    rows = docs.where("doc_id % 3 = 0").collect()
    found, score = language.predict(pa.array([r.text for r in rows]), names, model)
    right = [f == r.lang for f, r in zip(found, rows) if r.lang and f != "und"]
    assert np.mean(right) > 0.97 and ((score >= 0) & (score <= 1)).all()

    odd = [(1, None, 5), (2, "", 5), (3, "123 -- !", 5), (4, "the", 5), (5, "the and of " * 40000, 5)]
    df = spark.createDataFrame(odd, "doc_id long, text string, score int")
    got = {r.doc_id: r.lang_pred for r in language.identify(df, names, model).collect()}
    assert [got[k] for k in (1, 2, 3)] == ["und"] * 3 and got[4] in names and got[5] == "en"
    assert {r.doc_id for r in language.with_known_language(df, names, model).collect()} >= {5}
    assert language.identify(df, [], {}).where("lang_pred = 'und'").count() == 5
    assert language.fit_languages(docs.limit(0)) == ([], {})
