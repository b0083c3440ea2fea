"""The corpus pipeline as a whole, on small invented tables with repeated rows, nulls and extra columns."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_pipeline_packs_each_clean_document_once(spark):
    draw = random.Random(4)
    words = "river stone market window garden letter bridge morning teacher harbour winter silver".split()

    def text(n: int) -> str:
        return " ".join(draw.choices(words, k=n)) + f" number{draw.random()}"

    docs = [(i, text(120), "en", "site", 1) for i in range(60)]
    docs += [docs[0], (100, docs[1][1], "en", "site", 1), (101, None, None, None, None), (102, "", "en", "site", 0)]
    question = "how many apples does the farmer sell when every basket on the market holds the same number of red apples"
    docs.append((103, f"{text(40)} {question} {text(40)}", "en", "site", 1))
    labels = [(i, 1, 0) for i in range(5, 40)] + [(3, 1, 1)]  # 3 is labelled as toxic
    folder = tempfile.mkdtemp()
    for name, rows, columns in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, question), (2, None)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")
    packed = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    assert len(packed) == len(set(packed))
    assert not {3, 100, 103} & set(packed)
    assert {*range(5, 40)} <= set(packed)
