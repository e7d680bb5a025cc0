"""Language, quality and language models: held-out accuracy and counts by hand."""

import math

from matchcast.llm import language_id, quality_classifier
from tests.llm.helpers import ODD, docs, prose

TONGUES = {"aa": ("ta", "ri", "mo"), "bb": ("sch", "en", "ung"), "cc": ("ção", "lh", "os")}


def test_language_held_out(spark):
    rows = [(i, prose(i, 40, s), lang) for k, (lang, s) in enumerate(TONGUES.items()) for i in range(k, 240, 3)]
    table = docs(spark, rows)
    net = language_id.train(table.where("doc_id < 180"))
    got = language_id.identify(table.where("doc_id >= 180"), net).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    odd = language_id.identify(docs(spark, ODD), net).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in odd if r.doc_id in (1, 2, 3)} == {"und"}
    assert language_id.train(table.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify(table, None).collect()} == {"und"}


def test_quality_held_out(spark):
    junk = lambda i: prose(i, 60).upper().replace(" ", "!! ")
    table = docs(spark, [(i, prose(i, 60) if i % 3 else junk(i)) for i in range(300)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality_classifier.train(labels, table)
    got = quality_classifier.classify(table.where("doc_id >= 200"), model).collect()
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in got)
    odd = quality_classifier.classify(docs(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.train(labels.limit(0), table).score(b"") == 0.5
