"""The corpus pipeline on odd tables. All texts, insults and identifiers are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import corpus_pipeline
from creditflow.llm.personal_data import all_spans, formatted_spans
from creditflow.llm.toxicity import learn_toxicity, with_toxicity

PASSAGE = "Every seventh lantern on the harbour wall burns green when fog rolls in from beyond the outer sandbank."


def _texts(rng, n):
    words = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "bri") for b in ("dan", "ve", "stok", "ril", "om")]
    return [" ".join(rng.choices(words, k=60)) for _ in range(n)]


def _folder(spark, root, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, _row string, _toxicity double").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(0, PASSAGE)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_what_is_clean(spark, scratch_dir):
    texts = _texts(random.Random(1), 90)
    toxic = [f"{t} you blithering snorkwit" for t in texts[60:80]]
    rows = [(k, t, "x", 0.5) for k, t in enumerate(texts[:60] + toxic)]
    # Two texts share id 5, one of them a copy of document 7; a row occurs twice; one holds a passage, one an address.
    rows += [(5, texts[7], "x", 0.5), (8, texts[8], "x", 0.5), (100, f"{texts[81]} {PASSAGE}", "x", 0.5), (None, None, None, None), (101, "", "x", 0.5)]
    rows += [(102, f"{texts[82]} write to jo@example.org", "x", 0.5)]
    root = _folder(spark, f"{scratch_dir}/tables", rows, [(k, 1, int(k >= 60)) for k in range(80)])
    docs, kept = corpus_pipeline.Q.documents(spark, root), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, root)
        docs.write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        assert docs.columns == ["doc_id", "text", "_row", "_toxicity"]
        kept[name] = [(r.doc_id, r.text) for r in docs.collect()]
    assert not {k for k, _ in kept["toxicity"]} & set(range(60, 80)) and len(kept["toxicity"]) == len(rows) - 20
    assert len(kept["near_duplicates"]) == len(rows) - 22
    assert {t for _, t in kept["near_duplicates"]} == {t for _, t in kept["toxicity"]}
    assert {k for k, _ in kept["near_duplicates"]} - {k for k, _ in kept["decontamination"]} == {100}
    assert [t[-8:] for k, t in kept["personal_data"] if k == 102] == [" <email>"]


def test_a_whole_run_over_an_empty_table(spark, scratch_dir):
    root = _folder(spark, f"{scratch_dir}/tables", [], [])
    assert corpus_pipeline.run(spark, root).count() == 0


def test_formats_equal_their_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("a@.1_ -9@.2", k=rng.randint(1, 24)))
        found = [tuple(s) for s in formatted_spans(text) if s.kind in ("email", "ip")]
        plain = [("email", *m.span()) for m in email.finditer(text)]
        assert found == plain + [("ip", *m.span()) for m in ip.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]


def test_long_numbers_and_words_are_searched_quickly():
    begun = time.process_time()
    for text in ("1.2.3." + "5" * 5000, "7" * 1_000_000, "a" * 1_000_000 + " @", "@ x" * 300_000):
        assert all_spans(text, frozenset()) == []
    assert time.process_time() - begun < 20


def test_toxicity_sees_spelled_out_insults(spark):
    texts = _texts(random.Random(3), 400)
    rows = [(k, t + (" you snorkwit" if k % 2 else "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    labels = docs.selectExpr("doc_id", "doc_id % 2 as toxic")
    model = learn_toxicity(docs, labels)
    new = ["mivesun you s n o r k w i t", "mivesun you snork.wit", "mivesun lodan a b", ""]
    scored = with_toxicity(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).collect()
    assert [r.score > 0.5 for r in sorted(scored)] == [True, True, False, False]
    assert len({r.score for r in with_toxicity(docs, learn_toxicity(docs, labels.limit(0))).collect()}) == 1
