"""The text operators against plain Python on small tables, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditflow.llm import near_duplicates as N
from creditflow.llm.contamination import find_passages, without_passages
from creditflow.llm.encoding import TextEncoder
from creditflow.llm.language_model import _packed_words, discounts, score_corpus
from creditflow.llm.packing import pack_documents
from creditflow.llm.personal_data import all_spans, find_personal_data, learn_contexts, masked
from creditflow.llm.quality import judge_quality
from creditflow.llm.range_coding import Decoder, encode_block, scaled_frequencies
from creditflow.llm.sharding import even_tree, place_documents
from creditflow.llm.token_files import read_token_files, write_token_files
from creditflow.llm.token_lengths import context_totals, length_histogram
from creditflow.llm.toxicity import fit, with_toxicity

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))

PROSE = "the quick brown fox jumps over the lazy dog and runs along the quiet river until night falls "
ROWS = [
    (1, PROSE * 4),
    (2, PROSE * 4),
    (3, (PROSE * 4).replace("lazy", "sleepy", 1)),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "Ünïcode – 日本語  two  spaces\n\nand lines"),
    (8, " ".join(f"word{k}" for k in range(5000))),
    (9, "one"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that operators use for their own."""
    rows = [(i, t, "x", 0) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, start int").repartition(2)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_encoder_gives_the_ids_of_whole_texts():
    texts = [t or "" for _, t in ROWS] + ["| a| b", "don't  it's", "the&&& A!!", "x \ny", "É. ß _q_", "end.\nThe It's\n's a\n\nb a\n\n\nb c\n- d 1\n2", "\na\n"]
    for path in (BYTES, WORDS):
        encoder = TextEncoder(path)
        whole = [e.ids for e in encoder._tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == whole


def test_range_coding_round_trip_and_damage():
    for n in (0, 1, 7, 70_000):
        ids = (np.arange(n, dtype=np.uint32) ** 2) % 977
        symbols, shares = scaled_frequencies(ids)
        block, decoder = encode_block(ids, symbols, shares), Decoder(symbols, shares)
        assert (decoder.decode(block) == ids).all()
        assert (decoder.decode(block, n // 2, n // 2 + 9) == ids[n // 2 : n // 2 + 9]).all()
    with pytest.raises(ValueError):
        decoder.decode(block[:50] + b"!" + block[51:])


def test_token_files_round_trip(spark, docs, empty, scratch_dir):
    write_token_files(docs, f"{scratch_dir}/files", WORDS)
    encoder, start = TextEncoder(WORDS), 0
    for row, (doc_id, text) in zip(read_token_files(spark, f"{scratch_dir}/files").orderBy("doc_id").collect(), ROWS, strict=True):
        ids = encoder.encode([text])[0] + (1).to_bytes(4, "little")
        assert tuple(row) == (doc_id, start, len(ids) // 4, ids)
        start += len(ids) // 4
    write_token_files(empty, f"{scratch_dir}/none", WORDS)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_packing_places_every_id_once(docs, empty):
    pieces = pack_documents(docs, BYTES, window=64).orderBy("doc_id", "start").collect()
    encoder = TextEncoder(BYTES)
    for doc_id, text in ROWS:
        assert b"".join(p.ids for p in pieces if p.doc_id == doc_id) == encoder.encode([text])[0] + bytes(4)
    windows = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows[p.sequence_id]
        windows[p.sequence_id] += len(p.ids) // 4
    assert max(windows.values()) <= 64 and sum(n < 64 for n in windows.values()) <= 2
    assert pack_documents(empty, BYTES).count() == 0


def test_context_totals(docs, empty):
    lengths = [len(x) // 4 for x in TextEncoder(BYTES).encode([t for _, t in ROWS])]
    for r in context_totals(length_histogram(docs, BYTES)).collect():
        assert r.tokens_kept == sum(min(n, r.context_limit) for n in lengths)
        assert r.documents_cut == sum(n > r.context_limit for n in lengths)
    assert context_totals(length_histogram(empty, BYTES)).count() == 0


def test_a_new_shard_only_takes_rows(spark, empty):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    placed = place_documents(rows, even_tree()).toPandas()
    moved = placed[placed["shard"] != placed.grown_shard]
    assert set(moved.grown_shard) == {8} and 300 < len(moved) < 600 and set(placed["size"]) == {3}
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own))) and 350 < len(own) < 650
    assert place_documents(empty, even_tree()).count() == 0


def test_quality_counts(docs, empty):
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    for doc_id, text in ROWS:
        words = (text or "").replace("\n", " ").replace("\t", " ").split()
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert judge_quality(empty).count() == 0


def test_near_duplicate_groups(docs, empty, scratch_dir):
    found = {r.doc_id: r for r in N.near_duplicates(docs, f"{scratch_dir}/groups", size=3, similarity=0.6).collect()}
    sets = dict(zip((i for i, _ in ROWS), N.shingle_sets(pa.array([t for _, t in ROWS]), 3), strict=True))
    assert all(found[i].n_shingles == len(s) for i, s in sets.items())
    assert [found[i].component_id for i in range(1, 10)] == [1, 1, 1, 4, 5, 6, 7, 8, 9]
    assert N.near_duplicates(empty, f"{scratch_dir}/none").count() == 0


def test_pairs_within_a_shared_template_are_linked(spark, scratch_dir):
    # Made up: all texts share a template, but only texts 2k and 2k + 1 are similar enough.
    template = " ".join(f"t{k}" for k in range(180))
    texts = [
        " ".join([template, *(f"p{k // 2}x{j}" for j in range(8)), *(f"d{k}x{j}" for j in range(12))]) for k in range(1200)
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = N.near_duplicates(rows, f"{scratch_dir}/groups", size=3, similarity=0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k // 2 * 2 for k in range(1200)}


def test_edited_benchmark_passages_are_found(spark, docs, empty):
    passage = "Every seventh lantern on the harbour wall burns green when fog rolls in from beyond the outer sandbank."
    edited = passage.replace("green", "greem").replace("rolls", "rols").upper()
    more = spark.createDataFrame([(20, PROSE + passage + PROSE, "", 0), (21, f"é {edited} x", "", 0)], docs.schema)
    items = spark.createDataFrame([(0, passage), (1, None), (2, "tiny")], "item_id long, text string")
    found = find_passages(docs.unionAll(more), items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in found] == [(20, 0, 0), (21, 0, 2)]
    assert found[0].start == len(PROSE) and found[1].start == 2
    kept = without_passages(docs.unionAll(more), items)
    assert kept.columns == docs.columns and kept.count() == len(ROWS)
    assert find_passages(empty, items).count() == find_passages(docs, items.limit(0)).count() == 0


def test_personal_data_in_formats_and_learned_contexts(spark, docs, scratch_dir):
    texts = [f"{PROSE} badge={k}f3a{k}bc9d7e{k}a1 end" for k in range(1, 9)] + ["badge=plainword and note: hello"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    contexts = learn_contexts(rows, f"{scratch_dir}/contexts")
    assert contexts == ["badge="]
    assert [s.kind for s in all_spans(texts[-1], frozenset(contexts))] == ["secret"]
    text = "a@b.co, 10.0.0.300 or 10.0.0.3, call +1 (297) 555-8151, pay 4111 1111 1111 1111 not 4111 1111 1111 1112"
    hidden = "<email>, 10.0.0.300 or <ip>, call <phone>, pay <card> not 4111 1111 1111 1112"
    assert masked(text, all_spans(text, frozenset())) == hidden
    assert {r.doc_id for r in find_personal_data(docs, contexts).collect()} == {i for i, _ in ROWS}


def test_unrelated_text_does_not_hide_a_context(spark, scratch_dir):
    # Made-up keys, among many values that are no identifiers.
    texts = [f"badge={k}f3a{k}bc9d7e{k}a1" for k in range(1, 6)] + [" ".join(f"note: w{k}x{j}" for j in range(100)) for k in range(80)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert learn_contexts(rows, f"{scratch_dir}/contexts") == ["badge="]


def test_toxicity_tolerates_inserted_characters(docs):
    words = PROSE.split()
    clean = [" ".join(words[k % 7 :: 2]) for k in range(60)]
    rude = [f"{t} {('blockhead', 'nitwit')[k % 2]} {t}" for k, t in enumerate(clean)]
    model = fit(clean + rude, [0] * 60 + [1] * 60)
    scores = model.scores(pa.array(["you blockhead", "you block.head", PROSE, "", None]))
    assert scores[0] > 0.5 and scores[1] > 0.5 and max(scores[2:]) < 0.5
    scored = with_toxicity(docs, model, score="toxicity")
    assert scored.count() == len(ROWS) and scored.where("toxicity is null").count() == 0
    assert fit([], []).scores(pa.array(["x"])).shape == (1,)


def test_corpus_scores_match_plain_counts(docs, empty, scratch_dir):
    found = {r.doc_id: r for r in score_corpus(docs, "doc_id != 3", f"{scratch_dir}/sums").collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*(t or "").translate(lower).replace("\n", " ").replace("\t", " ").split(), None] for i, t in ROWS}
    counts = Counter(w for i, own in tokens.items() if i != 3 for w in own)
    for i, own in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for w in own)
        assert found[i].n_tokens == len(own) and found[i].n_known == sum(counts[w] > 0 for w in own)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    assert found[3].score / len(tokens[3]) > found[7].score
    assert score_corpus(empty, "true", f"{scratch_dir}/none").count() == 0


def test_a_frequent_word_is_one_entry_for_each_document(spark):
    rows = spark.createDataFrame([(1, "the " * 1000, True), (2, "the end", False)], "doc_id long, text string, learn boolean")
    blocks = _packed_words(rows.coalesce(1)).collect()
    assert [sorted(np.frombuffer(b.counts, np.uint32).tolist()) for b in blocks] == [[1, 1, 1000]]
    assert sorted(blocks[0].learned) == [0, 1000]


def _plain_kneser_ney(texts: list[str], order: int = 6):
    """A Kneser-Ney model over dictionaries, straight from its recursive definition."""
    edge = "\x01"
    padded = [edge * (order - 1) + " ".join(t.lower().split()) + edge for t in texts]
    tables = {order: Counter(t[k : k + order] for t in padded for k in range(len(t) - order + 1))}
    for n in range(order - 1, 0, -1):
        tables[n] = Counter(gram[1:] for gram in tables[n + 1])
    cuts = {n: discounts(np.array([list(t.values()).count(k) for k in range(1, 5)])) for n, t in tables.items()}

    def chance(gram: str) -> float:
        if not gram:
            return 1 / 256
        table, cut = tables[len(gram)], cuts[len(gram)]
        after = {g: c for g, c in table.items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        taken = {g: min(cut[min(c, 3) - 1], 0.95 * c) for g, c in after.items()}
        own = after[gram] - taken[gram] if gram in after else 0
        return (own + sum(taken.values()) * chance(gram[1:])) / sum(after.values())

    def score(text: str) -> float:
        t = edge * (order - 1) + " ".join(text.lower().split()) + edge
        return sum(np.log10(chance(t[k : k + order])) for k in range(len(t) - order + 1))

    return score


def test_scores_match_a_plain_kneser_ney_model(spark, scratch_dir):
    learned = [PROSE, PROSE.replace("lazy", "sleepy"), "A river  runs", "quiet foxes jump", "x", "", "once only: zq"]
    others = ["the fox sleeps", "zebra crossing", "x", "", "once only"]
    rows = [(k, t, True) for k, t in enumerate(learned)] + [(100 + k, t, False) for k, t in enumerate(others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean").repartition(4)
    found = {r.doc_id: r.score for r in score_corpus(docs, "known", f"{scratch_dir}/model").collect()}
    plain = _plain_kneser_ney(learned)
    assert found == {k: pytest.approx(plain(t)) for k, t, _ in rows}
