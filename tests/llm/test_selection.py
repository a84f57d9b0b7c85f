"""Resampling, URL verdicts and conversation repair against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from creditflow.llm import conversations as C
from creditflow.llm.importance import feature_buckets, resample
from creditflow.llm.urls import Rule, judge_pages, split_name


def plain_features(text, longest, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    runs = [" ".join(words[k : k + size]) for size in range(1, longest + 1) for k in range(len(words) - size + 1)]
    return len(words), Counter(crc32(run.encode()) % buckets for run in runs)


def test_features_of_long_and_odd_texts():
    long_word, many = "x" * 3_000_000, " ".join(f"Wört{k}" for k in range(300_000))
    for text in (None, "", "...", "One two\x00three É4", f"a b {long_word} c d", many):
        for longest in (1, 3):
            words, found = feature_buckets(text, longest, 1000)
            assert (words, Counter(found.tolist())) == plain_features(text, longest, 1000)


def test_resampling_equals_a_plain_version(spark, scratch_dir):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(60)]
    texts = {k: " ".join(rng.choices(words, k=rng.randint(1, 60))) for k in range(400)} | {400: None, 401: ""}
    wanted = " ".join(words[:10] * 20)
    docs = spark.createDataFrame([(k, t, 1.5) for k, t in texts.items()], "doc_id long, text string, score double").repartition(3)
    target = spark.createDataFrame([(wanted,), (None,)], "text string")
    found = resample(docs, target, f"{scratch_dir}/drawn", percent=10, longest=2, buckets=500, seed="7").collect()

    features = {k: plain_features(t, 2, 500) for k, t in texts.items()}
    s, t = sum((f for _, f in features.values()), Counter()), plain_features(wanted, 2, 500)[1]
    total = (s.total() + 500) / (t.total() + 500)
    gain = [math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * total)) for b in range(500)]
    noise = {k: (int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32 for k in texts}
    weight = {k: sum(gain[b] * n for b, n in f.items()) for k, (_, f) in features.items()}
    score = {k: weight[k] + math.floor(-1000 * math.log(-math.log(noise[k]))) for k in texts}
    able = sorted((k for k in texts if features[k][0] >= 20), key=lambda k: (-score[k], k))
    rank = {k: n + 1 for n, k in enumerate(able[: len(able) // 10])}
    assert {r.doc_id: (r.weight, r.score, r["rank"]) for r in found} == {k: (weight[k], score[k], rank.get(k)) for k in texts}


def test_resampling_of_repeated_rows_and_an_empty_table(spark, scratch_dir):
    rows = spark.createDataFrame([(None, "a b c")] * 5 + [(1, "a b c")] * 5, "doc_id long, text string")
    drawn = resample(rows, rows.limit(0), f"{scratch_dir}/same", percent=50, min_words=1).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3, 4, 5]
    assert resample(rows.limit(0), rows, f"{scratch_dir}/none").count() == 0


def cheapest(turns):
    """Uniform-cost search over all edits; among equal costs, the first in ASCII order."""
    faults, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(C.SPACE)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    heap, done = [(0, "", 0, "", ())], set()

    def follows(initial, state):
        return {"s": state == "", "u": state != "u", "a": state == "u"}.get(initial, False)

    while True:
        cost, audit, k, state, lines = heapq.heappop(heap)
        if k == len(turns) and state in ("", "a"):
            return cost, audit, lines
        if (k, state) in done:
            continue
        done.add((k, state))
        names = [n for n in ("user", "assistant") if follows(n[0], state)]
        options = [(3, "I", k, n[0], (f"{n}:",)) for n in names]
        if k < len(turns):
            _, role, text = turns[k]
            options.append((4, "D", k + 1, state, ()))
            if faults[k] in ("", "truncated"):
                extra = 3 * (faults[k] == "truncated")
                options += [(3 + extra, "R", k + 1, n[0], (f"{n}:{text}",)) for n in names]
                if follows(role[:1], state):
                    options.append((extra, "K", k + 1, role[:1], (f"{role}:{text}",)))
        for more, edit, at, now, line in options:
            heapq.heappush(heap, (cost + more, audit + edit, at, now, lines + line))


@pytest.mark.parametrize("block", [2, 256])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK", block)
    rng = random.Random(3)
    texts = ["Yes.", "No!", "", " \n", "cut off", "Why?", "Fine. "]
    rows = [
        (conv, turn, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(texts) + (f" {turn}." if rng.random() < 0.6 else ""))
        for conv in range(60)
        for turn in range(rng.randint(1, 25))
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    reports = {r.conv_id: r for r in C.repair_reports(turns).collect()}
    repaired = {}
    for r in C.repair_conversations(turns).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv in range(60):
        cost, audit, lines = cheapest([r[1:] for r in rows if r[0] == conv])
        assert (reports[conv].cost, reports[conv].audit) == (cost, audit)
        assert repaired.get(conv, []) == list(lines)
        assert reports[conv].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_odd_turns(spark):
    rows = [("a", None, None, None), ("a", 3, "user", "Hi."), ("a", 3, "user", "Hi."), ("a", 6, "assistant", "Yes."), (None, 1, "user", "Hm?")]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    found = {r.conv_id: r for r in C.repair_reports(turns).collect()}
    assert tuple(found["a"])[1:-1] == (2, 1, 1, 0, 2, 8, "DKDK")
    assert found[None].audit == "KI"
    assert C.repair_reports(turns.limit(0)).count() == 0 == C.repair_conversations(turns.limit(0)).count()


def test_a_long_conversation_of_repeated_turns(spark):
    turns = spark.range(20_000).selectExpr("1 as conv_id", "cast(null as int) as turn", "'user' as role", "'Again.' as text")
    report = C.repair_reports(turns).first()
    assert (report.duplicate, report.cost, report.gaps) == (19_999, 4 * 19_999 + 3, 0)
    assert Counter(report.audit) == {"D": 19_999, "K": 1, "I": 1}


def test_names_split_into_known_words():
    known = {"cheap": 50, "pills": 20, "pill": 30, "heap": 10, "the": 900}
    assert split_name("cheappills", known, 2000) == ["cheap", "pills"]
    assert split_name("thexq", known, 2000) == ["the", "xq"]


def test_pages_are_judged_by_rules_then_words(spark, scratch_dir):
    html = "<p>cheap pills and garden news, " * 20 + "<"
    rows = [(k, f"http://cheappills{k}.bad.net/buy/{k}", html, "x") for k in range(20)]
    rows += [(k + 20, f"http://gardennews{k}.good.org/read/{k}?x", html, "x") for k in range(20)]
    rows += [
        (40, "HTTPS://WWW.CheapPills.com/buy/9#top", html, "x"),
        (41, "https://gardennews.com/read/7", None, "x"),
        (42, None, html, "x"),
        (43, "no address", html, "x"),
        (44, "http://good.org", html, "x"),
        (45, "http://notbad.net/buy", html, "x"),
        (45, f"http://{'z' * 5000}.bad.net/ok/now", html, "x"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    rules = [Rule("block", "bad.net"), Rule("allow", "good.org"), Rule("allow", "bad.net", "/ok/")]
    judged = judge_pages(pages, rules, f"{scratch_dir}/urls").collect()
    found = {(r.page_id, r.rule): (r.host, r.path, r.verdict) for r in judged}
    assert len(judged) == len(rows)
    assert all(found[k, "bad.net/"][2] == "block" and found[k + 20, "good.org/"][2] == "allow" for k in range(20))
    assert found[40, None] == ("www.cheappills.com", "/buy/9", "block")
    assert found[41, None] == ("gardennews.com", "/read/7", "allow")
    assert found[42, None][:2] == found[43, None][:2] == ("", "")
    assert found[44, None][:2] == ("good.org", "")
    assert (45, None) in found and found[45, "bad.net/ok/"][2] == "allow"
    assert {r.verdict for r in judge_pages(pages, [], f"{scratch_dir}/no_rules").collect()} == {"allow"}
    assert judge_pages(pages.limit(0), rules, f"{scratch_dir}/no_pages").count() == 0
