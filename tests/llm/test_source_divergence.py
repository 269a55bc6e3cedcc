"""The divergence of sources against a plain count of all terms, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from dayledger.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_documents() -> list[tuple]:
    pick = random.Random(3)
    words = ["The", "the", "of", "Élan", "élan", "日本", "x1y", "don't", "a_b", "\x7f", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = []
    for doc in range(300):
        source = pick.choice(["s1", "s2", "s3", None])
        lang = pick.choice(["en", "en", "en", "fr", None])
        some = words[: 8 + 5 * len(source or "")] if source != "s3" else words
        rows.append((doc, " ".join(pick.choice(some) for _ in range(pick.randint(0, 30))), lang, source))
    rows += [(None, None, "en", "null text"), (1, "", "xx", "a"), (1, "rare", "xx", "b"), (1, "12 34", "xx", "c")]
    return rows + rows[:5]


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, documents = {}, {}
    for _, text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))
    found = []
    for lang, groups in counts.items():
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        whole = sum(groups.values(), Counter())

        def shares(count, kept=kept):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (n + 2 * len(kept)) for t in kept}

        p = {source: shares(count) for source, count in groups.items()} | {None: shares(whole)}

        def apart(a, b, t, p=p):
            return (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])

        for source, count in groups.items():
            pairs = [(-sum(apart(source, other, t) for t in kept), other.encode()) for other in groups if other != source]
            terms = [(-apart(source, None, t), t.encode()) for t in kept if count[t] and p[source][t] > p[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(found)


def test_pairs_and_terms_equal_a_plain_count(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    docs = docs.selectExpr("*", "'x' as term", "1 as count")
    assert sorted(map(tuple, source_divergence.divergence(docs).collect())) == expected(rows, 10, 10)


def test_runs_are_sorted_and_leave_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(source_divergence, "RUN_ENTRIES", 4)
    texts = [b"d c b a", b"b a f e f", b"a"]
    batch = pa.record_batch([pa.array(texts), pa.array(["en"] * 3), pa.array(["s"] * 3)], ["text", "lang", "source"])
    runs = [run.to_pydict() for run in source_divergence.index_runs(iter([batch]))]
    assert [run["term"] for run in runs] == [[b"a", b"b", b"c", b"d"], [b"a", b"b", b"e", b"f"], [b"a"]]
    assert runs[1]["count"] == [1, 1, 1, 2]


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 7)
    text = "One twenty-two \u65e5\u672c abcdefghijklmnop  " * 50
    found = [term.decode() for terms in source_divergence.term_slices(text.encode()) for term in terms]
    assert found == TERM.findall(text.translate(LOWER))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert source_divergence.divergence(docs).collect() == []
