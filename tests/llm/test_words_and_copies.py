"""Near copies, phrases and spelling variants against brute-force versions.

All texts are made up: random words, with copies, repeated phrases, typing errors and empty rows.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from test_documents import ROWS, SCHEMA, SPACED, components, lowered

from sparkrisk.llm import minmax_dedup, phrases, spelling


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.mark.parametrize("words,percent", [(4, 80), (5, 90)])
def test_near_duplicates_are_exact(docs, words, percent):
    got = minmax_dedup.near_duplicates(docs, words, percent).collect()
    want = {r[0]: found[:2] for r, found in zip(ROWS, components(ROWS, words, percent), strict=True)}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(ROWS)


def test_large_groups_of_copies_are_compared_in_blocks(docs, monkeypatch):
    want = sorted(minmax_dedup.near_duplicates(docs, 4, 80).collect())
    monkeypatch.setattr(minmax_dedup, "BLOCK_SETS", 5)
    monkeypatch.setattr(minmax_dedup, "PIVOTS", 2)
    assert sorted(minmax_dedup.near_duplicates(docs, 4, 80).collect()) == want


def test_both_ends_of_an_order_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(5)
    agreed = []
    for _ in range(150):
        shared, one, two = (rng.integers(1, 1 << 63, n, np.uint64) for n in (60, 20, 20))
        signed = minmax_dedup.signatures(np.concatenate([shared, one, shared, two]), np.array([0, 80]))
        agreed.append(signed[0] == signed[1])
    halves = np.mean(agreed, axis=0).reshape(2, -1).mean(axis=1)
    assert np.allclose(halves, 0.6**minmax_dedup.BAND_VALUES, atol=0.02)


def phrases_by_brute_force(rows, min_count, top, longest):
    counts, totals = defaultdict(Counter), Counter()
    for row in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(row[1])):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[row[2] or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[row[2] or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in found.items():
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def phrase_rows():
    rng = random.Random(8)
    words = ["so", "Ein", "été", "x", "new", "york", "city", "of", "the", "a-b"]
    text = lambda: "".join(rng.choice(words) + rng.choice(["", " ", "  ", "\t", ", ", ".", "\n", "! "] if rng.random() < 0.3 else [" "])
                           for _ in range(rng.randint(0, 90)))
    rows = [(i, text() + " New York\tCity" * rng.randint(0, 2), rng.choice(["en", "de", None]), "s", 0, "x", i) for i in range(150)]
    return rows + [(900, None, "en", None, None, None, None), (901, "of the " * 4000, "fr", None, None, None, None), rows[0], rows[0]]


@pytest.mark.parametrize("min_count,top,longest", [(12, 2000, 5), (30, 7, 3), (5, 50, 2)])
def test_phrases(spark, min_count, top, longest):
    rows = phrase_rows()
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), min_count, top, longest)
    assert sorted(map(tuple, got.collect())) == phrases_by_brute_force(rows, min_count, top, longest)


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(2)
    keys = np.concatenate([rng.integers(100, 1 << 32, 300_000), np.repeat(np.arange(40), 50), np.repeat(np.arange(40, 60), 49)])
    rng.shuffle(keys)
    summary = phrases.Summary(threshold=50)
    summary.mass = len(keys)
    for part in np.array_split(keys, 12):
        summary.add(*np.unique(part.astype(np.uint32), return_counts=True))
    kept = summary.frequent()
    assert set(range(40)) <= set(kept.tolist()) and len(kept) <= summary.capacity and summary.subtracted < 50


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    a, n, l, r = 3_000_000_007, 9_000_000_000_123, 4_000_000_001, 5_000_000_003
    rows = [("en", None, 0, n), ("en", "p q", 2, a), ("en", "p", 1, l), ("en", "q", 1, r)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, words int, count long")
    monkeypatch.setattr(phrases, "frequent_sequences", lambda *_: counts)
    assert phrases.collocations(counts).first().score == 1000 * a * n // (l * r)


def variants_by_brute_force(counts, min_length, min_count, dominance):
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    letters = {c for w in words for c in w}
    out = []
    forms = {}
    near = {}
    for w in words:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))}
        edits |= {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        near[w] = [x for x in edits - {w} if x in words]
        if near[w]:
            best = min(near[w], key=lambda x: (-words[x], x))
            if words[best] >= dominance * words[w]:
                forms[w] = best
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        out.append((w, forms.get(w), root, n, len(near[w]), words.get(forms.get(w))))
    return sorted(out, key=lambda x: x[0])


@pytest.mark.parametrize("share", [spelling.FREQUENT_SHARE, 0.01])
def test_spelling_variants(spark, monkeypatch, share):
    monkeypatch.setattr(spelling, "FREQUENT_SHARE", share)
    rng = random.Random(4)
    texts = []
    stems = ["".join(rng.choice(["an", "the", "ö", "ring", "x", "ss", "ÿe"]) for _ in range(rng.randint(2, 5))) for _ in range(120)]
    for _ in range(200):
        words = [rng.choice(stems[: rng.choice([5, 30, 120])]) for _ in range(60)]
        for i in range(0, 60, 7):  # typing errors
            at = rng.randrange(len(words[i]))
            words[i] = words[i][:at] + rng.choice(["", "n", "Q", words[i][at] * 2]) + words[i][at + 1 :]
        texts.append("".join(w + rng.choice([" ", "1", "-", "œ", "\n"]) for w in words))
    texts += [None, "", "12 ?", "Aaaaa" * 5000, "aaaaa" * 5000, "AAAAA" * 5000 + " ", texts[0]]
    docs = spark.createDataFrame([(i if i else None, x, "en", "s", 0, "x", i) for i, x in enumerate(texts)], SCHEMA)
    counts = Counter(w for x in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lowered(x)))
    words = spelling.words_of(docs.repartition(3))
    assert {r.word: r.n for r in words.groupBy("word").agg({"n": "sum"}).toDF("word", "n").collect()} == counts
    got = spelling.spelling_variants(words).collect()
    assert sorted(map(tuple, got), key=lambda x: x[0]) == variants_by_brute_force(counts, 5, 3, 2)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    blank = spark.createDataFrame([(1, None, None, None, None, None, None), (1, " ", "en", "s", 1, "x", 1)], SCHEMA)
    assert minmax_dedup.near_duplicates(none).collect() == []
    assert [tuple(r) for r in minmax_dedup.near_duplicates(blank).collect()] == [(1, 0, 1, True)] * 2
    for docs in (none, blank):
        assert phrases.collocations(docs).collect() == []
        assert spelling.spelling_variants(spelling.words_of(docs)).collect() == []
