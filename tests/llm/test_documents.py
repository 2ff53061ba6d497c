"""Document jobs against brute-force versions, on small tables with odd rows.

All texts are made up: random words, with copies, shared passages and empty rows.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from sparkrisk.llm import decontaminate, jaccard_join, language_model, packing, quality_classifier, quality_rules, sharding, span_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `row` string, bucket int"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [prose(rng.randint(1, 160)) for _ in range(60)]
    passage = prose(40)
    texts += [prose(30) + "\n" + passage + " " + prose(20) for _ in range(12)]
    for base in (texts[70], prose(120)):
        for _ in range(25):  # near copies: some words changed
            words = base.split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += ["", None, " \n\t", "a", "A", "ab ab ab", "same " * 300, prose(9000), texts[0], texts[0].upper()]
    rng.shuffle(texts)
    rows = [(i * 3, text, "en", f"s{i % 4}", len(text or ""), "x", i) for i, text in enumerate(texts)]
    rows[5] = (rows[5][0], rows[5][1], None, None, None, None, None)
    return rows


ROWS = made_up_rows()
ITEMS = [(1, " ".join(SPACED.findall(ROWS[8][1] or "x y")[:25])), (2, "ab ab"), (3, None), (10, "!!"), (11, " ".join(["same"] * 12))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n):
    words = SPACED.findall(lowered(text))
    return {tuple(words)} if 0 < len(words) < n else {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def components(rows, n, percent):
    sets = [shingles(text, n) for _, text, *_ in rows]
    root, links = list(range(len(rows))), Counter()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links.update((i, j))
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [(len(s), rows[find(i)][0], links[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 70), (2, 100)])
def test_jaccard_components_are_exact(docs, words, percent):
    got = {r.doc_id: tuple(r)[1:] for r in jaccard_join.jaccard_components(docs, words, percent).collect()}
    assert got == dict(zip([r[0] for r in ROWS], components(ROWS, words, percent), strict=True))


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 7)
    got = {r.doc_id: tuple(r)[1:] for r in jaccard_join.jaccard_components(docs, 4, 85).collect()}
    assert got == dict(zip([r[0] for r in ROWS], components(ROWS, 4, 85), strict=True))


def test_one_row_of_each_group_stays(docs, spark):
    twice = docs.union(docs.limit(10)).union(spark.createDataFrame([(None, "a b c d e f g", *[None] * 5)], SCHEMA))
    kept = jaccard_join.keep_one_of_each(twice)
    assert kept.schema == twice.schema
    wanted = [r[0] for r, (_, first, _) in zip(ROWS, components(ROWS, 5, 80), strict=True) if r[0] == first]
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == wanted


def spans_by_brute_force(rows, length):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        grams = [data[i : i + length] for i in range(len(data) - length + 1)]
        covered = bytearray(len(data))
        for i, gram in enumerate(grams):
            if gram in seen:
                covered[i : i + length] = b"\1" * length
        seen.update(grams)
        kept = bytes(b for b, c in zip(data, covered, strict=True) if not c)
        runs = len(re.findall(b"\1+", bytes(covered)))
        out[doc_id] = (len(data), sum(covered), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length", [50, 20])
def test_repeated_spans(docs, length):
    report = span_dedup.with_spans(docs.select("doc_id", "text"), length).mapInArrow(
        span_dedup._report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    assert {r.doc_id: tuple(r)[1:] for r in report.collect()} == spans_by_brute_force(ROWS, length)


def test_cutting_spans_keeps_rows_columns_and_characters(docs):
    cut = span_dedup.remove_repeated_spans(docs)
    assert cut.schema.simpleString() == docs.schema.simpleString()
    rows = {r.doc_id: r for r in cut.collect()}
    before = {r[0]: r[1] for r in ROWS}
    assert rows.keys() == before.keys()
    assert all((rows[i].text is None) == (text is None) for i, text in before.items())
    assert all(r.text is None or r.n_chars == len(r.text) for r in rows.values())
    assert sum(len(r.text or "") for r in rows.values()) < sum(len(t or "") for t in before.values())


def test_contamination(docs, spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in ITEMS:
        words = pattern.findall(lowered(text))
        size = min(len(words), 10)
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    wanted = {}
    for doc_id, text, *_ in ROWS:
        words, hit, found = pattern.findall(lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        wanted[doc_id] = (len(words), len(hit), sorted(found))
    got = {r.doc_id: tuple(r)[1:] for r in decontaminate.contamination(docs, items).collect()}
    assert got == wanted and any(n for _, n, _ in wanted.values())
    kept = decontaminate.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, n, _) in wanted.items() if not n}
    assert decontaminate.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_texts_are_exchanged_only_for_many_items(spark, monkeypatch):
    # Texts made up for the test: repeated rows, a missing id or text, and items of several lengths that share a window.
    passage = " ".join(f"w{i}" for i in range(14))
    texts = [(1, f"{passage} x {passage}"), (1, f"{passage} x {passage}"), (2, "a W3 w4 b"), (None, passage), (3, None), (4, ""), (5, "w3")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, passage[:40]), (9, "w3 w4"), (9, "w3 w4"), (6, None)], "item_id long, text string")

    def found():
        return sorted(map(str, decontaminate.contamination(docs, items).collect()))

    with monkeypatch.context() as few:
        few.setattr(decontaminate, "_compare_by_exchange", None)
        in_place = found()
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(decontaminate, "_compare_in_place", None)
    assert in_place == found() and len(in_place) == len(texts)
    assert in_place.count("Row(doc_id=1, n_words=29, n_hit=28, items=['7', '8', '9'])") == 2


def test_quality_counts_and_verdict(docs):
    rows = {r["row"].doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for doc_id, text, *_ in ROWS:
        words = SPACED.findall(text or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        r = rows[doc_id]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)


def test_robust_outliers(spark):
    rng = random.Random(1)
    clean = [" ".join(rng.choice(["word", "other", "longer", "thing."]) + str(rng.randint(0, 999)) for _ in range(120)) for _ in range(300)]
    odd = [" ".join(f"{w}###" for w in clean[i].split()) for i in range(30)]
    rows = [(i, text, "en", "s") for i, text in enumerate(clean + odd)]
    kept = quality_rules.drop_low_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == set(range(300))


def test_packing(docs):
    capacity = 100
    pieces = packing.pack(docs, capacity).collect()
    bins, tokens = defaultdict(list), Counter()
    for p in pieces:
        bins[p.bin_id].append(p)
        tokens[p.doc_id] += p.n_tokens
    assert tokens == {doc_id: len(SPACED.findall(text or "")) + 1 for doc_id, text, *_ in ROWS}
    texts = {r[0]: r[1] for r in ROWS}
    for held in bins.values():
        held.sort(key=lambda p: p.bin_offset)
        assert sum(p.n_tokens for p in held) <= capacity
        assert all(a.bin_offset + a.n_tokens == b.bin_offset for a, b in zip(held, held[1:], strict=False))
        sources = [p.source for p in held if p.source is not None]
        own = [texts[p.doc_id] for p in held if texts[p.doc_id]]
        assert len(set(sources)) == len(sources) and len(set(own)) == len(own)


def test_near_copies_are_packed_apart(spark, scratch):
    rng = random.Random(8)
    texts = []
    for _ in range(6):
        words = [f"w{rng.randrange(5000)}" for _ in range(100)]
        texts += [" ".join([*words[:-1], f"end{i}"]) for i in range(5)]  # copies but for the last word
    rows = [(i, text, f"s{i}") for i, text in enumerate(texts)]
    rows += [(0, "another text of the same id", "t"), (90, None, None), (91, " ", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    pieces = packing.packed_documents(spark, scratch).collect()
    assert sorted(p.doc_id for p in pieces) == sorted(r[0] for r in rows)
    held = Counter((p.bin_id, p.doc_id // 5) for p in pieces if p.source and p.source != "t")
    assert set(held.values()) == {1}


def test_best_fit_takes_the_tightest_compatible_bin():
    bins, _ = packing.best_fit([7, 6, 3, 3], ["a", "b", "a", "c"], [1, 2, 3, 4], 10)
    assert bins == [0, 1, 1, 0]


def test_shards_are_even_and_slots_gapless(docs, monkeypatch):
    monkeypatch.setattr(sharding, "PART_BYTES", 4000)
    shards = defaultdict(list)
    for r in sharding.shard_documents(docs, 4).collect():
        shards[r.shard].append((r.slot, len((r["row"].text or "").encode()) + 1))
    sizes = [sum(size for _, size in held) for held in shards.values()]
    largest = max(size for held in shards.values() for _, size in held)
    assert sum(len(held) for held in shards.values()) == len(ROWS)
    assert all(sorted(slot for slot, _ in held) == list(range(len(held))) for held in shards.values())
    assert max(sizes) <= sum(sizes) / 4 + 2 * largest


@pytest.mark.parametrize("common", [1 << 21, 3000])
def test_language_model(docs, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    rows = language_model.score_texts(docs.selectExpr("doc_id", "text", "doc_id % 7 = 0 as held_out")).collect()
    tokens = {doc_id: [*SPACED.findall(lowered(text)), None] for doc_id, text, *_ in ROWS}
    counts = Counter(t for doc_id, own in tokens.items() if doc_id % 7 for t in own)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert r.score <= 0
    assert len(rows) == len(ROWS) and sum(r.score - r.base_score for r in rows if r.held_out) > 0


@pytest.mark.parametrize("common", [30, 1 << 20])
def test_language_model_scores_are_those_of_its_counts(docs, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    marked = docs.selectExpr("doc_id", "text", "doc_id % 7 = 0 as held_out")
    scores = {r.doc_id: r.score for r in language_model.score_texts(marked, entry_bits=512).collect()}
    tokens = {doc_id: [*SPACED.findall(lowered(text)), None] for doc_id, text, *_ in ROWS}
    counts = Counter(tuple(own[i : i + n]) for d, own in tokens.items() if d % 7 for n in (1, 2, 3) for i in range(len(own) - n + 1))
    outcomes = sum(c for gram, c in counts.items() if len(gram) == 1) + sum(len(gram) == 1 for gram in counts) + 1

    def bounds(gram):  # the least and most that a count may be once it is rounded to half doublings
        count = counts[gram]
        if len(gram) == 1 or count < 2:
            return (count, count) if len(gram) == 1 else (0, 0)
        half = max(h for h in range(40) if math.ceil(2 * 2 ** (h / 2) - 1e-6) <= count)
        return math.ceil(2 * 2 ** (half / 2) - 1e-6), math.ceil(2 * 2 ** ((half + 1) / 2) - 1e-6) - 1

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / outcomes
        context = bounds(gram[:-1])[1]
        if not context:
            return probability(gram[1:])
        count, share = min(bounds(gram)[0], context, bounds(gram[1:])[1]), language_model.SHORTER_SHARE[len(gram)]
        return (1 - share) * count / context + share * probability(gram[1:])

    for doc_id, own in tokens.items():
        expected = sum(math.log10(probability(tuple(own[max(i - 2, 0) : i + 1]))) for i in range(len(own)))
        assert scores[doc_id] == pytest.approx(expected)
    known = [gram for gram in counts if len(gram) == 1]
    for context in [gram for gram in counts if len(gram) == 2 and None not in gram][::40]:
        assert sum(probability(context + token) for token in known) <= 1


def test_language_model_knows_passages_that_are_not_common(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 50)
    rng = random.Random(5)
    passage = [f"w{i}" for i in range(40)]
    shuffled = rng.sample(passage, len(passage))
    texts = [" ".join(passage)] * 3 + [" ".join(rng.choice("abcdefgh") for _ in range(200)) for _ in range(60)]
    rows = [(i, text, False) for i, text in enumerate(texts)] + [(100, " ".join(passage), True), (101, " ".join(shuffled), True)]
    scored = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert scored[100].base_score == pytest.approx(scored[101].base_score)
    assert scored[100].score > scored[101].score + 40  # more than a factor of ten for each word


def test_quality_classifier(spark):
    rng = random.Random(2)
    text = lambda mark: " ".join(rng.choice(["some", "plain", "made", "up", "words"]) + mark for _ in range(60))
    rows = [(i, text("" if i % 3 else "!!"), i % 4 == 0) for i in range(240)] + [(900, None, False), (901, "", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality_classifier.classify(docs, labels).collect()}
    assert all(scored[i].predicted == int(i % 3 > 0) for i in range(240))
    assert all(0 <= r.score <= 1 for r in scored.values()) and len(scored) == 242
    one_class = quality_classifier.classify(docs, labels.where("quality = 1"))
    assert one_class.where("score < 0.9").count() == 0


def test_empty_tables(no_docs, spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    results = [
        jaccard_join.jaccard_components(no_docs),
        span_dedup.remove_repeated_spans(no_docs),
        decontaminate.contamination(no_docs, items),
        quality_rules.drop_low_quality(no_docs),
        packing.pack(no_docs),
        sharding.shard_documents(no_docs),
        language_model.score_texts(no_docs.selectExpr("doc_id", "text", "false as held_out")),
        quality_classifier.classify(no_docs.selectExpr("doc_id", "text", "false as held_out"), spark.createDataFrame([], "doc_id long, quality int")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
