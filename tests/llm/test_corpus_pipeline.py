"""The corpus pipeline on odd rows. All texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 8))) for _ in range(2500)]
    prose = lambda n: "\n".join(" ".join(rng.choice(vocabulary) for _ in range(12)) + "." for _ in range(n // 12))
    texts = {i: prose(rng.randint(100, 400)) for i in range(1, 90)}
    benchmark = prose(36)
    shared = prose(60)
    texts[3] = texts[2]  # a copy
    texts[5] = texts[4].replace(texts[4].split(" ")[40], "changed")  # a near copy
    texts[7] = texts[7] + "\n" + benchmark  # a leak
    texts[8], texts[9] = texts[8] + "\n" + shared, texts[9] + "\n" + shared
    texts |= {100: None, 101: "", 102: " \n ", 103: "too short", 104: "same words again " * 200}
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["web", "books", None]), len(t or "")) for i, t in texts.items()]
    rows += [rows[10], rows[10], (None, prose(150), None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, benchmark), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split(" ")[0] for c in SCHEMA.split(", ")]
        docs = docs.checkpoint()
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, distinct, cut, clean = kept
    assert not {100, 101, 102, 103, 104} & set(good) and len(set(range(1, 90)) & set(good)) > 80
    assert set(good) - set(distinct) <= {3, 5} and {3, 5} & set(distinct) == set() and 2 in distinct and 4 in distinct
    assert set(cut) == set(distinct) and len(cut[9]) < len(distinct[9]) - 200 and cut[8] == distinct[8]
    assert set(cut) - set(clean) == {7}
    assert docs.where("doc_id = 11").count() <= 1  # repeated rows count as copies


def test_whole_run(spark, folder, tmp_path):
    places = corpus_pipeline.run(spark, folder)
    assert places.count() > 80
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
