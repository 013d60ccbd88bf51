"""The corpus pipeline stage by stage, on small made-up documents with odd rows."""

import random

import corpus_pipeline
from tests.llm.test_filters import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, n_words string"


def made_up_corpus(spark, folder: str):
    """Documents 0 to 59 are clean; the others break one rule each, or repeat."""
    rng = random.Random(12)
    texts = {i: "\n".join(prose(rng, 30) for _ in range(3)) for i in range(60)}
    item = prose(rng, 40)
    words = texts[1].split(" ")
    texts |= {70: None, 71: "", 72: "too short", 73: "again and again " * 40,
              80: texts[2].split("\n")[0] + "\n" + prose(rng, 60), 81: " ".join([*words[:-1], "other"]), 90: f"{prose(rng, 30)} {item} {prose(rng, 30)}"}
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), "own", "own") for i, t in texts.items()] + [(3, texts[3], "en", "b", 0, "own", "own")]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def ids(df) -> list[int]:
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_stages_and_whole_run(spark, tmp_path):
    folder = str(tmp_path)
    docs = made_up_corpus(spark, folder)
    stages = dict(corpus_pipeline.STAGES)
    clean = sorted([*range(60), 3])

    good = stages["quality rules"](spark, docs, folder)
    assert good.columns == docs.columns and ids(good) == sorted([*clean, 80, 81, 90])
    assert good.where("n_words = 'own'").count() == good.count()

    cut = {r.doc_id: r for r in stages["line dedup"](spark, good, folder).collect()}
    assert len(cut[80].text.split()) == 60 and cut[80].n_chars == len(cut[80].text) and cut[5].text == docs.where("doc_id = 5").first().text

    apart = stages["near duplicates"](spark, good, folder)
    assert ids(apart) == sorted([*clean, 80, 90])
    assert ids(stages["benchmark decontamination"](spark, apart, folder)) == sorted([*clean, 80])

    mixed = stages["source mixing"](spark, good, folder)
    drawn = {r.doc_id: r for r in mixed.collect()}
    assert mixed.count() == len(drawn) + (3 in drawn) and all(r.size > 0 and r.taken == r.copies * r.size for r in drawn.values())
    assert set(docs.columns) < set(mixed.columns)

    result = corpus_pipeline.run(spark, folder)
    assert {"copies", "taken", "target"} < set(result.columns) and not {70, 71, 72, 73, 81, 90} & set(ids(result)) and result.count() > 40


def test_empty_corpus(spark, tmp_path):
    folder = str(tmp_path)
    made_up_corpus(spark, folder + "/full")
    docs = spark.read.parquet(f"{folder}/full/documents.parquet").limit(0)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{folder}/full/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
