"""The corpus pipeline from end to end over small tables made up for the test, odd rows included."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from folio.llm.tables import saved

COLUMNS = "doc_id long, text string, n_chars long, secrets string, `meta.url` string"


def _tables(spark, root, docs):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("ka lo mi ne ru ta so ve".split(), k=rng.randint(1, 4)))
    prose = lambda: " ".join(word() for _ in range(rng.randint(40, 200))).capitalize() + "."
    leaked = " ".join(word() for _ in range(40))
    texts = {i: prose() if i % 2 else " ".join(word().upper() + "!!" for _ in range(rng.randint(40, 200))) for i in range(200)}
    texts |= {300: None, 301: "", 302: texts[1], 303: prose() + " " + leaked + " " + prose(), 304: prose() + ' password = "hunter2hunter2x" ' + prose()}
    texts[305] = texts[304]
    rows = [(i, t, None if t is None else len(t), "own", "u") for i, t in texts.items()]
    spark.createDataFrame((rows + [rows[3]]) if docs else [], COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return texts


def test_each_stage_takes_effect(spark, tmp_path):
    root = str(tmp_path)
    texts = _tables(spark, root, docs=True)
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name)
        assert docs.columns == ["doc_id", "text", "n_chars", "secrets", "meta.url"]
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    good = {i for i in texts if i < 200 and i % 2}
    assert len(kept["quality_classifier"] & set(range(200)) ^ good) <= 8 and not {300, 301} & kept["quality_classifier"]
    assert {302, 305} & kept["quality_classifier"] == {302, 305} and not {302, 305} & kept["near_duplicates"]
    assert kept["near_duplicates"] - kept["decontamination"] == {303} and kept["secrets"] == kept["decontamination"]
    secret = docs.where("doc_id = 304").first()
    assert "hunter2" not in secret.text and secret.n_chars == len(secret.text) and secret.secrets == "own"
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r.doc_id for r in packed.collect()} == kept["secrets"]
    assert docs.where("doc_id = 3").count() == 2  # a repeated row stays repeated


def test_empty_tables(spark, tmp_path):
    _tables(spark, str(tmp_path), docs=False)
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.count("*")).first()[0] == 0
