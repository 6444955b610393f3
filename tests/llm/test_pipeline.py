from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.frames import PASSAGE, documents


def test_further_columns_pass_through_whatever_their_names(spark, tmp_path):
    names = ["toxicity", "mix", "copy", "row", "bits", "lines", "size", "h", "s", "g"]
    docs = documents(spark, [(i, f"{PASSAGE} own{i} " * 3, "ab"[i % 2]) for i in range(8)])
    for name in names:
        docs = docs.withColumn(name, F.lit(f"{name} as delivered"))
    docs = docs.withColumn("shard", F.lit("old")).withColumn("slot", F.lit("old"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept = docs.collect()
        assert kept and all(r[name] == f"{name} as delivered" for r in kept for name in names)
    assert {type(r["shard"]) for r in kept} == {type(r["slot"]) for r in kept} == {int}


def test_pipeline_stages_take_effect(spark, tmp_path):
    plain = [(i, f"{PASSAGE} number{i} " + " ".join(f"own{i}x{k}" for k in range(80)), "ab"[i % 2]) for i in range(60)]
    # "grumble" stands in for an abusive word.
    toxic = [(100 + i, plain[i][1] + " grumble" + f" bad{i}" * 30, "a") for i in range(20)]
    leak = "this benchmark question should never be seen while training a model at all"
    docs = [*plain, *toxic, (200, plain[0][1], "a"), (201, f"{leak} " + " ".join(f"q{k}" for k in range(90)), "b")]
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(100 + i, 1, 1) for i in range(10)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    rows = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        rows = stage(spark, rows, str(tmp_path))
        kept.append({r["doc_id"] for r in rows.select("doc_id").collect()})
    assert kept[0] == set(range(60)) | {200, 201}
    assert kept[1] == set(range(60)) | {201}
    assert kept[2] == set(range(60))

    placed = corpus_pipeline.run(spark, str(tmp_path))
    assert placed.columns == [*documents(spark, []).columns, "shard", "slot"]
    assert {r["doc_id"] for r in placed.collect()} <= set(range(60))
