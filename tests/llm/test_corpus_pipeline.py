import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_drop_junk_and_copies_and_keep_the_rest(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = raw = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    sizes = [raw.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.schema == raw.schema, name
        sizes.append(docs.count())
        if name == "quality":
            kept = docs.join(labels, "doc_id").groupBy("quality").count().collect()
            known = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
            assert {r["quality"]: r["count"] for r in kept}.get(1) > 0.97 * known[1]
            assert {r["quality"]: r["count"] for r in kept}.get(0, 0) < 0.1 * known[0]
    assert sizes == sorted(sizes, reverse=True) and sizes[1] > 0.99 * sizes[0] and sizes[3] < sizes[2]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.where("n > 1024 or n != end").count() == 0


def test_stages_take_an_empty_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
