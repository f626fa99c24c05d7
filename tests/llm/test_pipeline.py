"""The stages from documents to tokens, one after another."""

import os

import corpus_pipeline
from mateflow.session import checkpoint_root
from tests.llm.conftest import prose


def test_each_stage_works_on_what_the_last_one_kept(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        counts.append(docs.count())
        assert docs.columns == columns
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] > 0.8 * counts[0]


def test_run(spark, small_dir):
    folder = os.path.join(checkpoint_root(spark), "mateflow_llm")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    result = corpus_pipeline.run(spark, small_dir)
    stages = [name for name in set(os.listdir(folder)) - before if name.startswith("stage-")]
    assert len(stages) == 1 and stages[0].startswith("stage-tokens")
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and result.count() > 0


def test_documents_without_an_id_of_their_own_are_judged_by_their_texts(spark, tmp_path):
    a, b, c, d, e = (prose(seed, 100) for seed in range(20, 25))
    rows = [(None, a), (None, b), (None, c), (None, a), (None, d), (9, d + " more"), (7, d), (7, e), (7, e), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").checkpoint()
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (None, b), (None, c), (7, d), (7, e), (None, None)], key=str)
    spark.createDataFrame([(1, b), (2, e)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_passages(spark, kept, str(tmp_path)).collect()
    assert sorted(map(tuple, clean), key=str) == sorted([(None, a), (None, c), (7, d), (None, None)], key=str)


def test_documents_without_an_id_are_mixed_one_by_one(spark):
    docs = spark.createDataFrame([(None, prose(seed, 20), f"s{seed % 3}") for seed in range(300)], "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    taken = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns and [taken[s] for s in ("s0", "s1", "s2")] == [200, 83, 167]


def test_columns_and_empty_tables_pass_through(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    for name in ("target", "rank", "chance", "boost", "copies", "size", "version", "row"):
        docs = docs.withColumn(name, docs["doc_id"])
    mixed = corpus_pipeline.mix_by_source(spark, docs, small_dir)
    assert mixed.columns == docs.columns and mixed.count() == mixed.where("target = doc_id and boost = doc_id and row = doc_id").count() > docs.count()
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, small_dir).count() == 0
