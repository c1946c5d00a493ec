"""The corpus pipeline on documents whose further columns share names with the stages' own."""

import random

import pytest

pytest.importorskip("sunledger.llm")
corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_take_documents_with_any_further_columns(spark, scratch_dir):
    dice = random.Random(5)
    prose = lambda: " ".join("".join(dice.choices("abcdefgh", k=5)) for _ in range(80))
    texts = [prose() for _ in range(60)]
    texts += [texts[0], None, ""] + ["!!! ### $$$ " * 40 for _ in range(30)]
    rows = [(i, t, f"s{i % 2}", i, "a", 0.5, i, "r", 1, 2) for i, t in enumerate(texts)]
    names = "doc_id long, text string, source string, label int, _id string, score double, size int, row string, id int, copies int"
    docs = spark.createDataFrame(rows, names)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(len(rows))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name, stage in list(stages.items())[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == [n.split(" ")[0] for n in names.split(", ")], name
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    # The copy of the first text and the shouting are gone; the rest may be taken twice.
    assert {r["doc_id"] for r in packed} <= set(range(60)) | {61, 62} and len({r["doc_id"] for r in packed}) > 20
