"""The corpus pipeline over small made-up tables."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n):
    words = "river stone walks under quiet morning lights while seven birds carry small letters home again after rain".split()
    return " ".join(random.choice(words) + random.choice(["", "s", "ed", "ly", "er"]) for _ in range(n))


def test_each_stage_takes_what_it_should(spark, tmp_path):
    random.seed(4)
    texts = {i: "\n".join(prose(60) for _ in range(3)) for i in range(150)}
    question, line = prose(30), prose(12)
    texts[10] += "\n" + question  # a benchmark text
    texts[21] = texts[20] + " indeed"  # a near copy
    for i in range(30, 40):
        texts[i] = line + "\n" + texts[i]  # a line that many share
    texts[149] = "x  y\tz\n"
    rows = [(i, text, "en", "made up", len(text)) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(0, 140, 2)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 10 not in left and 20 in left and 21 not in left
    assert len(left) >= 145 and all(r.decodes_to_text for r in left.values())


def test_columns_stay_as_they_came(spark):
    line = "a line of forty characters or more, which all of them hold"
    docs = spark.createDataFrame([(i, f"{line}\nown {i}", 7, "kept") for i in range(6)], "doc_id long, text string, n_lines int, n_dropped string")
    left = corpus_pipeline.drop_shared_lines(spark, docs.withColumn("n_chars", F.lit(0)), "")
    assert left.columns == [*docs.columns, "n_chars"]
    found = sorted(left.collect())
    assert [(r.n_lines, r.n_dropped) for r in found] == [(7, "kept")] * 6
    assert [r.text for r in found] == [f"own {i}" for i in range(5)] + [f"{line}\nown 5"] and found[0].n_chars == 5
