"""Hard negatives against a comparison of all made-up vectors."""

import random

from pyspark.sql import functions as F

from meterline.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, is_anchor, least_percent=80):
    usable = [r for r in rows if r[2] is not None and r[1] is not None and all(x is not None and abs(x) < float("inf") for x in r[1])]
    whole = {i: ([int(x * 256 // 1) for x in v], label) for i, v, label in usable}
    found = []
    for anchor in filter(is_anchor, whole):
        own, label = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (v, other) in whole.items() if i != anchor)
        for positive, place, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -least_percent * positive <= -100 * s[0] <= -100 * positive]
            found += [(anchor, place, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits[:5], 1)]
    return sorted(found)


def test_equals_a_comparison_of_all_vectors(spark):
    random.seed(3)
    centres = [[random.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    # Made-up vectors around a few centres, so that the tree has something to leave out; values are exact as floats.
    near = lambda: [round(64 * (x + random.gauss(0, 0.2))) / 64 for x in random.choice(centres)]
    rows = [(i, near(), random.randrange(4)) for i in range(6000)]
    copy = near()
    rows += [(i, copy, i % 3) for i in range(6000, 8000)]  # a large group of copies
    rows += [(8000, None, 1), (8100, [1.0, None, 1.0], 1), (8200, [float("nan")] * 6, 1), (8300, near(), None), (8400, [float("inf")] * 6, 1)]
    rows += [(8500, [], 1), (8600, [1.0, 2.0], 2), (8700, [0.0] * 6, 0), (8800, copy, 9)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.lit("a clashing name")).repartition(7)
    found = hard_negatives(table, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 100 == 0)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, [1.0], 0), (2, [1.0], 0), (3, [0.875], 1)]
    found = hard_negatives(spark.createDataFrame(rows * 3, SCHEMA), F.col("vec_id") == 1)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 65536, 57344)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
