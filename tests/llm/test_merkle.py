"""The Merkle manifest against a plain tree of the same made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from meterline.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The top of a list of digests, and the siblings of each on its way up."""
    siblings, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for own, at in zip(siblings, above):
            own += [x for i, x in enumerate(runs[at // 3]) if i != at % 3]
        nodes, above = [digest(*run) for run in runs], [at // 3 for at in above]
    return nodes[0], siblings


def expected(rows):
    """For each row: leaf, subroot, root and all siblings on the way."""
    groups = {}
    for source, key, leaf, _ in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(source, []).append((key, leaf))
    tops = {source: climb([leaf for _, leaf in leaves]) for source, leaves in groups.items()}
    root, beyond = climb([top for top, _ in tops.values()])
    return sorted(
        (str(key), leaf, tops[source][0], root, "".join(way + over))
        for (source, leaves), over in zip(groups.items(), beyond)
        for (key, leaf), way in zip(leaves, tops[source][1])
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1}, {"hot": 2300, None: 5, "": 1, "é": 28, "z": 729, "Z": 730}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    # Made-up leaves; some keys are null or repeated.
    rows = [
        (source, None if i == 3 else i // 2 if i < 6 else i, digest(str(source), str(i)), digest(str(source), str(i), "!" * (i % 5 == 0)))
        for source, n in sizes.items() for i in range(n)
    ]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, offered string").repartition(5)
    found = merkle.manifest(table.withColumn("root", F.lit("a clashing name"))).collect()
    siblings = lambda r: "".join(a + b for a, b in zip(r.left, r.right))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, siblings(r)) for r in found) == expected(rows)
    changed = {leaf for _, _, leaf, offered in rows if leaf != offered}
    assert all(r.verified == (r.leaf not in changed) for r in found)
    for r in found[:50]:  # where an altered row leads, computed from the proof alone
        here = next(offered for _, _, leaf, offered in rows if leaf == r.leaf)
        for left, right in zip(r.left, r.right):
            here = digest(left, here, right)
        assert here == r.folded_root


def test_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], "source string, doc_id long, leaf string, offered string")).count() == 0


def test_record_digest_tells_values_apart(spark):
    row = spark.createDataFrame([(7, "é\n", None)], "a int, b string, c string")
    assert row.select(merkle.record_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == digest("1:7", "3:é\n", "-")
