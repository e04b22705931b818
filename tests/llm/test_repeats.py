"""Removal of repeated byte strings against a search of all windows, on small made-up texts."""

import random
from collections import Counter

from meterline.llm import repeats
from meterline.llm.merged_runs import common_prefix, front_coded, merged


def test_merged_runs_are_sorted_and_know_their_common_prefixes():
    random.seed(2)
    runs = [sorted(bytes(random.choices(b"ab", k=random.randint(0, 12))) for _ in range(random.randint(0, 40))) for _ in range(7)]
    result = list(merged([front_coded(run) for run in runs]))
    assert [x[1] for x in result] == sorted(s for run in runs for s in run)
    assert all(now[0] == common_prefix(had[1], now[1]) for had, now in zip(result, result[1:]))
    assert all(runs[run][place] == text for _, text, run, place in result)


def test_removed_bytes_equal_those_of_all_windows(spark):
    random.seed(5)
    prose = lambda n: "".join(random.choices("abcdefgh é\n", k=n))
    shared, short = prose(700), prose(330)
    texts = [
        None, "", "x" * 399, "y" * 400, "z" * 401, "ab" * 500, shared, shared, prose(900) + shared + prose(30), shared[100:600] + prose(500),
        prose(50) + shared[:390], shared[:395] + "!" + shared[395:], prose(399), short + prose(200), prose(200) + short, short,
        *(prose(300) + shared[i : i + 380 + i // 4] + prose(300) for i in range(0, 200, 10)), "q" * 400, prose(3000),
    ]
    rows = [(i // 2, text) for i, text in enumerate(texts)]
    length, content = repeats.LENGTH, [(t or "").encode() for t in texts]
    windows = Counter(t[i : i + length] for t in content for i in range(len(t) - length + 1))
    expected = []
    for (key, _), t in zip(rows, content):
        gone = {j for i in range(len(t) - length + 1) if windows[t[i : i + length]] > 1 for j in range(i, i + length)}
        expected.append((key, bytes(c for j, c in enumerate(t) if j not in gone), len(t), len(gone), sum(j - 1 not in gone for j in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for common_anchor in (repeats.COMMON_ANCHOR, 5, 1):  # windows at more common anchors are counted instead of merged
        result = repeats.without_repeats(docs, common_anchor=common_anchor).collect()
        assert sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in result) == sorted(expected)


def test_shared_passages_go_and_clean_documents_stay(spark):
    """A made-up passage of 600 bytes in every third document; only its bytes are removed."""
    random.seed(8)
    prose = lambda n: "".join(random.choices("abcdefgh ", k=n))
    passage = prose(600)
    texts = {i: prose(700) + f"|{passage}|" + prose(500) if i % 3 == 0 else prose(1800) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    for i, text in texts.items():  # a few neighbouring bytes may be alike by chance
        assert found[i].n_bytes == len(text)
        assert 602 <= found[i].n_removed < 620 if i % 3 == 0 else found[i].n_removed == 0
        assert found[i].n_spans == (i % 3 == 0)
    assert repeats.without_repeats(docs.limit(0)).count() == 0
