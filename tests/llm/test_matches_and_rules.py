"""Decontamination, line dedup, quality rules and sharding against plain Python versions on small made-up rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterline.llm import decontamination, line_dedup, quality_rules, sharding

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = " ".join(f"w{i}" for i in range(30))
LINE = "This line is long enough to count as one that documents share."

#: Made up for the tests: empty and missing texts, repeats, ties, other alphabets and blanks.
TEXTS = [
    None, "", " ", "\n", "one", "one two three", WORDS, WORDS.upper() + " end", "x " + WORDS[40:90] + " É straße",
    "a b a b a b a b", "a\x0bb\x0cc\rd\te", "I İ ı ß É é", "## $$ | a|b", "word " * 70, "long" * 9000,
    f"{LINE}\nown one\n{LINE}", f" {LINE.upper()}\t\nown two", f"{LINE}\n\n", f"{LINE}", f"x\n{LINE}", f"{LINE}\nlast",
    " ".join(f"u{i}" for i in range(80)), " ".join(f"u{i}" for i in range(80)), "w3 w4\nw5,w6;w7-w8 w9 w10 w11 w12!w13",
]
TESTS = [("t1", WORDS), ("t2", "one two"), ("t2", "one two"), ("10", "W3 w4 w5 w6 w7 w8 w9 w10 w11 w12"), ("9", None), ("8", "!!"), ("7", "")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 101, text, "en" if i % 3 else None, "s", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, n_lines int")


def test_hits_equal_a_plain_search_of_every_window(spark, docs):
    tests = spark.createDataFrame(TESTS, "item_id string, text string")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    for block_chars in (1, 1 << 20):
        for row in decontamination.with_matches(docs, tests, "m", block_chars=block_chars).collect():
            own, hit, items = words(row.text), set(), set()
            for item, text in TESTS:
                test = words(text)
                for i in range(len(test) - min(10, len(test)) + 1 if test else 0):
                    window = test[i : i + 10]
                    for j in range(len(own) - len(window) + 1):
                        if own[j : j + len(window)] == window:
                            hit.update(range(j, j + len(window)))
                            items.add(item)
            assert (row.m.n_words, row.m["items"]) == (len(own), sorted(items))
            assert {i for x in row.m.hits for i in range(x.start, x.end)} == hit
            if hit and block_chars > 1:
                assert row.m.longest.words <= len(hit)
    clean = decontamination.without_contaminated(docs, tests)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} < {r.doc_id for r in docs.collect()}
    assert decontamination.without_contaminated(docs, tests.limit(0)).count() == docs.count()
    assert decontamination.without_contaminated(docs.limit(0), tests).count() == 0


def test_shared_lines_stay_only_in_the_largest_document(spark, docs):
    blanks = " \t\n\x0b\x0c\r"
    rows = docs.collect()
    holders = defaultdict(set)
    for row in rows:
        for line in (row.text or "").split("\n"):
            holders[line.strip(blanks).translate(LOWER)].add(row.doc_id)
    shared = {key: max(ids) for key, ids in holders.items() if len(key) >= 40 and len(ids) >= 5}
    assert shared
    result = {r.doc_id: r for r in line_dedup.without_shared_lines(docs).collect()}
    for row in rows:
        lines = (row.text or "").split("\n")
        kept = [x for x in lines if shared.get(x.strip(blanks).translate(LOWER), row.doc_id) == row.doc_id]
        got = result[row.doc_id]
        assert (got.n_lines, got.n_dropped, got.text, got.key) == (len(lines), len(lines) - len(kept), "\n".join(kept), "s")


def test_counts_of_quality_rules(spark, docs):
    labels = spark.createDataFrame([(3, 1), (3, 1), (6, 0), (None, 1)], "doc_id long, quality int")
    result = {r.doc_id: r for r in quality_rules.judged(docs, labels).collect()}
    for row in docs.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        got = result[row.doc_id]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == counts
        assert got.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and got.kept == (not got.base_failed)


def test_repeated_words_are_found_around_a_window_with_a_similar_hash(spark):
    # The hashes of "a b w1290642" and "a b w2110119" have their upper 38 bits in common.
    text = "a b w1290642 x a b w2110119 y a b w1290642"
    words = F.split(F.col("text"), " ")
    assert spark.createDataFrame([(text,)], "text string").select(quality_rules.repeated_words(words)).first()[0] == 6


def test_binomial_test_is_exact(spark):
    cases = [(0, 10), (3, 200), (40, 1500), (200, 20000), (399, 20000), (400, 20000)]
    df = spark.createDataFrame(cases, "k long, n long").select("*", quality_rules.at_most(F.col("k"), F.col("n"), 0.02).alias("p"))
    for k, n, p in df.collect():
        log = lambda j: math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(0.02) + (n - j) * math.log(0.98)
        assert p == pytest.approx(1.0 if k >= n * 0.02 else sum(math.exp(log(j)) for j in range(k + 1)), rel=1e-6)


def test_cutoffs_reject_bad_documents_and_few_good_ones(spark):
    rows = [(i, 0.001 * (i % 50), "en", 1) for i in range(2000)] + [(i, 0.3, "en", 0) for i in range(2000, 2100)] + [(9999, 0.0, "xx", 1)]
    good = spark.createDataFrame(rows, "doc_id long, symbol_share double, stratum string, quality int").where("quality = 1")
    cutoffs = quality_rules.safe_cutoffs(good, {"symbol_share": [0.5, 0.2, 0.04, 0.01]}, 0.02, 0.05).collect()
    assert [(c.stratum, c.cutoff) for c in cutoffs] == [("en", 0.2)]


def test_all_rules_together_reject_few_good_documents(spark):
    # Each rule alone would reject 1.2 % of the good documents, always others.
    rows = [("en", *(0.9 if i % 1000 < 12 * (k + 1) and i % 1000 >= 12 * k else 0.0 for k in range(3))) for i in range(10000)]
    good = spark.createDataFrame(rows, "stratum string, a double, b double, c double")
    cutoffs = quality_rules.safe_cutoffs(good, {"a": [0.5], "b": [0.95, 0.5], "c": [0.5]}, 0.02, 0.05).collect()
    assert sorted((c.rule, c.cutoff) for c in cutoffs) == [("a", 0.5), ("b", 0.95)]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ["same"] * 40 + [f"pair {i // 2}" for i in range(20)] + [f"own {i}" for i in range(41)] + [None, ""]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = sharding.even_shards(docs, shards=4).collect()
    assert Counter(r.shard for r in rows) == {0: 26, 1: 26, 2: 26, 3: 25}
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(4) for i in range(26 - (s == 3))]
    assert Counter(r.size for r in rows)[20] == 40
    by_text = defaultdict(set)
    for r in rows:
        by_text[r.text_crc32].add(r.shard)
    assert sum(len(s) - 1 for s in by_text.values()) <= 3
    assert sharding.even_shards(docs.limit(0), shards=4).count() == 0


def test_large_groups_fill_as_few_shards_as_hold_them_and_pairs_stay_together(spark):
    texts = ["same"] * 1333 + ["often"] * 150 + [f"pair {i // 2}" for i in range(601 * 2)] + [f"own {i}" for i in range(1315)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.even_shards(docs, shards=40).collect()
    assert Counter(r.shard for r in rows) == {s: 100 for s in range(40)}
    found = defaultdict(set)
    for r in rows:
        found[texts[r.doc_id]].add(r.shard)
    assert (len(found.pop("same")), len(found.pop("often"))) == (14, 2)
    assert all(len(s) == 1 for s in found.values())


def test_split_groups_move_until_none_gets_onto_fewer_shards():
    # The first group fits on shard 1 only once the second has left it.
    assert sharding.propagated([{0: 1, 1: 2}, {1: 1, 2: 1}], [0, 0, 1, 2]) == [{1: 3}, {2: 2}]
    assert sharding.propagated([{0: 5, 1: 5, 2: 5}], [3, 1, 9, 2]) == [{2: 14, 0: 1}]
    assert sharding.propagated([{0: 1, 1: 1}], [0, 0, 0]) == [{0: 1, 1: 1}]
