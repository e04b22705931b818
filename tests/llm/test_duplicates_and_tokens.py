"""Near duplicates, personal data, packing, SentencePiece and the classifier on small made-up rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterline.llm import near_duplicates, packing, personal_data, quality_model, sentence_pieces
from meterline.llm.signature_tree import SignatureTree

random.seed(7)
SYLLABLES = "on er tha wi lo ste ra ing mu ka".split()


def prose(n):
    return ["".join(random.choices(SYLLABLES, k=random.randint(1, 4))) for _ in range(n)]


def near_copy(words, changes):
    words = list(words)
    for i in random.sample(range(len(words)), changes):
        words[i] = "changed"
    return words


@pytest.fixture(scope="module")
def docs(spark):
    base, other = prose(200), prose(120)
    texts = [base, *(near_copy(base, k) for k in (0, 1, 2, 3, 4, 5, 8, 40)), other, near_copy(other, 1), other[:100], other + base[:20]]
    texts = [" ".join(t) for t in texts] + [None, "", " \n", "one two", "One  TWO", "one two three", "é" * 5000, "a b c d e f", "a b c d e"]
    rows = [(i * 5 % 97, t, i) for i, t in enumerate(texts)] + [(None, "one two", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, cluster int")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_all_pairs(docs, monkeypatch):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect() if r.doc_id is not None]
    group = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert len(set(group.values())) < len(rows) - 5
    for block, shared in ((1000, 20), (3, 20), (3, 1)):  # clusters in one task, and cut into blocks that share many sets or few
        monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
        monkeypatch.setattr(near_duplicates, "SHARED_SETS", shared)
        result = near_duplicates.near_duplicate_groups(docs).collect()
        assert {r.doc_id: r.component_id for r in result if r.doc_id is not None} == group
        sizes = {i: len(s) for i, s in rows}
        assert all(r.n_shingles == sizes[r.doc_id] for r in result if r.doc_id is not None)
    kept = near_duplicates.one_of_each_group(docs)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_work_grows_with_the_size_of_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 100)
    for n in (1000, 4000):
        members = near_duplicates.dealt(spark.range(n).select("id", F.lit(0).cast("long").alias("cluster"))).cache()
        assert n < members.count() < 1.5 * n
        # All but 50 sets are linked; those meet all others, which don't meet each other again.
        linked = lambda last: members.select("cluster", "task", F.col("id").alias("a"), F.when(F.col("id") < last, -1).otherwise(F.col("id")).alias("b"), "shared")
        assert near_duplicates.dealt_again(linked(n - 50)).count() == n - 50 + 50 * (1 + -(-(n - 50) // 100))
        assert near_duplicates.dealt_again(linked(n)).count() == 0


def test_one_row_of_each_id_stays(spark):
    rows = [(1, "one two three"), (1, "one two three"), (2, "One two three"), (3, "other"), (3, "other"), (3, "other"), (4, None), (None, "x"), (None, "x")]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "one two three"), (3, "other"), (4, None), (None, "x"), (None, "x")]


def test_signature_tree_finds_all_similar_sets():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**64, rng.integers(1, 300), dtype=np.uint64)
        sets += [np.unique(base[rng.random(len(base)) < share]) for share in (1, 0.97, 0.9, 0.8)]
    sets = [s for s in sets if len(s)]
    groups = SignatureTree(sets).connected(80)
    expected = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 80 * (len(a) + len(b) - common):
                expected = [expected[j] if x == expected[i] else x for x in expected]
    assert len({*zip(groups, expected)}) == len({*groups}) == len({*expected})


def test_personal_data(spark):
    # Invented addresses and numbers; the card and account numbers only pass their checksums.
    text = (
        "a.b+c@mail.example.com x@y @z.com é@ü.de p@q.r@s.tu 10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8; "
        "4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999. +49 12 GB82 WEST 1234 5698 7654 32 AND "
        "my phone is (030) 123 4567; 123-45-6789 passport no 123456789"
    )
    found = spark.createDataFrame([(text,), (None,), ("",), ("1" * 9000 + "@" * 3000,)], "text string")
    rows = found.select("text", personal_data.personal_spans(F.col("text")).alias("s")).select("*", personal_data.masked(F.col("text"), F.col("s")).alias("m")).collect()
    assert [(x.kind, text[x.start : x.end]) for x in rows[0].s] == [
        ("email", "a.b+c@mail.example.com"), ("email", "p@q.r"), ("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("local_phone", "(030) 123 4567"), ("document", "123456789"),
    ]
    assert [r.s for r in rows[1:]] == [[], [], []]
    assert rows[0].m.startswith("[email] x@y @z.com é@ü.de [email]@s.tu [ip] 1.2.3.256 [ip].[ip]; [card], 4111")
    assert rows[3].m == rows[3].text


def test_email_search_equals_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(random.choices("ab.@@- 1", k=random.randint(0, 25)))
        assert list(personal_data.emails(text)) == [m.span() for m in plain.finditer(text)]


def test_packed_rows_give_back_all_tokens(spark):
    texts = [None, "", "short", " ".join(prose(3000)), *(" ".join(prose(random.randint(1, 90))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = packing.packed(docs, row_tokens=128).collect()
    parts = {}
    for row in rows:
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == 128 and row.cu_seqlens[0] == 0 and row.position_resets == row.cu_seqlens[:-1]
        for at, end, segment in zip(row.cu_seqlens, row.cu_seqlens[1:], row.segments):
            parts[segment.doc_id, segment.first_token] = ids[at:end].tolist()
    encode = packing.tokenizer(packing.read_ranks(f"{__import__('os').environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")).encode_ordinary
    for i, text in enumerate(texts):
        assert sum((parts[k] for k in sorted(parts) if k[0] == i), []) == [*encode(text or ""), packing.END_OF_TEXT]
    assert len(rows) <= 1.02 * sum(map(len, parts.values())) / 128 + 1


def test_long_runs_of_blanks_have_the_same_tokens(spark):
    encoding = packing.tokenizer(packing.read_ranks(f"{__import__('os').environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"))
    for blanks in (" " * 60_000, "\n\t \u3000" * 20_000, " \n" * 40_000):
        for text in (blanks, f"a{blanks}", f"{blanks}b", f"a.{blanks}7{blanks}!", f"\x1f{blanks}\x1f"):
            assert packing.token_ids(encoding, text) == encoding.encode_ordinary(text)
    text = f"one{' ' * 5_000_000}two"
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string").withColumn("ids", F.lit("a clashing name"))
    rows = packing.packed(docs, row_tokens=1 << 20).collect()
    assert sum(s.tokens for r in rows for s in r.segments) == 2 * (5_000_002)
    assert encoding.decode(packing.token_ids(encoding, text)) == text
    assert packing.packed(docs.limit(0)).count() == 0


def test_best_fit_takes_the_fullest_row_with_room():
    sizes = [random.randint(1, 50) for _ in range(400)]
    room, expected = [], []
    for i in sorted(range(400), key=lambda i: -sizes[i]):
        fits = [r for r in room if r >= sizes[i]]
        if fits:
            room[room.index(min(fits))] -= sizes[i]
        else:
            room.append(50 - sizes[i])
    rows = packing.best_fit(sizes, 50)
    assert sorted(50 - sum(sizes[i] for i in row) for row in rows) == sorted(room)
    assert sorted(i for row in rows for i in row) == list(range(400))


def test_pieces_equal_those_of_the_library(spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    raw = sentence_pieces.read_model()
    texts = [None, "", " ", "  a", "a  b   c", " " * 40 + "x" + " " * 20, "\n\n a\n", "\tdef f(x):\n        return  x", "日本語 текст 🙂", "ha" * 900]
    texts += ["".join(random.choices("abeintho  \nsr=-.1É", k=random.randint(1, 60))) for _ in range(1500)]
    texts += ["".join(random.choices("привет на ово  ст日本中的 é🙂a", k=random.randint(1, 200))) for _ in range(500)]
    encode = sentencepiece.SentencePieceProcessor(model_proto=raw).encode
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ids, decoded = sentence_pieces.piece_columns(df)
    for row in df.select("text", ids.alias("ids"), decoded.alias("decoded")).collect():
        assert row.ids == encode(row.text or "") and row.decoded == (row.text or "")

    model = sentence_pieces.PieceModel(raw)
    joined = model.joined(np.array([ord(c) for c in "слово слово".replace(" ", sentence_pieces.BLANK)], np.uint32))
    assert not joined[4]  # no piece has a blank after a letter, so texts of all scripts are cut there

    # The same pieces as a unigram model, with scores that hardly ever tie.
    proto = sentencepiece_model_pb2.ModelProto.FromString(raw)
    proto.trainer_spec.model_type = sentence_pieces.UNIGRAM
    for i, piece in enumerate(proto.pieces):
        if piece.type == 1:
            piece.score = -8 - (i * 7919 % 32003) / 4096
    raw = proto.SerializeToString()
    encode = sentencepiece.SentencePieceProcessor(model_proto=raw).encode
    some = [t for t in texts[1:] if len(t) < 100]
    got = sentence_pieces.PieceModel(raw).encode(pa.array(some)).to_pylist()
    assert np.mean([a == encode(t) for a, t in zip(got, some)]) > 0.99


def test_classifier_on_held_out_documents(spark):
    rows, labels = [], []
    for i in range(900):
        words, kind = prose(80), i // 2 % 6
        if kind == 1:
            words = [w + random.choice(["###", "$$$"]) for w in words]
        if kind == 2:
            words[5:60:20] = ["nasty"] * 3
        rows.append((i, " ".join(words), kind not in (1, 2)))
        if i % 2:
            labels.append((i, int(kind != 1), int(kind == 2)))
    rows += [(900, None, True), (901, "", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    reviewed = spark.createDataFrame([*labels, labels[0]], "doc_id long, quality int, toxic int")
    model = quality_model.fitted(docs, reviewed)
    scored = docs.select("doc_id", "good", quality_model.quality_score(docs, model).alias("p")).where("doc_id % 2 = 0 or doc_id >= 900").collect()
    assert np.mean([(r.p >= 0.5) == r.good for r in scored]) > 0.97
    assert quality_model.without_rejected(docs, reviewed.limit(0)).count() > 0
    assert quality_model.without_rejected(docs.limit(0), reviewed).count() == 0


def test_classifier_rejects_toxic_documents_of_small_languages(spark):
    # Made-up words stand for the harsh ones; each language has ten of its own.
    rows, labels = [], []
    for i in range(2000):
        lang, toxic = ("en", "fr")[i % 5 == 0], i // 10 % 5 == 0
        words = [f"{lang}{w}" for w in prose(60)]
        if toxic:
            words[5:50:15] = [f"harsh{lang}{k}" for k in random.sample(range(10), 3)]
        rows.append((i, " ".join(words), lang, toxic))
        if i % 10 < 5:
            labels.append((i, 1, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic boolean")
    model = quality_model.fitted(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    scored = docs.where("doc_id % 10 >= 5").select("lang", "toxic", quality_model.quality_score(docs, model).alias("p")).collect()
    for lang in ("en", "fr"):
        assert np.mean([r.p < 0.5 for r in scored if r.lang == lang and r.toxic]) > 0.9
        assert np.mean([r.p >= 0.5 for r in scored if r.lang == lang and not r.toxic]) > 0.97
