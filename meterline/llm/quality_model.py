"""A quality classifier from weak labels.

Heuristic labellers (many symbols, capitals or repetitions, harsh words, reviewers' labels where they exist) vote on a
bounded sample of documents, and may abstain. Expectation-maximisation estimates how often each is right about good
documents and about each kind of bad ones, without knowing which are which. The posterior labels then train a linear scorer over hashed words
and binned shares, which judges every document by its whole text.

Harsh words are found for each language by itself. How much they tell together is learnt from all languages at once, so
that languages with few reviewed documents are judged as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import ALPHANUMERIC, SPACED, pieces, shingles_of, words_of

#: Documents that the model is fitted on at most, labelled ones first.
SAMPLE_DOCS = 10_000
BUCKETS = 1 << 21
#: Sampled documents that must hold a feature before it gets a weight, and how many standard deviations its number of
#: bad documents must lie off the mean: words that happen to be in few documents would only be learnt by heart.
LEAST_DOCS, LEAST_DEVIATION = 8, 6
KEEP_FROM = 0.5
#: A harsh word is in so many toxic documents of a language at least, and so many times as common there as in others.
#: A document counts as harsh if the product of these ratios over its harsh words reaches HARSH_TEXT.
LEAST_TOXIC, HARSH_WORD, HARSH_TEXT = 4, 20, 200

#: Shares of a text, in bins. A labeller calls a document bad if its share exceeds the limit.
SHARES = {"symbols": 0.05, "capitals": 0.4, "repeated": 0.25}
BIN_EDGES = np.array([0.002, 0.01, 0.03, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7])
BINS = len(BIN_EDGES) + 1

SYMBOL_BYTES = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>~^_=\\{}[]@!", np.uint8))
CAPITAL_BYTES = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))

ABSTAIN, BAD, GOOD = -1, 0, 1


def features(texts: pa.Array):
    """For each piece of a batch: rows and feature numbers of its texts (words may repeat), and their shares.

    Feature numbers below BINS * len(SHARES) stand for the bins, the others for hashed words.
    """
    for piece in pieces(texts, lower=False):
        data, offsets = piece.data, piece.offsets
        sums = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks[data])])[offsets])
        written = np.maximum(sums(SPACED), 1)
        piece.data = np.where(CAPITAL_BYTES[data], data + 32, data).astype(np.uint8)
        words = words_of(piece, ALPHANUMERIC)
        windows, bounds = shingles_of(words, 3)
        distinct = np.array([len(np.unique(windows[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
        repeated = 1 - distinct / np.maximum(np.diff(bounds), 1)
        repeated[np.diff(bounds) == 0] = 0
        shares = np.stack([sums(SYMBOL_BYTES) / written, sums(CAPITAL_BYTES) / written, repeated], axis=1)
        bins = np.searchsorted(BIN_EDGES, shares) + np.arange(len(SHARES)) * BINS
        hashed = BINS * len(SHARES) + (words.hashes % np.uint64(BUCKETS - BINS * len(SHARES))).astype(np.int64)
        rows = np.concatenate([np.repeat(np.arange(len(piece)), len(SHARES)), np.repeat(np.arange(len(piece)), words.counts)])
        yield rows, np.concatenate([bins.ravel(), hashed]), shares


def described(texts: pa.Array) -> pa.Array:
    """The distinct features and the shares of each text."""
    found = []
    for rows, numbers, shares in features(texts):
        keys = np.unique(rows * BUCKETS + numbers)
        bounds = np.searchsorted(keys, np.arange(len(shares) + 1) * BUCKETS)
        for i, own in enumerate(shares):
            found.append({"features": keys[bounds[i] : bounds[i + 1]] % BUCKETS, "shares": own})
    return pa.array(found, pa.struct([("features", pa.list_(pa.int32())), ("shares", pa.list_(pa.float64()))]))


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    #: For each labeller how often it calls good documents good, and those that each labeller objects to.
    votes: pd.DataFrame

    def scores(self, texts: pa.Array) -> pa.Array:
        """The chance that each text is good."""
        scores = []
        for rows, numbers, shares in features(texts):
            counts = self.weights[numbers] != 0
            keys = np.unique(rows[counts] * BUCKETS + numbers[counts])
            total = np.bincount(keys // BUCKETS, self.weights[keys % BUCKETS], minlength=len(shares))
            scores.append(1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50))))
        return pa.array(np.concatenate([np.empty(0), *scores]), pa.float64())


def harsh_words(rows: np.ndarray, numbers: np.ndarray, toxic: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """For each feature the decimal logarithm of how many times as common it is in toxic documents; 0 if it is not harsh.

    `toxic` is 1, 0 or NaN, and only reviewed documents count. Toxic documents are compared with others of their own
    language, since each language is a small share of all. A word that is harsh in several languages has its highest ratio.
    """
    harsh = np.zeros(BUCKETS, dtype=np.float32)
    for own in np.unique(lang[toxic == 1]):
        bad, fine = (toxic == 1) & (lang == own), (toxic == 0) & (lang == own)
        yes, no = (np.bincount(numbers[kind[rows]], minlength=BUCKETS) for kind in (bad, fine))
        ratio = yes / bad.sum() * fine.sum() / (no + 1)
        found = np.flatnonzero((yes >= LEAST_TOXIC) & (ratio > HARSH_WORD))
        harsh[found] = np.maximum(harsh[found], np.log10(ratio[found]))
    harsh[: BINS * len(SHARES)] = 0
    return harsh


def all_votes(sample: pd.DataFrame, harshness: np.ndarray) -> pd.DataFrame:
    """One column for each labeller: BAD, GOOD or ABSTAIN. `harshness` is the sum over each document's harsh words."""
    shares = np.stack([*sample["shares"], np.empty(len(SHARES))])[:-1]
    votes = {name: np.where(shares[:, i] > limit, BAD, GOOD) for i, (name, limit) in enumerate(SHARES.items())}
    toxic, quality = sample["toxic"].to_numpy(float), sample["quality"].to_numpy(float)
    votes["harsh words"] = np.where(harshness >= np.log10(HARSH_TEXT), BAD, GOOD)
    reviewed = np.where((quality == 0) | (toxic == 1), BAD, GOOD)
    votes["reviewers"] = np.where(np.isnan(quality) & np.isnan(toxic), ABSTAIN, reviewed)
    return pd.DataFrame(votes)


def posterior(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each document is good, and each labeller's chance to call a document of each kind good.

    The first kind is good documents, and there is one kind of bad ones for each labeller, since documents are bad in
    different ways that others don't see. Labellers are independent given the kind. A document starts as the kind of
    the first labeller that objects, or as good.
    """
    voted, agrees, objects = votes != ABSTAIN, votes == GOOD, votes == BAD
    kinds = np.where(objects.any(axis=1), 1 + objects.argmax(axis=1), 0)
    weight = np.eye(votes.shape[1] + 1)[kinds].T
    for _ in range(rounds):
        says_good = (weight @ agrees + 0.01) / (weight @ voted + 0.02)
        logs = np.log(says_good) @ agrees.T + np.log(1 - says_good) @ objects.T + np.log(weight.mean(axis=1) + 1e-9)[:, None]
        weight = np.exp(logs - logs.max(axis=0))
        weight /= weight.sum(axis=0)
    return weight[0], says_good


def telling(rows: np.ndarray, numbers: np.ndarray, target: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which features are held by clearly more or fewer bad documents than chance gives, among the marked documents."""
    numbers, rows, mean = numbers[among[rows]], rows[among[rows]], target[among].mean() if among.any() else 0
    held = np.bincount(numbers, minlength=BUCKETS)
    off = np.abs(np.bincount(numbers, target[rows], minlength=BUCKETS) - held * mean)
    return (held >= LEAST_DOCS) & (off >= LEAST_DEVIATION * np.sqrt(held * mean * (1 - mean)))


def linear_scorer(
    rows: np.ndarray, numbers: np.ndarray, target: np.ndarray, reviewed: np.ndarray, harsh: np.ndarray, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Logistic regression on binary features by gradient steps of their own size (Adagrad).

    Features get a weight of their own if they tell among the reviewed documents, where no bad one passes for good, or
    among all. Harsh words also share one weight, times their entry in `harsh`.
    """
    harshness = np.bincount(rows, harsh[numbers], minlength=len(target))
    kept = telling(rows, numbers, target, reviewed) | telling(rows, numbers, target, np.ones(len(target), bool))
    rows, numbers = rows[kept[numbers]], numbers[kept[numbers]]
    used, columns = np.unique(numbers, return_inverse=True)
    weights, bias, shared = np.zeros(len(used)), 0.0, 0.0
    seen, seen_bias, seen_shared = np.full(len(used), 1e-8), 1e-8, 1e-8
    for _ in range(steps):
        total = np.bincount(rows, weights[columns], minlength=len(target)) + shared * harshness + bias
        error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - target) / len(target)
        slope = np.bincount(columns, error[rows], minlength=len(used)) + 1e-5 * weights
        slope_shared = error @ harshness + 1e-5 * shared
        seen, seen_bias, seen_shared = seen + slope**2, seen_bias + error.sum() ** 2, seen_shared + slope_shared**2
        weights -= 0.5 * slope / np.sqrt(seen)
        bias -= 0.5 * error.sum() / np.sqrt(seen_bias)
        shared -= 0.5 * slope_shared / np.sqrt(seen_shared)
    spread = (shared * harsh).astype(np.float32)
    spread[used] += weights
    return spread, float(bias)


def trained(sample: pd.DataFrame) -> Model:
    """A model from sampled documents: their features and shares, language, and reviewers' labels where they exist."""
    if sample.empty:
        return Model(np.zeros(BUCKETS), 1.0, pd.DataFrame())
    rows = np.repeat(np.arange(len(sample)), sample["features"].map(len).to_numpy(int))
    numbers = np.concatenate([*sample["features"]]).astype(np.int64)
    harsh = harsh_words(rows, numbers, sample["toxic"].to_numpy(float), sample["lang"].to_numpy(str))
    votes = all_votes(sample, np.bincount(rows, harsh[numbers], minlength=len(sample)))
    good, says_good = posterior(votes.to_numpy())
    weights, bias = linear_scorer(rows, numbers, good, votes["reviewers"].to_numpy() != ABSTAIN, harsh)
    return Model(weights, bias, pd.DataFrame(says_good.T, votes.columns, ["good", *votes.columns]))


def fitted(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_docs: int = SAMPLE_DOCS, lang: str = "lang"
) -> Model:
    """A model from at most `sample_docs` documents: those with reviewers' labels (doc_id, quality, toxic) first.

    Repeated labels count once, with the worst verdict. Without labels the heuristics vote alone. Documents without a
    language, or without that column, count as one language.
    """
    reviewed = labels.groupBy(F.col("doc_id").alias("__id")).agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    language = F.coalesce(F.col(lang).cast("string"), F.lit("")) if lang in docs.columns else F.lit("")
    named = docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("text"), language.alias("lang"))
    chosen = named.select("__id").distinct().join(reviewed, "__id", "left").orderBy(F.isnull("quality"), F.xxhash64("__id"))
    sample = named.join(F.broadcast(chosen.limit(sample_docs)), "__id")  # at most sample_docs rows
    udf = F.arrow_udf(described, "features array<int>, shares array<double>")
    return trained(sample.select("quality", "toxic", "lang", udf("text").alias("d")).select("quality", "toxic", "lang", "d.*").toPandas())


def quality_score(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """A column with the chance that each document is good. Null and empty texts are judged like a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return F.arrow_udf(lambda texts: shared.value.scores(texts), "double")(F.col(text))


def without_rejected(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that the classifier keeps, with their own columns."""
    return docs.where(quality_score(docs, fitted(docs, labels, doc_id, text), text) >= keep_from)
