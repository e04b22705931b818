"""Quality rules whose cutoffs carry a guarantee: at most a stated share of good documents is rejected in any stratum.

Each document gets a few measures. Labelled documents serve as the holdout: the number of good documents that a set of
cutoffs rejects, by any rule, is binomial, and an exact binomial test tells whether the true share is below the allowed
one. The sets are tested in a fixed order until one fails, each rejecting all that the one before does: the first rule's
cutoffs from the loosest to the strictest, then the second rule's on top of them, and so on. That needs no correction
among them; the error level is divided by the number of strata. A stratum with too few labels for a proof rejects nothing.

Everything is built-in functions, evaluated row by row within the scan; only the measures are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import stored
from meterline.session import bounded_broadcast

BLANKS = " \t\n\v\f\r"
BLANK_RUN = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_WORDS = 50
#: Largest allowed share of good documents that all rules together reject in a stratum, and the chance that any stratum exceeds it.
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05

#: A document is rejected if a measure exceeds the rule's cutoff; cutoffs to try, from the loosest to the strictest.
#: Where one rule's cutoff fails, later rules are not tried: repeats come last, since good documents have them most often.
RULES = {
    "symbol_share": [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06],
    "dup_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "capital_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "repeat_share": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
}


def once(value: Column, use) -> Column:
    """`use(value)` with `value` computed once for each row, even where `use` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def occurrences(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Windows are sorted by their whole hash, then by position. Neighbours with equal hashes are compared word by word.
    """

    def count(w: Column) -> Column:
        hashed = lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("hash"), i.alias("at"))
        windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), hashed))

        def repeated(s: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                i, j = x["at"], y["at"]
                alike = x["hash"] == y["hash"]
                return F.coalesce(alike & (w[i] == w[j]) & (w[i + 1] == w[j + 1]) & (w[i + 2] == w[j + 2]), F.lit(False))

            return F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))

        starts = F.sort_array(F.transform(once(windows, repeated), lambda x: x["at"].cast("long")))
        covered = F.aggregate(
            starts,
            F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words")),
            lambda had, x: F.struct(
                (x + 3).alias("end"), (had["words"] + x + 3 - F.greatest(had["end"], x)).alias("words")
            ),
        )
        return F.when(F.size(w) >= 3, covered["words"]).otherwise(F.lit(0).cast("long"))

    return once(words, count)


def measures(text: Column) -> dict[str, Column]:
    """Counts and shares of a text; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    stripped = F.trim(whole, F.lit(BLANKS))
    words = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, BLANK_RUN))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    return {
        "word_chars": F.char_length(F.translate(whole, BLANKS, "")).cast("long"),
        "n_symbols": occurrences(whole, SYMBOLS).cast("long"),
        "n_capitals": occurrences(whole, CAPITALS).cast("long"),
        "line_counts": once(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))),
        "word_counts": once(words, lambda x: F.struct(F.size(x).cast("long").alias("all"), repeated_words(x).alias("repeated"))),
    }


def measured(docs: DataFrame, doc_id: str, text: str, stratum: str) -> DataFrame:
    """One row of measures for each document: the counts, and the shares that the rules judge."""
    counted = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        *(column.alias(name) for name, column in measures(F.col(text)).items()),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    words, lines = F.col("word_counts"), F.col("line_counts")
    return counted.select(
        "doc_id", "stratum", words["all"].alias("n_words"), "word_chars", "n_symbols",
        (lines["all"] - lines["distinct"]).cast("long").alias("n_dup_lines"),
        words["repeated"].alias("n_repeat_words"),
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        share(words["repeated"], words["all"]).alias("repeat_share"),
        share(lines["all"] - lines["distinct"], lines["all"]).alias("dup_line_share"),
        share(F.col("n_capitals"), F.col("word_chars")).alias("capital_share"),
    )


def at_most(successes: Column, trials: Column, chance: float) -> Column:
    """P(X <= successes) for a binomial X, exactly; 1 from the mean upwards, where no test can succeed."""
    odds = F.log(F.lit(chance / (1 - chance)))
    first = trials * F.log(F.lit(1 - chance))
    total = F.aggregate(
        F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("log"), F.exp(first).alias("sum")),
        lambda had, j: once(
            had["log"] + F.log((trials - j + 1) / j) + odds,
            lambda log: F.struct(log.alias("log"), (had["sum"] + F.exp(log)).alias("sum")),
        ),
    )["sum"]
    return F.when(successes >= trials * chance, F.lit(1.0)).otherwise(total)


def safe_cutoffs(
    good: DataFrame, rules: dict[str, list[float]], max_false_rejection: float, error_level: float
) -> DataFrame:
    """The strictest proven cutoff of each stratum and rule, from the measures of documents labelled good."""
    counts, earlier = [], F.lit(False)
    for rule, cutoffs in rules.items():
        for cutoff in cutoffs:
            rejected = F.count(F.when(earlier | (F.col(rule) > cutoff), 1))
            step = F.lit(len(counts)).alias("step")
            counts.append(F.struct(step, F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), rejected.alias("rejected")))
        earlier = earlier | (F.col(rule) > min(cutoffs))
    tried = good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.array(*counts).alias("tests"))
    strata = tried.agg(F.count(F.lit(1)).alias("strata"))
    tested = tried.select("stratum", "n", F.inline("tests")).join(F.broadcast(strata))  # one row
    fails = at_most(F.col("rejected"), F.col("n"), max_false_rejection) > error_level / F.col("strata")
    looser = Window.partitionBy("stratum").orderBy("step")
    passed = tested.withColumn("failed", F.max(fails).over(looser)).where(~F.col("failed"))
    return passed.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judged(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    rules: dict[str, list[float]] = RULES,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_level: float = ERROR_LEVEL,
) -> DataFrame:
    """For each document its counts, `base_failed` (under 50 words, or over half of them in repeated windows), the rules
    it breaks (`broken_rules`) and `kept`.

    `labels` has the columns doc_id and quality (1: good). Repeated labels count once, and as good only if all are. A
    null or empty text has no words and fails the base rules. Rows without a stratum form one of their own. Repeated
    documents are judged alike. Without labels only the base rules reject.
    """
    table = stored(measured(docs, doc_id, text, stratum), "quality-measures")
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where(F.col("quality") == 1).select("doc_id")
    cutoffs = safe_cutoffs(table.join(good, "doc_id", "left_semi"), rules, max_false_rejection, error_level)
    limits = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    breaks = [F.when(F.col(rule) > F.col("limits")[rule], F.lit(rule)) for rule in rules]
    return (
        table.join(bounded_broadcast(stored(limits, "quality-cutoffs")), "stratum", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("broken_rules", F.array_compact(F.array(*breaks)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop("limits", *rules)
    )
