"""Quality filtering by weak supervision instead of a chain of must-pass rules.

Each rule looks at one trait of a text and votes good or bad, or abstains.  No
rule is trusted beforehand: expectation-maximisation estimates from the votes of
all documents how often each rule is right, and a document stays when the
posterior probability that it is good, given all its votes, is high enough."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import read_text_table, stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
MIN_POSTERIOR = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Trait, share above which a rule votes bad, share below which it votes good.
RULES: dict[str, tuple[float, float]] = {
    "symbols": (0.05, 0.01),
    "repeated_words": (0.4, 0.2),
    "repeated_lines": (0.3, 0.05),
    "capitals": (0.5, 0.2),
    "bare_words": (0.3, 0.1),
    "sameness": (0.8, 0.6),
    "other_signs": (0.25, 0.1),
    "odd_endings": (0.3, 0.1),
}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also when ``use`` refers to
    it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: str) -> Column:
    """Words inside three-word windows that occur twice or more."""
    windows = F.slice(
        F.transform(words, lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))),
        1,
        F.greatest(F.size(words) - 2, F.lit(0)),
    )

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda w, i: F.coalesce(w["h"] == F.get(ordered, i + 1)["h"], F.lit(False))
            | F.coalesce((i > 0) & (w["h"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["h"]), F.lit(False)),
        )

    def covered(starts: Column) -> Column:
        widths = F.transform(starts, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - start, F.lit(3))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)

    starts = F.sort_array(F.transform(_bound(F.sort_array(windows), repeated), lambda w: w["i"]))
    return _bound(starts, covered)


def measured(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), the base counts and the rule traits."""
    text = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "row",
        "text",
        F.filter(F.split("text", WORD_BREAK, -1), lambda word: word != "").alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    kept_only = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        kept_only(WORD_BREAK).alias("word_chars"),
        kept_only(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("words").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        kept_only(r"\P{Lu}+").alias("n_capitals"),
        F.size(F.filter("words", lambda word: ~word.rlike(r"[\p{L}\p{N}]"))).alias("n_bare"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        kept_only(r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+").alias("n_other_signs"),
        F.size(F.filter("words", lambda word: word.rlike(r"[^\p{L}\p{M}\p{N}.,;:!?)\"'”’»…]$|!!$"))).alias("n_odd_endings"),
    )
    share = lambda part, whole: F.coalesce(F.col(part) / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))
    traits = {
        "symbols": share("n_symbols", "word_chars"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "capitals": share("n_capitals", "word_chars"),
        "bare_words": share("n_bare", "n_words"),
        "other_signs": share("n_other_signs", "word_chars"),
        "odd_endings": share("n_odd_endings", "n_words"),
        "sameness": F.when(F.col("n_words") > 0, 1 - F.col("n_distinct") / F.col("n_words")).otherwise(0.0),
    }
    return counted.select("row", *COUNTS, *(value.alias(name) for name, value in traits.items()))


def votes() -> Column:
    """One digit a rule, in their order: 0 bad, 1 good, 2 abstains."""
    digit = lambda rule, bad, good: F.when(F.col(rule) > bad, "0").when(F.col(rule) < good, "1").otherwise("2")
    return F.concat(*(digit(rule, bad, good) for rule, (bad, good) in RULES.items()))


def base_failed() -> Column:
    """Too short to judge, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


class VoteModel:
    """Chance of each vote of each rule for good and for bad documents."""

    def __init__(self, patterns: dict[str, int], rounds: int = 100):
        """Expectation-maximisation over vote patterns and their document counts.

        There are at most three votes to the power of the rules, whatever the
        number of documents.  The search starts from the verdict it replaces,
        that a single bad vote fails a document.  Counts are smoothed, so a rule that
        never votes, or an empty table, gives even odds."""
        belief = {pattern: 0.1 if "0" in pattern else 0.9 for pattern in patterns}
        for _ in range(rounds):
            good = sum(n * belief[p] for p, n in patterns.items())
            total = sum(patterns.values())
            self.prior = math.log((good + 1) / (total - good + 1))
            self.weights = []
            for rule in range(len(RULES)):
                seen = {vote: [1.0, 1.0] for vote in "012"}
                for pattern, n in patterns.items():
                    seen[pattern[rule]][0] += n * belief[pattern]
                    seen[pattern[rule]][1] += n * (1 - belief[pattern])
                self.weights.append({v: math.log(g / (good + 3)) - math.log(b / (total - good + 3)) for v, (g, b) in seen.items()})
            before, belief = belief, {p: self.posterior(p) for p in patterns}
            if all(abs(belief[p] - before[p]) < 1e-6 for p in patterns):
                break

    def posterior(self, pattern: str) -> float:
        odds = self.prior + sum(weights[vote] for weights, vote in zip(self.weights, pattern))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

    def column(self, pattern: Column) -> Column:
        """The posterior as a Spark expression over a column of vote patterns."""
        odds = F.lit(self.prior)
        for rule, weights in enumerate(self.weights):
            vote = F.substring(pattern, rule + 1, 1)
            odds += F.when(vote == "0", weights["0"]).when(vote == "1", weights["1"]).otherwise(weights["2"])
        return 1 / (1 + F.exp(-odds))


def fit_votes(judged: DataFrame) -> VoteModel:
    """The vote model of ``judged`` (a ``votes`` column), from all its rows."""
    return VoteModel({row.votes: row["count"] for row in judged.groupBy("votes").count().collect()})


def quality_verdicts(docs: DataFrame, min_posterior: float = MIN_POSTERIOR) -> DataFrame:
    """``doc_id``, the base counts, ``base_failed``, ``kept`` and ``posterior``.

    Words are runs of characters other than ASCII white space; a null text has
    none.  One row for every row of ``docs``, repeated and null ids included;
    columns other than ``doc_id`` and ``text`` are ignored."""
    counts = measured(docs.select("doc_id", "text")).select("row.doc_id", *COUNTS, votes().alias("votes"))
    counts = stored(counts, "quality")
    posterior = fit_votes(counts).column(F.col("votes"))
    judged = counts.withColumn("base_failed", base_failed()).withColumn("posterior", posterior)
    kept = ~F.col("base_failed") & (F.col("posterior") >= min_posterior)
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "posterior", "votes")


def keep_good_documents(docs: DataFrame, min_posterior: float = MIN_POSTERIOR) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, unchanged.

    The measured rows are stored: the votes are counted and the rows filtered
    from there, and the texts are measured once."""
    judged = stored(measured(docs).select("row", "n_words", "n_repeat_words", votes().alias("votes")), "quality")
    posterior = fit_votes(judged).column(F.col("votes"))
    return judged.where(~base_failed() & (posterior >= min_posterior)).select("row.*")


def run_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return quality_verdicts(read_text_table(spark, tables_dir, "documents"))
