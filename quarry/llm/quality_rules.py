"""Quality filtering by rules that vote or abstain, instead of rules that must all pass.

Each rule looks at a text's measures and votes good, bad or not at all. Nothing tells how far a
rule can be trusted, so expectation-maximisation estimates each one's accuracy from how the rules
agree. The votes, weighted by accuracy, give each text a probability of being good. Measures, votes and probabilities are Spark expressions; the
driver only sees how often each combination of votes occurs, at most 3 to the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import carrying, stored, without

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_capital_words", "n_marks", "n_stops"]


def _count(text: Column, characters: str) -> Column:
    rest = text
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return F.char_length(text) - F.char_length(rest)


@carrying("text")
def measured(docs: DataFrame) -> DataFrame:
    """Add the measures of each whole text, as bigint; NULL texts have no words.

    ``n_repeat_words`` counts the words inside runs of five words that occur at least twice in the
    text, the first occurrence included; ``n_dup_lines`` the lines with a word that equal an
    earlier line. Columns of the added names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = text
    for space in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    lines = F.filter(F.split("whole", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    run = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                      lambda i: F.xxhash64(*(F.get("words", i + j) for j in range(WINDOW))))
    docs = (docs.withColumn("whole", text).withColumn("words", F.array_remove(F.split(spaced, " "), ""))
            .withColumn("lines", lines)
            .withColumn("runs", F.when(F.size("words") >= WINDOW, run)))
    # Runs in order of their hash, only for the texts that repeat one.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    docs = docs.withColumn("ranked", F.when(repeats, F.array_sort(F.transform(
        "runs", lambda run, i: F.struct(run.alias("run"), i.alias("i"))))))
    same = lambda x, j: F.coalesce(x["run"] == F.get("ranked", j)["run"], F.lit(False))
    twice = F.transform(F.filter("ranked", lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])
    covered = F.aggregate(
        F.array_sort(twice),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, i: F.struct((done["words"] + i + WINDOW - F.greatest(i, done["end"])).alias("words"),
                                 (i + WINDOW).alias("end")),
        lambda done: done["words"])
    found = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.replace(spaced, F.lit(" "), F.lit(""))),
        "n_symbols": _count(F.col("whole"), SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("lines"),
        "n_capital_words": F.size(F.filter("words", lambda w: (F.upper(w) == w) & (F.lower(w) != w)
                                           & (F.char_length(w) > 1))),
        "n_marks": _count(F.col("whole"), "!?"),
        "n_stops": _count(F.col("whole"), ".,;:"),
    }
    return docs.select("*", *(value.cast("bigint").alias(name) for name, value in found.items())).drop(
        "whole", "words", "lines", "runs", "ranked")


def rule_votes() -> dict[str, Column]:
    """Votes over the measures: 1 for good, -1 for bad, 0 where the rule abstains. Texts
    under ten words are too short for any of them."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    tidy = ((F.col("n_stops") / words).between(0.02, 0.3) & (F.col("n_symbols") < 0.05 * words)
            & (F.col("n_capital_words") < 0.1 * words) & (F.col("n_marks") < 0.1 * words))
    votes = {
        "tidy": F.when(tidy, 1),
        "symbols": F.when(F.col("n_symbols") > 0.15 * words, -1),
        "repeats": F.when(F.col("n_repeat_words") > 0.2 * words, -1),
        "lines": F.when((F.col("n_lines") >= 4) & (F.col("n_dup_lines") > 0.5 * F.col("n_lines")), -1),
        "capitals": F.when(F.col("n_capital_words") > 0.3 * words, -1),
        "marks": F.when(F.col("n_marks") > 0.3 * words, -1),
        "word_length": F.when(~(F.col("word_chars") / words).between(2, 20), -1),
        "stops": F.when((F.col("n_stops") == 0) & (words > 200), -1),
    }
    return {f"vote_{name}": F.when(F.col("n_words") < 10, 0).otherwise(F.coalesce(vote, F.lit(0)))
            for name, vote in votes.items()}


def estimate_rules(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50,
                   trust: float = 0.9, belief: float = 10.0) -> list[float]:
    """The accuracy of each rule's votes by expectation-maximisation over (votes, texts with them).

    It starts from the assumption that votes are right with probability ``trust``, which also
    counts like ``belief`` further votes, so a rule that no other ever meets keeps that value.
    """
    rules = range(len(patterns[0][0]) if patterns else 0)
    accuracy = [trust for _ in rules]
    for _ in range(rounds):
        good = [good_probability(votes, accuracy) for votes, _ in patterns]
        for rule in rules:
            voted = [(n, p if votes[rule] > 0 else 1 - p) for (votes, n), p in zip(patterns, good) if votes[rule]]
            accuracy[rule] = (sum(n * p for n, p in voted) + belief * trust) / (sum(n for n, _ in voted) + belief)
    return accuracy


def good_probability(votes: tuple[int, ...], accuracy: list[float]) -> float:
    """Probability of a good text from its votes, both kinds being equally likely without any."""
    return 1 / (1 + math.exp(-sum(vote * math.log(a / (1 - a)) for vote, a in zip(votes, accuracy))))


def judged(docs: DataFrame) -> DataFrame:
    """Add the measures, each rule's vote and ``good_probability``. Every column but the text stays.

    The measures are taken once and stored, since both the estimate and the result need them.
    """
    votes = rule_votes()
    docs = without(measured(docs).drop("text"), *votes, "good_probability")
    docs = stored(docs.select("*", *(vote.cast("int").alias(name) for name, vote in votes.items())), "votes")
    patterns = [(tuple(row[:-1]), row[-1]) for row in docs.groupBy(*votes).count().collect()]
    odds = F.lit(0.0)
    for name, accuracy in zip(votes, estimate_rules(sorted(patterns))):
        odds += F.col(name) * math.log(accuracy / (1 - accuracy))
    return docs.withColumn("good_probability", 1 / (1 + F.exp(-odds)))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the voting rules keep. Texts under ten words, and those of which more
    than a fifth repeats, never stay."""
    docs = judged(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return docs.select("doc_id", *MEASURES[:5], failed.alias("base_failed"),
                       (~failed & (F.col("good_probability") >= 0.5)).alias("kept"), "good_probability")
