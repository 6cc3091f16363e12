"""Quality filtering by weak supervision.

Each rule votes good (1) or bad (-1) on a text or abstains (0).  No rule is trusted as such:
expectation-maximisation estimates from the votes on all texts how many are good and how often
each rule is right about good and about bad ones, and each text gets the posterior probability of being good.  Texts with equal votes are alike to
the model, so it runs on the counts of vote patterns, which are at most 3 to the number of rules,
however many texts there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import written_copy

WINDOW = 5
PASSES = 8
#: How many votes the assumed accuracies are worth against those seen.
START_VOTES = 10
SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\v\f\r"
MARKS = "#*$%&|<>"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs more than once, given all windows' hashes."""

    def starts(pairs: Column) -> Column:
        again = F.filter(
            pairs,
            lambda p, k: (F.get(pairs, k - 1)["h"] == p["h"]).eqNullSafe(True)
            | (F.get(pairs, k + 1)["h"] == p["h"]).eqNullSafe(True),
        )
        return F.sort_array(F.transform(again, lambda p: p["i"]))

    def length(places: Column) -> Column:
        reach = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, x: a + x)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        _bind(_bind(ordered, starts), length)
    )


def text_measures(texts: DataFrame) -> DataFrame:
    """Counts over the whole texts of ``(id, text)``; a null text has none of anything.

    Each step is a projection of its own, so that what several counts share is computed once.
    """
    whole = texts.select("id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    trimmed = whole.withColumn("trimmed", F.btrim("text", F.lit(BLANKS)))
    parted = trimmed.select(
        "id",
        F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", SPACE)).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"),
        F.regexp_count("text", F.lit("[#*$%&]{2,}")).alias("n_noise"),
    )
    joined = parted.select(
        "id",
        "n_noise",
        F.size("words").cast("long").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashed"),
        F.array_join("words", "").alias("joined"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    size = F.size("hashed") - (WINDOW - 1)
    shifted = [F.slice("hashed", F.lit(j + 1), size).alias(str(j)) for j in range(WINDOW)]
    windows = F.when(size > 1, F.transform(F.arrays_zip(*shifted), lambda w: F.xxhash64(w)))
    reduced = joined.select(
        "id",
        "n_words",
        "n_noise",
        "n_lines",
        "n_dup_lines",
        F.length("joined").cast("long").alias("word_chars"),
        F.size(F.array_distinct("hashed")).alias("n_distinct"),
        F.coalesce(windows, F.array().cast("array<bigint>")).alias("windows"),
        F.regexp_replace("joined", f"[^{MARKS}!?]+", "").alias("marks"),
        F.regexp_replace("joined", r"\P{L}+", "").alias("letters"),
    )
    return reduced.select(
        "id",
        "n_words",
        "word_chars",
        F.length(F.regexp_replace("marks", "[!?]+", "")).cast("long").alias("n_symbols"),
        "n_dup_lines",
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        "n_lines",
        "n_distinct",
        F.length(F.regexp_replace("letters", r"[^\p{Lu}]+", "")).alias("n_upper"),
        F.length("letters").alias("n_letters"),
        "n_noise",
        F.length(F.regexp_replace("marks", r"[^|]+", "")).alias("n_cells"),
        F.length(F.regexp_replace("marks", "[^!?]+", "")).alias("n_shouts"),
    )


#: When each rule votes bad, and when it votes good; in between it abstains.  Each kind of junk is
#: known to several rules: where they agree, the model learns to trust them.
RULES = {
    "length": ("n_words < 10", "n_words >= 30"),
    "symbols": ("20 * n_symbols > word_chars", "200 * n_symbols <= word_chars"),
    "noise": ("5 * n_noise > n_words", "50 * n_noise <= n_words"),
    "letters": ("10 * n_letters < 7 * word_chars", "10 * n_letters >= 9 * word_chars"),
    "cells": ("8 * n_cells > n_words", "80 * n_cells <= n_words"),
    "repeats": ("100 * n_repeat_words > 15 * n_words", "100 * n_repeat_words <= 2 * n_words"),
    "lines": ("5 * n_dup_lines > n_lines", "50 * n_dup_lines <= n_lines"),
    "capitals": ("3 * n_upper > word_chars", "10 * n_upper <= word_chars"),
    "shouts": ("5 * n_shouts > n_words", "50 * n_shouts <= n_words"),
    "variety": ("n_words >= 30 AND 4 * n_distinct < n_words", "3 * n_distinct >= n_words"),
    "word_length": (
        "word_chars < 2 * n_words OR word_chars > 20 * n_words",
        "word_chars BETWEEN 3 * n_words AND 12 * n_words",
    ),
}


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts, and how often each rule is right about good and about bad ones."""

    good_share: float
    right_on_good: dict[str, float]
    right_on_bad: dict[str, float]

    def quality(self) -> Column:
        """The probability of being good, given the columns of votes."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule in RULES:
            good, bad = self.right_on_good[rule], self.right_on_bad[rule]
            odds = odds + F.when(F.col(rule) == 1, math.log(good / (1 - bad))).when(
                F.col(rule) == -1, math.log((1 - good) / bad)
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


#: Before any text is seen: a rule seldom blames a good text, and knows one kind of junk in five.
START = VoteModel(0.8, dict.fromkeys(RULES, 0.98), dict.fromkeys(RULES, 0.2))


def _vote(bad: str, good: str) -> Column:
    return F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).cast("byte")


def learn_votes(patterns: DataFrame) -> VoteModel:
    """Estimate the model from votes alone.

    ``patterns`` has a column of votes per rule and the number ``n`` of texts that share
    them.  Expectation-maximisation judges the texts by the model so far, then takes as a rule's
    new accuracies how often its votes agree with the judgement, on good and on bad texts.
    Abstaining says nothing.  The start counts as ``START_VOTES`` votes more, so that no accuracy
    reaches 0 or 1 and an empty table leaves the start as it is.
    """
    model, n, good = START, F.col("n"), F.col("good")
    sums = [F.sum(n).alias("texts"), F.sum(good).alias("good texts")]
    for rule in RULES:
        for name, vote in (("for", 1), ("against", -1)):
            cast = F.col(rule) == vote
            sums += [F.sum(F.when(cast, n)).alias(f"{rule} {name}"), F.sum(F.when(cast, good)).alias(f"good {rule} {name}")]

    def share(part: float, whole: float, start: float) -> float:
        return (part + START_VOTES * start) / (whole + START_VOTES)

    for _ in range(PASSES):
        found = {k: x or 0 for k, x in patterns.withColumn("good", n * model.quality()).agg(*sums).first().asDict().items()}
        on_good, on_bad = {}, {}
        for rule in RULES:
            praised, blamed = found[f"good {rule} for"], found[f"good {rule} against"]
            on_good[rule] = share(praised, praised + blamed, START.right_on_good[rule])
            caught, missed = found[f"{rule} against"] - blamed, found[f"{rule} for"] - praised
            on_bad[rule] = share(caught, caught + missed, START.right_on_bad[rule])
        model = VoteModel(share(found["good texts"], found["texts"], START.good_share), on_good, on_bad)
    return model


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for every text.

    Returns ``<id_col>``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under ten words, or over a fifth of them in repeated
    windows), ``quality`` (the posterior probability of being good) and ``kept``: not failed
    and more likely good than bad.

    A null text counts as an empty one, which fails.  Ids may be null or repeat: every row is
    judged by its own text.  An empty table gives an empty one.
    """
    measures = text_measures(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    voted = written_copy(measures.select("*", *[_vote(*rule).alias(name) for name, rule in RULES.items()]))
    patterns = written_copy(voted.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")).coalesce(1))
    quality = learn_votes(patterns).quality()
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return voted.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        quality.alias("quality"),
        (~failed & (quality >= 0.5)).alias("kept"),
    )
