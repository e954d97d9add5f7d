"""Document quality from many weak rules.

Each rule looks at one trait of a text and votes good, bad or not at all. How
far each rule can be trusted is learnt without labels: expectation-maximisation
finds how each rule votes on good and on bad documents, and the share of good ones,
that best explain which votes occur together. A document is kept when it is more likely good than bad,
so one odd trait doesn't cost a document that the other rules speak for.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriquote.llm.staging import stage

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
_OTHER_SPACE = "\t\n\x0b\x0c\r"


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""
    places = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.transform(F.array(places), lambda s: F.filter(
        F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
        lambda x: x.isNotNull()))[0]
    starts = F.sort_array(F.array_distinct(F.flatten(twins)))
    steps = F.transform(F.array(starts), lambda s: F.zip_with(
        s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))))[0]
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)


def text_traits(documents: DataFrame) -> DataFrame:
    """doc_id and the counted traits of each whole text; a null text has no words."""
    def pairwise(hashes: str, gap: int) -> Column:
        a, n = F.col(hashes), F.size(hashes)
        return F.when(n > gap, F.zip_with(F.slice(a, 1, F.greatest(n - gap, F.lit(0))), F.slice(a, gap + 1, n),
                                          lambda x, y: F.xxhash64(x, y))).otherwise(F.array().cast("array<long>"))

    text = F.coalesce("text", F.lit(""))
    flat = F.translate(text, _OTHER_SPACE, " " * len(_OTHER_SPACE))
    with_word = F.filter(F.split("t", "\n"), lambda line: F.btrim(line, F.lit(" " + _OTHER_SPACE)) != "")
    df = documents.select("doc_id", text.alias("t"), flat.alias("flat"))
    df = df.select("doc_id", "t", "flat", F.array_remove(F.split("flat", " "), "").alias("words"),
                   with_word.alias("lines"))
    df = df.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.replace("flat", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("flat", F.lit(f"{SYMBOLS}( |$)")).cast("long").alias("n_marked_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("t", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("t", F.lit("!")).cast("long").alias("n_exclaimed"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h1"))
    df = df.withColumn("n_stutters", F.size(F.filter(F.zip_with("h1", F.slice("h1", 2, F.greatest(F.size("h1"), F.lit(1))),
                                                                lambda a, b: a == b), lambda same: same)).cast("long"))
    for size in (1, 2, 4):
        df = df.withColumn(f"h{2 * size}", pairwise(f"h{size}", size))
    return df.withColumn("n_repeat_words", F.when(
        F.size(F.array_distinct("h8")) < F.size("h8"), _repeat_words(F.col("h8"))).otherwise(F.lit(0).cast("long"))) \
        .drop("h1", "h2", "h4", "h8")


def _vote(value: Column, good: float, bad: float) -> Column:
    """1 up to ``good``, -1 from ``bad`` on, 0 between; 0 without a value."""
    return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)


def _per(count: str, base: str) -> Column:
    return F.when(F.col(base) > 0, F.col(count) / F.col(base))


def default_rules() -> dict[str, Column]:
    """Votes over the columns of ``text_traits``."""
    word_length = _per("word_chars", "n_words")
    return {
        "few_symbols": _vote(_per("n_symbols", "n_words"), 0.02, 0.25),
        "plain_words": _vote(_per("n_marked_words", "n_words"), 0.02, 0.2),
        "few_repeated_lines": _vote(_per("n_dup_lines", "n_lines"), 0.1, 0.3),
        "few_repeated_words": _vote(_per("n_repeat_words", "n_words"), 0.1, 0.3),
        "usual_word_length": F.when(word_length.between(3, 10), 1).when((word_length < 2) | (word_length > 15), -1).otherwise(0),
        "few_capitals": _vote(_per("n_capitals", "word_chars"), 0.1, 0.3),
        "calm": _vote(_per("n_exclaimed", "n_words"), 0.05, 0.3),
        "few_stutters": _vote(_per("n_stutters", "n_words"), 0.05, 0.3),
        "long_enough": F.when(F.col("n_words") >= 50, 1).when(F.col("n_words") < 20, -1).otherwise(0),
    }


@dataclass(frozen=True)
class RuleModel:
    """Log odds that a document is good: at the start, and what each vote (-1, 0, 1) of a rule adds."""

    start: float
    gain: list[dict[int, float]]

    def chance(self, votes: tuple[int, ...]) -> float:
        odds = self.start + sum(gain[vote] for gain, vote in zip(self.gain, votes))
        return 1 / (1 + math.exp(-odds))


def fit_rules(patterns: Mapping[tuple[int, ...], int], trust: float = 0.9, rounds: int = 200) -> RuleModel:
    """Learn from counted vote patterns how each rule votes on good and on bad documents.

    At first a vote is believed with ``trust`` if it says bad and hardly if it
    says good. Each round then weighs the documents by the current belief and
    counts anew.
    """
    width = len(next(iter(patterns), ()))
    belief = math.log(trust / (1 - trust))
    model = RuleModel(belief, [{-1: -2 * belief, 0: 0.0, 1: belief / 10} for _ in range(width)])
    for _ in range(rounds):
        good_total = bad_total = 1.0
        good = [{-1: 1 - trust, 0: 1.0, 1: trust} for _ in range(width)]
        bad = [{-1: trust, 0: 1.0, 1: 1 - trust} for _ in range(width)]
        for votes, count in patterns.items():
            p = model.chance(votes)
            good_total += count * p
            bad_total += count * (1 - p)
            for j, vote in enumerate(votes):
                good[j][vote] += count * p
                bad[j][vote] += count * (1 - p)
        model = RuleModel(math.log(good_total / bad_total), [
            {0: 0.0} | {v: math.log(g[v] / (g[-1] + g[1]) * (b[-1] + b[1]) / b[v]) for v in (-1, 1)}
            for g, b in zip(good, bad)])
    return model


def judge_documents(documents: DataFrame, rules: Mapping[str, Column] | None = None,
                    min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Traits, votes and verdict of each document.

    A text of fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` % of them in repeated 8-word windows, fails outright
    (``base_failed``). Of the others, those are ``kept`` whose ``quality``, the
    chance to be good, is at least a half. Null and empty texts fail. Needs
    doc_id and text; other columns are ignored.
    """
    rules = dict(rules or default_rules())
    traits = stage(text_traits(documents).withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
        .withColumns({name: vote.cast("int") for name, vote in rules.items()}), "traits")
    # At most 3^rules patterns, whatever the number of documents.
    patterns = {tuple(row[:-1]): row[-1] for row in traits.where("not base_failed").groupBy(*rules).count().collect()}
    model = fit_rules(patterns)
    odds = F.lit(model.start)
    for name, gain in zip(rules, model.gain):
        odds = odds + F.when(F.col(name) < 0, gain[-1]).when(F.col(name) > 0, gain[1]).otherwise(gain[0])
    return traits.withColumn("quality", 1 / (1 + F.exp(-odds))) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def keep_good_documents(documents: DataFrame, **parameters) -> DataFrame:
    """The documents that ``judge_documents`` keeps."""
    kept = judge_documents(documents, **parameters).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")
