"""Document quality from rules that vote or abstain, weighed by expectation-maximisation.

Each rule looks at one measure of a text and votes for good, for bad, or not at
all. How often each rule is right is unknown, but follows from how the rules
agree: expectation-maximisation alternates between the probability that each
pattern of votes comes from a good text and the votes expected of good and bad
texts. A document is kept on that probability, not on passing every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusdepth.llm.measures import with_measures
from locusdepth.llm.voting import weigh

#: name: (measure, divided by, votes good up to, votes bad above); in between it abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.1),
    "marks": ("n_marks", "n_words", 0.02, 0.1),
    "punctuation": ("n_punctuation", "word_chars", 0.07, 0.1),
    "capitals": ("n_capitals", "n_letters", 0.1, 0.3),
    "repeated words": ("n_repeat_words", "n_words", 0.1, 0.4),
    "repeated lines": ("n_dup_lines", "n_lines", 0.05, 0.3),
    "long words": ("word_chars", "n_words", 9.0, 12.0),
}
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def base_failed(measures: Column) -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return ((measures["n_words"] < MIN_WORDS)
            | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"]))


def votes(measures: Column) -> Column:
    """One character a rule: g for good, b for bad, - for no vote (also when there is nothing to measure)."""
    def vote(of: str, by: str, good: float, bad: float) -> Column:
        share = F.try_divide(measures[of], measures[by])
        return F.when(share <= good, "g").when(share > bad, "b").otherwise("-")
    return F.concat(*(vote(*rule) for rule in RULES.values()))


def judged(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, least: float = 0.5) -> DataFrame:
    """The ``keep`` columns of ``docs`` (all by default) with ``measures``, ``quality`` and ``kept``.

    ``quality`` is the probability that the text is good, and ``kept`` holds when it
    is at least ``least`` and the text is neither short nor mostly repetition. The
    texts are measured twice, once to weigh the rules and once to judge, so that no
    text is shuffled or stored. Null and empty texts are never kept. Columns of
    ``docs`` with the names of the three new ones are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("votes", "quality", "kept")]
    counted = with_measures(docs, text_col, keep=[]).groupBy(votes(F.col("measures")).alias("votes")).count()
    weighed = weigh({r["votes"]: r["count"] for r in counted.collect()})
    table = docs.sparkSession.createDataFrame(list(weighed.items()), "votes string, quality double")
    measured = with_measures(docs, text_col, keep).withColumn("votes", votes(F.col("measures")))
    return (measured.join(F.broadcast(table), "votes", "left").drop("votes")
            .withColumn("kept", (F.col("quality") >= least) & ~base_failed(F.col("measures"))))
