"""Personal data and credentials in text, with positions, by expressions alone.

E-mail and IP addresses, card and phone numbers have fixed patterns. Credentials
have none: any long run of letters and digits may be one. Four labelers vote on
such runs or abstain: the run's form, a list of telling words before it, the
punctuation before it, and how often letters and digits alternate. Expectation-
maximisation over the vote patterns estimates how reliable each is, and the
resulting probabilities train the final classifier, a naive Bayes over simple
features that also decides on runs no labeler votes on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusdepth.llm.store import written
from locusdepth.llm.voting import weigh

# Possessive quantifiers and the look-behind leave the matches as they are and keep the search linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
KINDS = ("email", "ip", "card", "phone")
RUN = r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{16,}+"

#: Words that announce a credential, and words that announce a harmless identifier.
TELLING = ("token", "key", "secret", "password", "passwd", "pwd", "auth", "bearer", "credential")
HARMLESS = ("commit", "sha", "md5", "hash", "checksum", "version", "isbn", "file", "http", "uuid")
BEFORE = 24

_SPANS = "array<struct<start:int,end:int,text:string>>"


def matches(text: Column, pattern: str) -> Column:
    """(start, end, text) of a pattern's matches from left to right, in code points, end exclusive.

    The text between matches comes from splitting at the same pattern, so the
    lengths of gaps and matches add up to the positions.
    """
    gaps = F.split(text, pattern, -1)
    pairs = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda found, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), found.alias("text")))

    def put(held: Column, pair: Column) -> Column:
        start = held["at"] + pair["gap"]
        end = start + F.length(pair["text"])
        return F.struct(end.alias("at"), F.concat(held["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["text"].alias("text")))).alias("found"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))
    return F.aggregate(pairs, none, put, lambda held: held["found"])


def _only_if(there: Column, found: Column) -> Column:
    return F.when(there, found).otherwise(F.array().cast(_SPANS))


def base_spans(text: Column) -> dict[str, Column]:
    """Matches of the four fixed kinds that pass their checks."""
    digits = lambda s: F.length(F.regexp_replace(s["text"], "[^0-9]", ""))
    return {
        "email": _only_if(text.contains("@"), matches(text, EMAIL)),
        "ip": F.filter(_only_if(text.rlike(r"[0-9]\.[0-9]"), matches(text, IP)),
                       lambda s: s["text"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
        "card": F.filter(_only_if(text.rlike("[0-9]"), matches(text, CARD)),
                         lambda s: (digits(s) <= 19) & F.call_function("luhn_check", F.regexp_replace(s["text"], "[^0-9]", ""))),
        "phone": F.filter(_only_if(text.contains("+"), matches(text, PHONE)), lambda s: digits(s).between(9, 15)),
    }


def _judge_run(text: Column, run: Column) -> Column:
    """(start, end, votes, features) of a run that may be a credential."""
    word = run["text"]
    before = F.lower(F.substring(text, F.greatest(run["start"] - BEFORE, F.lit(0)) + 1, F.least(run["start"], F.lit(BEFORE))))
    switches = F.length(F.regexp_replace(word, "[0-9]+|[^0-9]+", "x"))
    hexadecimal = word.rlike("^[0-9a-fA-F]+$")
    listed = lambda words: before.rlike("(?:" + "|".join(words) + ")[^a-z]*$")
    votes = (
        F.when((F.length(word) >= 24) & word.rlike("^[A-Za-z0-9+/_]+=*$"), "g").when(word.rlike("[-_/][A-Za-z]+[-_/]"), "b"),
        F.when(listed(TELLING), "g").when(listed(HARMLESS), "b"),
        F.when(before.rlike("[=:] *[\"']?$"), "g").when(before.rlike("[./#?&]$"), "b"),
        F.when(switches >= 6, "g").when(switches <= 2, "b"))
    features = F.array(
        F.concat(F.lit("length "), F.least(F.floor(F.length(word) / 8), F.lit(8)).cast("string")),
        F.concat(F.lit("switches "), F.least(F.floor(switches / 3), F.lit(5)).cast("string")),
        F.concat(F.lit("hexadecimal "), hexadecimal.cast("string")),
        F.concat(F.lit("divided "), word.rlike("[-_/]").cast("string")),
        F.when(before.rlike("[\"'=:]$"), "after a mark").when(before.rlike("[a-z]$"), "after a letter").otherwise("after a gap"))
    return F.struct(run["start"].alias("start"), run["end"].alias("end"),
                    F.concat(*(F.coalesce(v, F.lit("-")) for v in votes)).alias("votes"), features.alias("features"))


def _train(runs: DataFrame) -> dict[str, float]:
    """Log-odds of each feature, and under ``""`` of the whole, from rows of (votes, features).

    Only vote patterns (81 at most) and features (about 20) reach the driver.
    """
    patterns = weigh({r["votes"]: r["count"] for r in runs.groupBy("votes").count().collect()})
    if not patterns:
        return {"": -1.0}
    table = runs.sparkSession.createDataFrame(list(patterns.items()), "votes string, chance double")
    seen = (runs.join(F.broadcast(table), "votes").select("chance", F.explode(F.concat(F.array(F.lit("")), "features")).alias("feature"))
            .groupBy("feature").agg(F.sum("chance").alias("yes"), F.sum(1 - F.col("chance")).alias("no"))).collect()
    yes, no = next((r["yes"] + 1, r["no"] + 1) for r in seen if not r["feature"])
    return {r["feature"]: math.log((r["yes"] + 0.5) / (r["no"] + 0.5)) - (math.log(yes / no) if r["feature"] else 0)
            for r in seen}


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, email, ip, card, phone, secret) of every row: arrays of (start, end), in code points.

    A null text has none. The texts are read once; what is found in them, without
    the matched text, is kept in the shared folder while the classifier is trained.
    Runs that overlap a fixed kind are not taken for credentials.
    """
    text = F.col("text")
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = named.select("id", "text", *(c.alias(k) for k, c in base_spans(text).items()),
                         _only_if(text.rlike("[0-9]"), matches(text, RUN)).alias("runs"))
    free = lambda run: ~F.exists(F.concat(*KINDS), lambda s: (s["start"] < run["end"]) & (run["start"] < s["end"]))
    mixed = lambda run: run["text"].rlike("[0-9]") & run["text"].rlike("[A-Za-z]") & free(run)
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    scanned = written(found.select(
        "id", *(F.transform(k, place).alias(k) for k in KINDS),
        F.transform(F.filter("runs", mixed), lambda run: _judge_run(text, run)).alias("runs")), "scanned")
    odds = _train(scanned.select(F.explode("runs").alias("run")).select("run.votes", "run.features"))
    weights = F.create_map(*(F.lit(x) for pair in odds.items() for x in pair))
    score = lambda run: F.aggregate(run["features"], F.lit(odds[""]),
                                    lambda total, feature: total + F.coalesce(weights[feature], F.lit(0.0)))
    return scanned.select(F.col("id").alias(id_col), *KINDS,
                          F.transform(F.filter("runs", lambda run: score(run) > 0), place).alias("secret"))


def listed_spans(*kinds: str) -> Column:
    """``kind:start:end`` of the spans of these columns, joined by commas."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(F.concat(*map(named, kinds)), ",")
