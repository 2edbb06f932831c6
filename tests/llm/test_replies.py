"""Reply order and clean texts from quotes in made-up mail."""

from __future__ import annotations

import pytest

from locusdepth.llm import replies

SCHEMA = "id long, box string, text string, depth string"
# Invented messages.
MAIL = [
    (1, "a", "Shall we meet?\nOn Monday perhaps."), (2, "a", "On Friday, Ann wrote:\n> Shall  we meet?\n>  On Monday perhaps.\nYes."),
    (3, "a", "> Yes.\n>> Shall we meet?\n>> On Monday perhaps.\nFine."), (4, "a", "Am 1. Mai schrieb:\n> On Monday perhaps.\nRather Tuesday."),
    (5, "b", "> Yes.\nWho said that?"), (6, "a", None), (7, "a", ""), (8, None, "Alone > here"), (9, None, ">alone > here\nNot quite"),
    (None, "a", "> Yes.\nlost"), (10, "a", ">> only deeper\nhello"), (11, "a", "> Fine.\n> Yes.\nok")]


def test_replies_find_their_parents(spark):
    df = replies.conversations(spark.createDataFrame([(*m, "x") for m in MAIL], SCHEMA), "id", "text", ["box"])
    got = {r.id: (r.conversation, r.depth, r.parent, r.text) for r in df.collect()}
    assert got == {
        1: (1, 0, None, "Shall we meet?\nOn Monday perhaps."), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Fine."),
        4: (1, 1, 1, "Rather Tuesday."), 5: (5, 0, None, "Who said that?"), 6: (6, 0, None, None), 7: (7, 0, None, ""),
        8: (8, 0, None, "Alone > here"), 9: (8, 1, 8, "Not quite"), None: (None, 0, None, "lost"),
        10: (10, 0, None, "hello"), 11: (1, 3, 3, "ok")}


def test_only_lines_before_a_quote_introduce_it(spark):
    text = "On Tuesday she wrote:\nI am late.\nOn Monday he wrote:\n\n> Come early.\nOn Friday they wrote:"
    df = spark.createDataFrame([(1, text), (2, None)], "id long, text string")
    got = df.orderBy("id").select(replies.without_quotes(df.text)).collect()
    assert [r[0] for r in got] == ["On Tuesday she wrote:\nI am late.\n\nOn Friday they wrote:", None]


def test_long_chains_and_an_empty_table(spark):
    chain = [(i, "a", f"> line {i - 1}\nline {i}", "x") for i in range(1, 40)]
    got = replies.conversations(spark.createDataFrame(chain, SCHEMA), "id", "text", ["box"]).collect()
    assert {r.id: (r.conversation, r.depth, r.text) for r in got} == {i: (1, i - 1, f"line {i}") for i in range(1, 40)}
    assert replies.conversations(spark.createDataFrame([], SCHEMA), "id", "text", []).collect() == []


def parents(spark, texts: list[str | None], scope_cols=()) -> dict:
    rows = [(i, "a", text, "x") for i, text in enumerate(texts, 1)]
    got = replies.conversations(spark.createDataFrame(rows, SCHEMA), "id", "text", list(scope_cols)).collect()
    return {r.id: r.parent for r in got}


def test_deeper_quotes_link_where_the_parent_said_nothing_or_is_missing(spark):
    # Invented messages: 3 only quotes, and the one that 5 answers is not in the table.
    assert parents(spark, ["Shall we meet?", "> Shall we meet?\nYes.", "> Yes.\n>> Shall we meet?", ">> Yes.\nWhen?",
                           "> Lost.\n>> When?\nHm.", ">>> When?\nWell."]) == {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 4}


def test_repeated_passages_belong_to_the_latest_author(spark):
    # Invented messages.
    assert parents(spark, ["Thanks.", "Hello\nThanks.", "Bye", "> Bye\nThanks.", "Thanks.", "> Thanks.\nWelcome",
                           "> Hello\n> Thanks.\nHi", "> Thanks.\n>> Bye\nSure", "Thanks."]) == {
        1: None, 2: None, 3: None, 4: 3, 5: None, 6: 5, 7: 2, 8: 4, 9: None}


@pytest.fixture
def many_tasks(spark):
    """Small partitions are not put together, so that common passages cross them."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_a_passage_spread_over_many_tasks_keeps_its_authors(spark, many_tasks):
    # Invented messages: every third one writes the common line, the others quote it.
    texts = ["> Thanks.\nno %d" % i if i % 3 else "Thanks." for i in range(1, 3001)]
    assert parents(spark, texts) == {i: i - i % 3 or None if i % 3 else None for i in range(1, 3001)}
    texts = ["Thanks."] + ["> Thanks.\nno %d" % i for i in range(2, 3001)]
    assert parents(spark, texts) == {i: 1 if i > 1 else None for i in range(1, 3001)}
