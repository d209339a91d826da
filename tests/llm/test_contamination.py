"""Benchmark passages against a plain search.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm import contamination

DOCS = "doc_id BIGINT, text STRING, shard STRING, number STRING, items STRING"
ITEMS = "item_id BIGINT, text STRING, doc_id BIGINT, exact STRING"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    some = ["the", "of", "Café", "a1", "x", "Ünder", "日本", "end", "go", "so"]
    line = lambda n: rnd.choice([" ", ", ", "\n"]).join(rnd.choice(some) for _ in range(n))
    items = [line(n) for n in (40, 12, 10, 9, 3, 25, 1)] + [None, "", "?!", "zero match here at all", line(9000)]
    docs = [line(rnd.randint(0, 60)) for _ in range(60)] + [None, "", "?!", "the", "THE", line(30_000)]
    docs += [line(5) + " " + items[0].upper() + " " + items[5], " ".join(items[11].split()[4000:4200]), items[2], " ".join(words(items[2])[:9]), items[2]]
    return docs, items


def test_passages_are_those_of_a_plain_search(spark, texts):
    docs, items = texts
    df = spark.createDataFrame([(i, t, "c", "c", "c") for i, t in enumerate(docs)] + [(0, docs[0], "c", "c", "c")], DOCS).repartition(3)
    got = sorted(contamination.contamination_report(df, spark.createDataFrame([(i, t, 0, "c") for i, t in enumerate(items)], ITEMS)).collect())
    assert len(got) == len(docs) + 1 and got[0] == got[1]
    for row, text in zip(got[1:], docs):
        own, hit, found = words(text), set(), set()
        places = {}
        for n in range(1, 11):
            for at in range(len(own) - n + 1):
                places.setdefault(tuple(own[at:at + n]), []).append(at)
        for i, item in enumerate(items):
            asked = words(item)
            n = min(10, len(asked))
            for at in range(len(asked) - n + 1 if asked else 0):
                for start in places.get(tuple(asked[at:at + n]), ()):
                    hit |= {*range(start, start + n)}
                    found.add(str(i))
        assert tuple(row) == (row.doc_id, len(own), len(hit), len(found), sorted(found), bool(hit)), row.doc_id


def test_words_may_stand_near_their_place(spark):
    docs = spark.createDataFrame([(0, "one two and three four"), (1, "one two three four"), (2, "four three two one"), (3, "one two"), (4, "three four")], "doc_id INT, text STRING").coalesce(1)
    index = contamination.positional_index(docs)
    asked = spark.createDataFrame([("q", "One, two, three, four!")], "item_id STRING, text STRING")
    near = contamination.passages(index, asked, slack=1)
    assert {(r.number, r.item_id, r.first_word, r.last_word, r.exact) for r in near.collect()} == {(0, "q", 0, 4, False), (1, "q", 0, 3, True)}
    assert contamination.passages(index, asked).count() == 1


def test_nothing_to_find(spark):
    docs, items = spark.createDataFrame([(1, "one"), (None, None)], "doc_id INT, text STRING"), spark.createDataFrame([(1, "one")], "item_id INT, text STRING")
    assert contamination.contamination_report(docs.limit(0), items).count() == 0
    got = contamination.contamination_report(docs, items.limit(0)).select("contaminated").collect()
    assert [r.contaminated for r in got] == [False, False]


def test_blocks_of_phrases(spark, texts, monkeypatch):
    docs, items = (spark.createDataFrame(list(enumerate(t)), f"{k} BIGINT, text STRING") for k, t in zip(("doc_id", "item_id"), texts))
    whole = contamination.contamination_report(docs, items).collect()
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 4000)
    assert sorted(contamination.contamination_report(docs, items).collect()) == sorted(whole)
