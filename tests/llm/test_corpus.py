"""Each corpus operation against a brute-force version on small texts, odd rows among them.  All texts
are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import bpe, exact_dedup, fuse, language, licenses, line_dedup, mixing, near_dedup, passages, search, toxicity

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, score STRING, kept STRING"


def some_texts() -> list[str | None]:
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdefgéñ") for _ in range(rnd.randint(2, 7))) for _ in range(300)]
    long = [" ".join(rnd.choice(words) for _ in range(rnd.randint(40, 120))) for _ in range(25)]
    near = [t.split() for t in long[:5]]
    for t in near:
        t[rnd.randrange(len(t))] = "changed"
    return [*long, *[" ".join(t) for t in near], long[0], long[0].upper(), long[3] + "\n" + long[4], None, None, "", " \n\t", "One", "one", "!!! 123"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(some_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_fuse_filter_knows_its_keys_and_few_others():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    made = fuse.build(keys)
    assert made.might_hold(keys).all()
    assert made.might_hold(keys + np.uint64(1)).mean() < 0.02
    assert fuse.build(keys[:1]).might_hold(keys[:1]).all()


def test_exact_duplicates(docs, texts, nothing):
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs, exact_dedup.later_half(docs)).collect()}
    for i, t in texts.items():
        same = [j for j, u in texts.items() if lowered(u) == lowered(t)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(lowered(t).encode()).hexdigest()
    twice = docs.unionByName(docs)
    left = exact_dedup.drop_exact_duplicates(twice)
    assert left.columns == docs.columns and left.count() == len({lowered(t) for t in texts.values()})
    assert exact_dedup.drop_exact_duplicates(nothing).count() == 0


def test_near_duplicates(docs, texts, nothing):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, words=2).collect()}
    sets = {}
    for i, t in texts.items():
        w = lowered(t).split()
        sets[i] = {*zip(w, w[1:])} or {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_dedup.drop_near_duplicates(nothing).count() == 0


def test_near_duplicates_on_the_edge_of_a_large_group(spark):
    """Copies of one text with few to many changed words: some are similar to other copies only."""
    rnd = random.Random(3)
    base = [f"w{n}" for n in range(100)]
    texts = []
    for n in range(150):
        copy = base[:]
        for at in rnd.sample(range(30), n % 12):
            copy[at] = f"x{at}" if rnd.random() < 0.7 else f"y{n}"
        texts.append(copy)
    sets = [{*zip(t, t[1:])} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, low = max(group[a], group[b]), min(group[a], group[b])
                group = [low if g == old else g for g in group]
    assert len({*group}) > 1
    rows = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(rows, words=2).collect()} == dict(enumerate(group))


def test_passages(docs, texts, nothing):
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts: dict[bytes, int] = {}
    for b in data.values():
        for n in range(len(b) - 199):
            starts[b[n:n + 200]] = starts.get(b[n:n + 200], 0) + 1
    for r in passages.without_repeated_passages(docs).collect():
        b = data[r.doc_id]
        gone = {m for n in range(len(b) - 199) if starts[b[n:n + 200]] > 1 for m in range(n, n + 200)}
        left = bytes(c for n, c in enumerate(b) if n not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), len(gone), sum(n - 1 not in gone for n in gone))
        assert r.sha256 == hashlib.sha256(left).hexdigest()
    assert passages.without_repeated_passages(nothing).count() == 0


def test_mix_comes_near_its_targets(spark, docs, nothing):
    rows = [(i, "w " * (i % 7 + 1), "xx", ("a", "b", None)[i % 3], "", "") for i in range(3000)]
    taken = mixing.copies_to_take(spark.createDataFrame(rows, SCHEMA))
    for r in taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("words"), F.max("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.words - r.target) <= 21 and r.most <= 3
    assert sorted(taken.collect()) == sorted(mixing.copies_to_take(spark.createDataFrame(rows[::-1], SCHEMA)).collect())
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(nothing).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 1), ("b", 100), (None, 10)], "source STRING, source_size BIGINT")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 3.0, "b": 78.0, None: 30.0})


def test_tokens_equal_the_library(docs, texts, nothing):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    for r in bpe.with_token_ids(docs).collect():
        assert r.token_ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
    own, rnd = bpe.encoder(bpe.read_vocabulary()), random.Random(3)
    pool = "abcAB'sStT<|>éÉ́ΣσİßẞǄ 1२②\n\t\x1c\x85漢😀_-!"
    for text in ["<|endoftext|>a<|startoftext|> b", "ΟΔΥΣΣΕΥΣ", *["".join(rnd.choices(pool, k=40)) for _ in range(300)]]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert bpe.token_digests(nothing).count() == 0


def test_search_equals_brute_force(spark):
    rnd = np.random.default_rng(2)
    rows = [(i, [int(x) for x in rnd.integers(-9, 9, 6)]) for i in range(200)]
    vectors = spark.createDataFrame([*rows, (None, [1]), (999, None)], "id BIGINT, weights ARRAY<BIGINT>")
    expected = []
    for q, w in rows[::50]:
        best = sorted((-int(np.dot(w, v)), i) for i, v in rows if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, search.top_matches(vectors, F.col("id") % 50 == 0).collect())) == sorted(expected)
    found = search.top_matches(vectors, F.col("id") % 50 == 0)
    assert found.count() == found.select("rank").count() == found.select("score").count() == len(expected)
    assert search.top_matches(vectors.limit(0), F.lit(True)).count() == 0
    odd = spark.createDataFrame([([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([0.5],)], "v ARRAY<FLOAT>")
    assert odd.where(search.usable(F.col("v"))).count() == 1


def test_languages_and_texts_without_letters(spark, docs, nothing):
    rows = [(i, ("the cat and the dog " if i % 2 else "der hund und die katze ") * 3 + str(i), "en" if i % 2 else "de", "", "", "") for i in range(80)]
    model = language.train(spark.createDataFrame(rows[:60], SCHEMA))
    got = language.with_language(spark.createDataFrame(rows[60:], SCHEMA), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r for r in language.with_language(docs, model).collect()}
    assert {odd[i].lang_pred for i, t in enumerate(some_texts()) if not t or not any(map(str.isalpha, t))} == {"und"}
    assert language.with_language(docs, language.train(nothing)).where("lang_pred != 'und'").count() == 0


def test_toxicity_learns_words_outside_the_lexicon(spark, docs):
    rnd = random.Random(4)
    text = lambda bad: " ".join(rnd.choices(["stone", "river", "light", "grass", "cloud"], k=20) + ["zorkling"] * bad)
    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "text STRING, toxic INT"))
    tried = spark.createDataFrame([(text(True), 1), (text(False), 0), (None, 0), ("", 0)], "text STRING, toxic INT")
    assert all((r.score >= 0.5) == r.toxic for r in toxicity.with_toxicity(tried, model).collect())
    untrained = toxicity.train(spark.createDataFrame([], "text STRING, toxic INT"))
    assert toxicity.with_toxicity(docs, untrained).count() == docs.count()


def test_license_phrases_and_notices(spark, nothing):
    rows = [(1, "Under CC-BY; all rights reserved. All RIGHTS reserved"), (2, "licensed under the new apache license, version 2.0"), (3, None), (4, "general public"), (None, "cc by")]
    got = {r.doc_id: tuple(r)[1:] for r in licenses.license_report(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert got[1][:6] == (9, 3, 1, 6, "cc-by,reserved", "cc-by,reserved")
    assert got[2][1:6] == (0, None, None, "", "apache-2.0")
    assert got[3] == (0, 0, None, None, "", "", 0.0) and got[4][1] == 0 and got[None][4] == "cc-by"
    assert licenses.license_report(nothing).count() == 0


def test_license_notices_stand_in_order(spark):
    notice = "licensed under cc by nc 4 0"
    texts = {notice: 1.0, "licensed under x under cc y cc by z by nc w nc 4 v 4 0": 0.0, "4 0 nc 4 by nc cc by under cc licensed under": 0.0,
             "so licensed under the cc by nc 4 0 or under cc by": 5 / 6, "word " * 200_000 + notice: 1.0, (notice + " ") * 3: 1.0}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = licenses.license_spans(rows).where("label = 'cc-by-nc'").groupBy("key").agg(F.max("covered").alias("most"), F.count("*").alias("n")).collect()
    assert {r.key: r.most for r in found} == {i: c for i, c in enumerate(texts.values()) if c} and {r.key: r.n for r in found}[5] == 3


def test_phrases_equal_a_plain_search(spark):
    rnd = random.Random(6)
    texts = [rnd.choice([" ", "-", "\n"]).join(rnd.choices(["cc", "by", "CC", "general", "public", "license", "all", "rights", "reserved", "é"], k=rnd.randint(0, 40))) for _ in range(200)]
    got = {r.doc_id: r for r in licenses.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")).collect()}
    for i, text in enumerate(texts):
        own = lowered(text).replace("-", " ").split()
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(own)) if own[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))


def test_small_sources_come_near_their_targets(spark):
    rnd = random.Random(9)
    rows = [(i, "w " * rnd.choice([1, 5, 40, 300, 2000]), f"s{i % 7}" if i % 7 else None) for i in range(140)]
    taken = mixing.copies_to_take(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING"))
    for r in taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken / r.target - 1) < 0.15


def test_later_runs_of_lines_go(spark, nothing):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "p\nq\nr\np\nq\nr"), (4, None), (5, "a"), (6, "\n\n\n")]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert got == {1: (4, 0, "a\nb\nc\nd"), 2: (5, 3, "x\ny"), 3: (6, 3, "p\nq\nr"), 4: (0, 0, None), 5: (1, 0, "a"), 6: (4, 0, "\n\n\n")}
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def removed_lines(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    return {r.key: sorted(r.removed) for r in line_dedup.repeated_lines(rows).collect()}


def test_runs_of_two_lines_go_whatever_is_around_them(spark):
    texts = [t for i in range(30) for t in (f"a{i}\nb{i}", f"x{i}\na{i}\nb{i}\ny{i}")]
    assert removed_lines(spark, texts) == {2 * i + 1: [1, 2] for i in range(30)}


def test_each_line_of_a_run_meets_the_text_that_has_it(spark):
    texts = [t for i in range(20) for t in (f"z{i}\nb{i}\nc{i}", f"a{i}\nb{i}\nc{i}", f"a{i}\nb{i}\nc{i}")]
    want = {n: [1, 2] if n % 3 == 1 else [0, 1, 2] for n in range(60) if n % 3}
    assert removed_lines(spark, texts) == want
    assert removed_lines(spark, ["a\n\nx", "a\n\n\n\nb", "a\n\n\n\nc", "d\n\n\n\nc"]) == {1: [0, 1], 2: [0, 1, 2, 3], 3: [1, 2, 3, 4]}


def test_single_lines_go_if_long_or_a_whole_text(spark):
    passage = " ".join(f"word{i}" for i in range(50))
    unspaced = "".join(chr(0x4E00 + i) for i in range(50))
    texts = [f"a\n{passage}\nb", f"c\n{passage}\nd", passage, "short", "short", "e\nshort\nf", "\n short\n", "\n short\n\n",
             passage[:-7], f"g\n{passage[:-7]}\nh", f"i\n{unspaced}", f"{unspaced}\nj"]
    assert removed_lines(spark, texts) == {1: [1], 2: [0], 4: [0], 7: [0, 1, 2], 11: [0]}


def test_blank_lines_stay_whatever_fills_them(spark):
    texts = ["a\r\n\r\n\r\nb", "c\r\n\r\n\r\nd", "e\n\t\n \t\nf", "g\n\t\n \t\nh"]
    assert removed_lines(spark, texts) == {}


def test_repeated_lines_equal_a_plain_search(spark):
    rnd = random.Random(8)
    texts = ["\n".join(rnd.choices("abcdefgh", k=rnd.randint(1, 12))) for _ in range(60)] + ["\n".join(f"{n}" for n in range(40_000))] * 2
    pairs, alone, expected = set(), set(), {}
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for at, pair in enumerate(zip(lines, lines[1:])):
            gone |= {at, at + 1} if pair in pairs else set()
            pairs.add(pair)
        if len(lines) == 1:
            gone |= {0} if text in alone else set()
            alone.add(text)
        expected |= {i: sorted(gone)} if gone else {}
    assert removed_lines(spark, texts) == expected


def test_unlabelled_documents_with_letters_stay(spark):
    texts = [*some_texts(), "数据", "½", "_", "٣"]
    rows = [(i, t, None, "", "", "") for i, t in enumerate(texts)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts) if t and language.LETTER.search(t)}


def test_a_small_share_of_many_texts_is_still_learned(spark):
    many = spark.range(10_000_000).select(F.concat(F.lit("the cat "), "id").alias("text"), F.lit("en").alias("lang"))
    assert np.ptp(language.train(many, texts=9).weights) > 0


def test_ngrams_across_a_cut_count_once(monkeypatch):
    found = {}
    for size in (1 << 18, 64):
        monkeypatch.setattr(language, "CHARS_AT_ONCE", size)
        sums = np.zeros((3, language.BUCKETS), dtype=np.int64)
        for _, _, joined, _, counted in language._joined([" abcd efgh" * 50, "xyz", " q" * 99]):
            for total, buckets in zip(sums, language._buckets(joined)):
                total += np.bincount(buckets[:counted], minlength=language.BUCKETS)
        found[size] = sums
    assert (found[64][0] == found[1 << 18][0]).all() and abs(found[64] - found[1 << 18]).sum() <= 12  # white space at the ends


def test_all_stages(spark, tmp_path):
    texts = [*some_texts(), *some_texts()[:3]]
    columns = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, _key STRING, _copy STRING, found STRING"
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}", len(t or ""), "c", "c", "c") for i, t in enumerate(texts)]
    for name, some in (("full", rows), ("empty", [])):
        spark.createDataFrame(some, columns).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    result = corpus_pipeline.run(spark, f"{tmp_path}/full")
    kept = result.dropDuplicates(["doc_id"]).collect()
    assert result.columns == [c.split()[0] for c in columns.split(", ")] + ["token_ids"]
    assert {lowered(r.text) for r in kept} <= {lowered(t) for t in texts if t and language.LETTER.search(t)}
    assert len({lowered(r.text) for r in kept}) == len(kept) and all(r.lang == "xx" and r.token_ids for r in kept)
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
