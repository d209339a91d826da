"""Profiles, keywords and rankings against plain versions.  All rows are made up for these tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from quarry.jobs.__main__ import main
from quarry.operators.pagerank import page_rank
from quarry.plans import flights
from quarry.plans.profile import column_profile
from quarry.tables import read_table


def exact_ranks(nodes, links):
    """The solution of the linear equations of PageRank."""
    at, n = {a: i for i, a in enumerate(nodes)}, len(nodes)
    step = np.zeros((n, n))
    for (source, target), weight in links.items():
        step[at[target], at[source]] += weight
    total = step.sum(axis=0)
    step = np.where(total > 0, step / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_hub_scores_solve_the_equations(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    flown = Counter((r.origin, r.destination) for r in read_table(spark, tables_dir, "flight_delays").select("origin", "destination").collect())
    exact = exact_ranks(sorted({a for pair in flown for a in pair}), flown)
    rows = {r.airport: r for r in flights.flight_hub_ranking(spark, tables_dir).collect()}
    assert {a: r.hub_score for a, r in rows.items()} == {a: pytest.approx(s, rel=1e-6) for a, s in exact.items()}
    assert all(r.departures == sum(n for (o, _), n in flown.items() if o == a) and r.arrivals == sum(n for (_, d), n in flown.items() if d == a) for a, r in rows.items())


def test_ranks_of_loops_and_dead_ends(spark):
    links = {("a", "b"): 3, ("a", "a"): 1, ("b", "c"): 2, ("d", "c"): 5, ("b", "a"): 1}
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "node STRING")
    table = spark.createDataFrame([(*pair, w) for pair, w in links.items()], "source STRING, target STRING, weight INT")
    got = {r.node: r.score for r in page_rank(nodes, table).collect()}
    assert got == {n: pytest.approx(s, rel=1e-6) for n, s in exact_ranks(list("abcde"), links).items()}
    assert page_rank(nodes.limit(0), table.limit(0)).collect() == []


def test_profile_of_odd_columns(spark, tmp_path):
    nan = math.nan
    rows = [(1, 0.0, "", [1]), (2, -0.0, " \t", [1]), (3, nan, "é", None), (4, nan, "É", []), (None, nan, None, [None]), (None, 2.5, "é", [1])]
    table = spark.createDataFrame(rows, "id INT, `a.b` DOUBLE, note STRING, list ARRAY<INT>")
    expected = {"id": (6, 2, None, 4, 1, 1.0, 4.0), "a.b": (6, 0, None, 3, 3, 0.0, 2.5), "note": (6, 1, 2, 4, 2, None, None), "list": (6, 1, None, 3, 3, None, None)}
    table.write.parquet(f"{tmp_path}/table")
    main(["table-column-profile", "--input", f"{tmp_path}/table", "--output", f"{tmp_path}/profile"])
    for profile in (column_profile(table), spark.read.parquet(f"{tmp_path}/profile")):
        assert {r[0]: tuple(r[1:]) for r in profile.collect()} == expected
    empty = {r[0]: tuple(r[1:]) for r in column_profile(table.limit(0)).collect()}
    assert empty == {c: (0, 0, 0 if c == "note" else None, 0, 0, None, None) for c in table.columns}


def test_keywords_of_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in {"a": "The cat  THE dog\nthe cat\n", "b": "the bird\n", "c": "\n"}.items():
        (tmp_path / "in" / name).write_text(text)
    main(["file-keywords", "--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"])
    got = [(r.file_name[-1], r["rank"], r.word, r["count"], r.score) for r in spark.read.parquet(f"{tmp_path}/out").orderBy("file_name", "rank").collect()]
    assert got == [("a", 1, "cat", 2, pytest.approx(2 * math.log(3))), ("a", 2, "the", 3, pytest.approx(3 * math.log(1.5))), ("a", 3, "dog", 1, pytest.approx(math.log(3))),
                   ("b", 1, "bird", 1, pytest.approx(math.log(3))), ("b", 2, "the", 1, pytest.approx(math.log(1.5)))]
