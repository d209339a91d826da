"""Exact search for the rows with the highest inner product, one term after another.

Vectors are sparse rows of integer weights.  A block of candidates is turned into postings - for each
term, the rows that have it and their weights - and each term of the queries adds its weighted
postings to a dense array of scores.  Each block gives its best few per query; these are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import stored
from quarry.tables import read_table

ROWS_PER_BLOCK = 1 << 14
QUERIES_PER_BLOCK = 1 << 11
LEAST_BLOCKS = 64
SCORES_AT_ONCE = 1 << 22


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component, as whole numbers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether there is a vector and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def _matrix(weights: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(weights), width), dtype=np.int64)
    for row, w in zip(out, weights):
        row[:len(w)] = w
    return out


def _best(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def best(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            width = max(map(len, [*queries["weights"], *rows["weights"]]))
            postings = _matrix(rows["weights"], width)
            ids = rows["id"].to_numpy()
            step = max(1, SCORES_AT_ONCE // len(rows))
            for at in range(0, len(queries), step):
                part = queries.iloc[at:at + step]
                asked = _matrix(part["weights"], width)
                scores = np.zeros((len(part), len(rows)), dtype=np.int64)
                for term in range(width):
                    who, hits = np.flatnonzero(asked[:, term]), np.flatnonzero(postings[:, term])
                    added = np.multiply.outer(asked[who, term], postings[hits, term])
                    if added.shape == scores.shape:
                        scores += added
                    else:
                        scores[np.ix_(who, hits)] += added
                for query, own, line in zip(part["query"], part["id"], scores):
                    others = np.flatnonzero(ids != own)
                    if len(others) > k:  # all that reach the k-th highest score; ties are settled below
                        line_ = line[others]
                        others = others[line_ >= np.partition(line_, len(line_) - k)[len(line_) - k]]
                    order = others[np.lexsort((ids[others], -line[others]))[:k]]
                    found.append(pd.DataFrame({"query": query, "query_id": own, "vec_id": ids[order], "score": line[order]}))
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query", "query_id", "vec_id", "score")})

    return best


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Per query row its ``k`` best candidates: query_id, rank (from 1), vec_id, score.

    ``vectors``: id (whole number), weights (array of whole numbers whose sums of products fit 64 bits;
    a missing end counts as zeros).  Rows without id or weights take no part.  Candidates are all rows
    with another id than the query's; equal scores go to the smaller id.  Queries meet candidates in
    blocks of bounded size, dealt by row number so that repeated ids spread too.
    """
    rows = stored(vectors.where("id is not null and weights is not null")
                  .select("id", "weights", is_query.alias("asks"), F.monotonically_increasing_id().alias("query")))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(LEAST_BLOCKS, -(-n // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-asking // QUERIES_PER_BLOCK))
    dealt = lambda count: F.pmod(F.xxhash64("query"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # both sides come from the same table; columns of their own keep apart what each side needs
    candidates = rows.select(F.col("id").alias("id"), F.col("weights").alias("weights"), dealt(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.where("asks").select("query", "id", "weights", dealt(query_blocks).alias("query_block"), every(blocks).alias("block"))
    pair = ["block", "query_block"]
    found = queries.groupBy(*pair).cogroup(candidates.groupBy(*pair)).applyInPandas(_best(k), "query long, query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    rows = read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    vectors = rows.select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("weights"))
    return top_matches(vectors, F.col("id") % 50 == 0)
