"""Files and bytes of written datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def storage_footprint(spark: SparkSession, datasets: Mapping[str, str]) -> DataFrame:
    """One row per label: file_count and total_bytes of the data files below its folder.

    Uses the ``binaryFile`` source reading only ``path`` and ``length`` - file contents are
    never loaded.  Like every file source it skips names starting with ``_`` or ``.`` (commit
    markers, checksums, metadata).  A missing or empty folder gives 0 and 0.
    """
    parts = []
    for label, path in datasets.items():
        try:
            files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                     .load(path).select("length"))
        except AnalysisException:
            files = spark.createDataFrame([], "length BIGINT")
        parts.append(files.select(F.lit(label).alias("dataset"), "length"))
    labels = spark.createDataFrame([(k,) for k in datasets], "dataset STRING")
    if not parts:
        return labels.select("dataset", F.lit(0).cast("bigint").alias("file_count"),
                             F.lit(0).cast("bigint").alias("total_bytes"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    sizes = union.groupBy("dataset").agg(F.count("length").alias("file_count"),
                                         F.sum("length").alias("total_bytes"))
    return (labels.join(sizes, "dataset", "left")
                  .select("dataset",
                          F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"),
                          F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes")))
