"""Parsing fraud-scoring messages: a JSON object with ``features`` = four numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_COUNT = 4

# Reasons a message cannot be scored, in the order they are checked.
REJECT_REASONS = ("null_value", "bad_json", "no_features", "wrong_length", "null_element")


# Variant types of JSON numbers; text, true and null have others.
_NUMBER = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)\z"


def with_feature_message(df: DataFrame, value: str = "value", n_features: int = FEATURE_COUNT) -> DataFrame:
    """Adds ``features`` (array<double>) and ``reason`` to ``df`` for a JSON message text.

    reason is the first failed rule (see ``REJECT_REASONS``) or NULL; features is set only when
    reason is NULL.  The text must be exactly one JSON object, as the standard writes it; its other
    fields are ignored.  Put in brackets, text with a second value in it becomes a longer array.  The
    parser stops at the first closing bracket, so text after the object only shows when it is put in
    braces too: no text can close both early.
    """
    v = F.col(value)
    parsed = df.withColumn("_json", F.try_parse_json(F.concat(F.lit("["), v, F.lit("]"))))
    parsed = parsed.withColumn("_items", F.try_variant_get("_json", "$[0].features", "array<variant>"))
    items = F.col("_items")
    one_object = (F.schema_of_variant(F.try_variant_get("_json", "$[0]", "variant")).startswith("OBJECT")
                  & F.try_variant_get("_json", "$[1]", "variant").isNull()
                  & F.try_parse_json(F.concat(F.lit('{"v":'), v, F.lit("}"))).isNotNull())
    finite = lambda x: F.abs(F.try_variant_get(x, "$", "double")) < float("inf")
    number = lambda x: F.coalesce(F.schema_of_variant(x).rlike(_NUMBER) & finite(x), F.lit(False))
    reason = (F.when(v.isNull(), "null_value")
               .when(~F.coalesce(one_object, F.lit(False)), "bad_json")
               .when(items.isNull(), "no_features")
               .when(F.size(items) != n_features, "wrong_length")
               .when(~F.forall(items, number), "null_element"))
    return (parsed.withColumn("reason", reason)
                  .withColumn("features", F.when(F.col("reason").isNull(), F.transform(items, lambda x: F.try_variant_get(x, "$", "double"))))
                  .drop("_json", "_items"))
