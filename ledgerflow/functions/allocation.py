"""How a note was allocated, read from its allocation JSON text.

The JSON holds up to three objects, ``allocation``, ``previousAllocation`` and
``match``, each with a ``source``. The source under each key falls into one
class:

* ``BLANK``: the key is absent, or its source is the empty string;
* ``NOSOURCE``: the key holds an object without ``source``, or the source is
  the string ``"{}"``;
* ``EIGHT``: the source is the number 8 (8.0 too) or the string ``"8"``
  (source 8 is a manual allocation);
* ``OTHER``: any other source, JSON null, ``"8.0"`` and objects included.

The status follows from the classes; the first matching rule wins: no text is
``unknown``; text that is not a JSON object, or a key holding a non-object
(JSON null included), is ``invalid``; a ``match`` source of 8 or another value
is ``unknown``; an ``allocation`` that is blank or another value is
``automatic``; a ``previousAllocation`` that is blank or 8 is ``manual``;
anything else is ``manual_previousAllocation``.

The text is parsed once into a Spark ``VARIANT``; Variant keeps an absent key,
a JSON null and an empty object apart, which ``get_json_object`` cannot. Keys
match case-sensitively and, with a repeated key, the last one counts (the
session setting ``spark.sql.variant.allowDuplicateKeys``).

``with_allocation`` adds the parsed value, each key's node and their types as
separate projected columns before combining them. Spark keeps a projection of
an expensive expression that is used several times instead of inlining it, so
each row is parsed once rather than once per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The three allocation keys and the output column each class goes to.
ALLOCATION_KEYS = {
    "allocation": "allocation_class",
    "previousAllocation": "previous_class",
    "match": "match_class",
}

#: Variant type names that hold a number.
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

_PARSED = "_alloc_parsed"


def _node(key: str) -> str:
    return f"_alloc_node_{key}"


def _node_type(key: str) -> str:
    return f"_alloc_type_{key}"


def _source(key: str) -> str:
    return f"_alloc_src_{key}"


def _source_type(key: str) -> str:
    return f"_alloc_srctype_{key}"


def _temp_columns() -> list[str]:
    return [_PARSED] + [f(k) for k in ALLOCATION_KEYS
                        for f in (_node, _node_type, _source, _source_type)]


def _class(key: str) -> Column:
    """Class of one key from its staged columns; null when the key holds a non-object."""
    src = F.col(_source(key))
    src_type = F.col(_source_type(key))
    as_text = F.try_variant_get(src, "$", "string")
    as_number = F.try_variant_get(src, "$", "double")
    string_class = (F.when(as_text == "", "BLANK")
                    .when(as_text == "{}", "NOSOURCE")
                    .when(as_text == "8", "EIGHT")
                    .otherwise("OTHER"))
    return (F.when(F.col(_node(key)).isNull(), F.lit("BLANK"))
            .when(~F.col(_node_type(key)).startswith("OBJECT"), F.lit(None).cast("string"))
            .when(src.isNull(), F.lit("NOSOURCE"))
            .when(src_type == "STRING", string_class)
            .when(src_type.rlike(_NUMERIC) & (as_number == 8.0), F.lit("EIGHT"))
            .otherwise(F.lit("OTHER")))


def with_allocation(df: DataFrame, json_col: str = "AllocateMatchInfoJson") -> DataFrame:
    """Add ``allocation_class``, ``previous_class``, ``match_class`` and ``status``.

    The classes are null when the text is missing, empty or unusable.
    """
    text = F.col(json_col)
    staged = df.withColumn(_PARSED, F.try_parse_json(text))
    staged = staged.select("*", *[F.try_variant_get(F.col(_PARSED), f"$.{key}", "variant")
                                  .alias(_node(key)) for key in ALLOCATION_KEYS])
    staged = staged.select("*", *[c for key in ALLOCATION_KEYS for c in (
        F.schema_of_variant(F.col(_node(key))).alias(_node_type(key)),
        F.try_variant_get(F.col(_node(key)), "$.source", "variant").alias(_source(key)))])
    staged = staged.select("*", *[F.schema_of_variant(F.col(_source(key))).alias(_source_type(key))
                                  for key in ALLOCATION_KEYS])
    has_text = text.isNotNull() & (text != "")
    is_object = F.col(_PARSED).isNotNull() & text.rlike(r"^[ \t\n\r]*\{")
    keys_ok = F.lit(True)
    for key in ALLOCATION_KEYS:
        keys_ok = keys_ok & (F.col(_node(key)).isNull()
                             | F.col(_node_type(key)).startswith("OBJECT"))
    usable = has_text & is_object & keys_ok
    classes = staged.select(
        "*", *[F.when(usable, _class(key)).alias(name) for key, name in ALLOCATION_KEYS.items()],
        F.when(~has_text, F.lit("unknown")).when(~usable, F.lit("invalid")).alias("_alloc_base"))
    status = (F.coalesce(
        F.col("_alloc_base"),
        F.when(F.col("match_class").isin("EIGHT", "OTHER"), F.lit("unknown"))
        .when(F.col("allocation_class").isin("BLANK", "OTHER"), F.lit("automatic"))
        .when(F.col("previous_class").isin("BLANK", "EIGHT"), F.lit("manual"))
        .otherwise(F.lit("manual_previousAllocation"))))
    return classes.withColumn("status", status).drop("_alloc_base", *_temp_columns())
