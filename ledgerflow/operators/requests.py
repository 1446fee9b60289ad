"""Suggestion requests: parsing batches, choosing suggestions and checking them.

A request batch is a JSON array of items ``{"ReferenceId", "AmountFC",
"ImportNote", "MaxSuggestion", "ActiveRGS"}``. Scores come from a table of
``(request_id, reference_id, label, score)``. The best ``MaxSuggestion``
labels within the item's allowed codes (``ActiveRGS``; empty allows all) are
its suggestions.

Bodies are parsed once into Spark ``VARIANT`` values and exploded with their
position, so every step stays in the JVM. Per-item work is bounded by the
number of candidate labels, never by the size of a request or a division.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.monitor import utc_day

#: Minimum accuracies a model or a suggestion run must reach.
MIN_TOP1 = 0.34
MIN_TOP3 = 0.53

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

def _type(v):
    return F.schema_of_variant(v)


def with_parsed_body(requests: DataFrame) -> DataFrame:
    """Add ``_body`` (Variant, null unless the body is a JSON array)."""
    parsed = F.try_parse_json(F.col("body"))
    is_array = parsed.isNotNull() & F.col("body").rlike(r"^[ \t\n\r]*\[")
    return requests.withColumn("_body", F.when(is_array, parsed))


def body_elements(requests: DataFrame) -> DataFrame:
    """One row per element of every array body: ``request_id``, ``division``, ``item_index``, ``_item``."""
    parsed = with_parsed_body(requests).where(F.col("_body").isNotNull())
    elements = F.try_variant_get(F.col("_body"), "$", "array<variant>")
    return parsed.select("request_id", "division",
                         F.posexplode(elements).alias("item_index", "_item"))


def _item_fields(item):
    ref = F.try_variant_get(item, "$.ReferenceId", "variant")
    amount = F.try_variant_get(item, "$.AmountFC", "variant")
    amount_text = F.try_variant_get(amount, "$", "string")
    note = F.try_variant_get(item, "$.ImportNote", "variant")
    max_s = F.try_variant_get(item, "$.MaxSuggestion", "variant")
    codes = F.try_variant_get(item, "$.ActiveRGS", "array<variant>")
    reference_id = F.when(_type(ref) == "STRING", F.try_variant_get(ref, "$", "string"))
    amount_value = (F.when(_type(amount) == "STRING",
                           F.when(amount_text.rlike(_DECIMAL_TEXT),
                                  amount_text.try_cast("double")))
                    .when(_type(amount).rlike(_NUMBER),
                          F.try_variant_get(amount, "$", "double")))
    import_note = F.when(_type(note) == "STRING", F.try_variant_get(note, "$", "string"))
    max_suggestion = F.when(_type(max_s).isin(*_INTEGER_TYPES),
                            F.try_variant_get(max_s, "$", "int"))
    active = F.transform(F.filter(codes, lambda c: _type(c) == "STRING"),
                         lambda c: F.try_variant_get(c, "$", "string"))
    return reference_id, amount_value, import_note, max_suggestion, active, amount


def parse_requests(requests: DataFrame) -> DataFrame:
    """One typed row per object element of every request body."""
    elements = body_elements(requests)
    item = F.col("_item")
    reference_id, amount, note, max_s, active, _ = _item_fields(item)
    return (elements.where(_type(item).startswith("OBJECT"))
            .select("request_id", "division", F.col("item_index").cast("int").alias("item_index"),
                    reference_id.alias("reference_id"), amount.alias("amount"),
                    note.alias("ImportNote"), max_s.alias("MaxSuggestion"),
                    active.alias("ActiveRGS")))


def request_rejects(requests: DataFrame) -> DataFrame:
    """Batches and items that cannot be used, one row per problem, with the raw text."""
    parsed = with_parsed_body(requests)
    bad_bodies = (parsed.where(F.col("_body").isNull())
                  .select("request_id", F.lit(None).cast("int").alias("item_index"),
                          F.lit("bad_body").alias("problem"), F.col("body").alias("raw")))
    elements = body_elements(requests)
    item = F.col("_item")
    reference_id, amount, _, max_s, _, amount_raw = _item_fields(item)
    is_object = _type(item).startswith("OBJECT")
    present_amount = amount_raw.isNotNull() & (_type(amount_raw) != "VOID")
    problems = F.array_compact(F.array(
        F.when(~is_object, F.lit("not_object")),
        F.when(is_object & reference_id.isNull(), F.lit("no_reference")),
        F.when(is_object & present_amount & amount.isNull(), F.lit("bad_amount")),
        F.when(is_object & (max_s.isNull() | (max_s < 1)), F.lit("bad_max"))))
    item_rows = elements.select(
        "request_id", F.col("item_index").cast("int").alias("item_index"),
        F.explode(problems).alias("problem"), F.to_json(item).alias("raw"))
    return bad_bodies.unionByName(item_rows)


def best_scores(scores: DataFrame) -> DataFrame:
    """Candidate scores per (request, reference, label): non-null, a repeated label keeps its best."""
    return (scores.where(F.col("score").isNotNull())
            .groupBy("request_id", "reference_id", "label")
            .agg(F.max("score").alias("score")))


def item_candidates(items: DataFrame, scores: DataFrame) -> DataFrame:
    """Every item joined to its candidate labels, with ``allowed`` marking the permitted ones."""
    cands = best_scores(scores)
    joined = items.select("request_id", "item_index", "reference_id", "MaxSuggestion",
                          "ActiveRGS").join(cands, ["request_id", "reference_id"])
    allowed = (F.col("ActiveRGS").isNull() | (F.size("ActiveRGS") == 0)
               | F.array_contains(F.col("ActiveRGS"), F.col("label")))
    return joined.withColumn("allowed", allowed)


def suggest_top_k(items: DataFrame, scores: DataFrame) -> DataFrame:
    """Each item's best ``MaxSuggestion`` allowed labels: score descending, then label."""
    cands = (item_candidates(items, scores)
             .where(F.col("allowed") & (F.col("MaxSuggestion") >= 1)))
    w = Window.partitionBy("request_id", "item_index").orderBy(F.col("score").desc(),
                                                               F.col("label"))
    ranked = cands.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= F.col("MaxSuggestion"))
            .select("request_id", "item_index", "reference_id",
                    F.col("rank").cast("int").alias("rank"), "label", "score"))


def check_suggestions(items: DataFrame, suggestions: DataFrame) -> DataFrame:
    """The post-deployment probe: between 1 and MaxSuggestion suggestions, all allowed."""
    per_item = (suggestions.groupBy("request_id", "item_index")
                .agg(F.count(F.lit(1)).alias("n_suggestions"),
                     F.collect_set("label").alias("_labels")))
    joined = items.join(per_item, ["request_id", "item_index"], "left")
    n = F.coalesce(F.col("n_suggestions"), F.lit(0)).cast("bigint")
    all_allowed = (F.col("ActiveRGS").isNull() | (F.size("ActiveRGS") == 0)
                   | (F.size(F.array_except(F.coalesce(F.col("_labels"),
                                                      F.array().cast("array<string>")),
                                            F.col("ActiveRGS"))) == 0))
    success = (F.col("MaxSuggestion").isNotNull() & (n >= 1)
               & (n <= F.col("MaxSuggestion")) & all_allowed)
    return joined.select("request_id", "item_index", "reference_id",
                         n.alias("n_suggestions"), F.coalesce(success, F.lit(False)).alias("success"))


def item_truth(items: DataFrame, latest_notes: DataFrame) -> DataFrame:
    """Items whose reference is a note ID, with that note's current label as ``truth``."""
    truth = latest_notes.select(F.col("ID").cast("string").alias("reference_id"),
                                F.col("ExactRGSCode").alias("truth"))
    return (items.select("request_id", "item_index", "reference_id")
            .join(truth, "reference_id").where(F.col("truth").isNotNull()))


def accuracy_gate(truth: DataFrame, suggestions: DataFrame, min_top1: float = MIN_TOP1,
                  min_top3: float = MIN_TOP3) -> DataFrame:
    """Top-1 and top-3 hit shares of suggestions against the truth, and whether both pass."""
    hits = (suggestions.where(F.col("rank") <= 3)
            .groupBy("request_id", "item_index")
            .agg(F.collect_list(F.struct("rank", "label")).alias("_top")))
    joined = truth.join(hits, ["request_id", "item_index"], "left")
    top = F.coalesce(F.col("_top"), F.array())
    top1 = F.exists(top, lambda s: (s["rank"] == 1) & (s["label"] == F.col("truth")))
    top3 = F.exists(top, lambda s: s["label"] == F.col("truth"))
    summary = joined.agg(F.count(F.lit(1)).alias("items"),
                         F.count_if(top1).alias("_h1"), F.count_if(top3).alias("_h3"))
    return gate_columns(summary, "items", min_top1, min_top3)


def accuracy_by_endpoint(requests: DataFrame, truth: DataFrame,
                         suggestions: DataFrame) -> DataFrame:
    """Top-1 and top-3 hit shares of the suggestions per service version (endpoint)."""
    hits = (suggestions.where(F.col("rank") <= 3)
            .groupBy("request_id", "item_index")
            .agg(F.collect_list(F.struct("rank", "label")).alias("_top")))
    joined = (truth.join(requests.select("request_id", "endpoint"), "request_id")
              .join(hits, ["request_id", "item_index"], "left"))
    top = F.coalesce(F.col("_top"), F.array())
    top1 = F.exists(top, lambda s: (s["rank"] == 1) & (s["label"] == F.col("truth")))
    top3 = F.exists(top, lambda s: s["label"] == F.col("truth"))
    return (joined.groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("items"),
                 (F.count_if(top1) / F.count(F.lit(1))).alias("top1"),
                 (F.count_if(top3) / F.count(F.lit(1))).alias("top3")))


def gate_columns(summary: DataFrame, count_col: str, min_top1: float,
                 min_top3: float) -> DataFrame:
    n = F.col(count_col)
    top1 = F.when(n > 0, F.col("_h1") / n)
    top3 = F.when(n > 0, F.col("_h3") / n)
    passed = F.coalesce((n > 0) & (top1 >= min_top1) & (top3 >= min_top3), F.lit(False))
    return summary.select(n.alias(count_col), top1.alias("top1"), top3.alias("top3"),
                          passed.alias("passed"))


def retried_requests(requests: DataFrame) -> DataFrame:
    """Batches resending an earlier batch's exact body, with the first batch and the delay."""
    usable = (body_elements(requests).where(_type(F.col("_item")).startswith("OBJECT"))
              .select("request_id").distinct())
    batches = requests.join(usable, "request_id", "left_semi").select(
        "request_id", "sent_at", "body")
    first = (batches.groupBy("body")
             .agg(F.min(F.struct("sent_at", "request_id")).alias("_first")))
    joined = batches.join(first, "body")
    first_sent = F.col("_first.sent_at")
    return (joined.where(F.col("_first.request_id") != F.col("request_id"))
            .select("request_id", F.col("_first.request_id").alias("first_request_id"),
                    ((F.unix_micros("sent_at") - F.unix_micros(first_sent)) / 1e6)
                    .alias("delay_seconds")))


def restriction_effect(items: DataFrame, scores: DataFrame,
                       suggestions: DataFrame) -> DataFrame:
    """Whether limiting an item to its allowed codes changes its best suggestion."""
    cands = item_candidates(items, scores)
    best_any = (cands.groupBy("request_id", "item_index")
                .agg(F.min(F.struct(-F.col("score"), F.col("label")))["label"].alias("top_any")))
    top_allowed = suggestions.where(F.col("rank") == 1).select(
        "request_id", "item_index", F.col("label").alias("top_allowed"))
    joined = best_any.join(top_allowed, ["request_id", "item_index"], "left")
    changed = F.col("top_allowed").isNull() | (F.col("top_allowed") != F.col("top_any"))
    return joined.select("request_id", F.col("item_index").cast("int"), "top_any",
                         "top_allowed", changed.alias("changed"))


def volume_by_division_day(requests: DataFrame) -> DataFrame:
    """Batches, items and unusable batches per division and UTC day."""
    parsed = with_parsed_body(requests)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int"))
    elements = F.try_variant_get(F.col("_body"), "$", "array<variant>")
    n_items = F.size(F.filter(elements, lambda e: _type(e).startswith("OBJECT")))
    return (parsed.groupBy("division", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.sum(F.when(F.col("_body").isNotNull(), n_items).otherwise(0))
                 .cast("bigint").alias("items"),
                 F.count_if(F.col("_body").isNull()).alias("bad_bodies")))


def score_calibration(truth: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Suggestions and hits by score decile, for items with a known label."""
    joined = suggestions.join(truth.select("request_id", "item_index", "truth"),
                              ["request_id", "item_index"])
    decile = F.least(F.floor(F.round(F.col("score"), 3) * 10), F.lit(9)).cast("int")
    return (joined.groupBy(decile.alias("decile"))
            .agg(F.count(F.lit(1)).alias("suggestions"),
                 F.count_if(F.col("label") == F.col("truth")).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("suggestions")))


def latency_by_endpoint(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Seconds from sending a batch to its first successful answer, per service version and UTC day.

    Percentiles are waiting times at exact ranks. Batches without a successful
    answer count in `batches` only. Waits are ranked within one version and day,
    a group bounded by a day's batches that is sorted on disk if need be.
    """
    sent = requests.select("request_id", "endpoint", "sent_at")
    answers = (responses.where("success").join(sent.select("request_id", "sent_at"), "request_id")
               .where(F.col("answered_at") >= F.col("sent_at"))
               .groupBy("request_id").agg(F.min("answered_at").alias("answered_at")))
    wait = (F.unix_micros("answered_at") - F.unix_micros("sent_at")) / 1_000_000
    waits = sent.join(answers, "request_id", "left").select(
        "endpoint", utc_day("sent_at").alias("day"), wait.alias("wait"))
    group = Window.partitionBy("endpoint", "day")
    ranked = waits.select("*", F.count("wait").over(group).alias("n"),
                          F.row_number().over(group.orderBy(F.asc_nulls_last("wait"))).alias("rank"))

    def at(percent: int) -> Column:
        return F.max(F.when(F.col("rank") == F.floor((F.col("n") * percent + 99) / 100), F.col("wait")))

    return ranked.groupBy("endpoint", "day").agg(
        F.count(F.lit(1)).alias("batches"), F.count("wait").alias("answered"), F.avg("wait").alias("mean_seconds"),
        at(50).alias("p50_seconds"), at(95).alias("p95_seconds"), F.max("wait").alias("max_seconds"))
