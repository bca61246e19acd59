"""Mix sources to target weights using hash-threshold sampling.

Each document gets a deterministic position by hashing its id. A source contributes a number of full passes over
its documents, plus the documents whose position is below a threshold. The threshold is found by summing sizes
per source and hash bucket, then refining only the bucket where the running total crosses the target until it
contains one document. Documents are never sorted, and the plan is applied as a filter. Because positions are
deterministic, the mix for a smaller budget is a subset of the mix for any larger budget.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from orderlens.llm.staging import Stage, scratch_tables, staged
from orderlens.operators.joins import join_lookup_tables
from orderlens.operators.ranking import with_row_number, with_running_totals

_POSITION_BITS = 60
_BITS_PER_LEVEL = 12


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, source, size`` (in words), materialized so that planning scans the text only once."""
    return staged(
        documents.select(
            "doc_id", col("source").cast("string"), word_count("text").alias("size")
        )
    )


def cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    ranked = with_row_number(
        sizes.select("source").distinct(), [asc_nulls_last("source")]
    )
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan from ``sizes`` (``doc_id, source, size``) and ``weights`` (``source, weight``).

    Each budget is a fraction of the total size and is allocated to sources by weight. A source's target is
    capped at ``max_repeats`` times its size, and the excess is redistributed to the other sources by weight.
    A source's sampled size is within half a document of its target; on an exact tie the document is included.

    A null source is treated as a regular source, and a null size as 0. A source with no positive weight or with
    zero size contributes nothing. Rows with duplicate or null ids are all counted, and are included or excluded
    together.

    Returns ``source, source_size, budget, target, passes, threshold, seed`` per source and budget. Empty input
    produces an empty plan.
    """
    size = coalesce("size", lit(0)).cast("long").alias("size")
    hashed_df = sizes.select(
        "source",
        _source_key().alias("key"),
        _hash_position(lit(seed)).alias("position"),
        size,
    )
    with scratch_tables(sizes.sparkSession) as stage:
        targets = stage(_compute_targets(hashed_df, weights, budgets, max_repeats))
        plan = targets.join(
            _compute_thresholds(hashed_df, targets, stage), ["key", "budget"], "left"
        ).fillna({"threshold": 0})
        columns = ["source", "source_size", "budget", "target", "passes", "threshold"]
        return staged(plan.select(*columns, lit(seed).alias("seed")))


def with_copies(
    documents: DataFrame, plan: DataFrame, budget: float = 1.0
) -> DataFrame:
    """Add or replace ``source_size``, the source's ``target`` and each row's number of ``copies`` in the mix."""
    added_columns = ["source_size", "target", "copies"]
    input_columns = [
        col("document")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added_columns
    ]
    return _assign_copies(documents, plan, budget).select(
        *input_columns, *added_columns
    )


def apply_mix(documents: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Return each row of ``documents``, unchanged, as many times as the plan specifies."""
    copies_df = _assign_copies(documents, plan, budget)
    return copies_df.select(
        "document", explode(array_repeat(lit(True), "copies"))
    ).select("document.*")


def _source_key() -> Column:
    """Build a non-null join key from the source, so that an equi-join also matches the null source."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _hash_position(seed: Column) -> Column:
    return shiftrightunsigned(
        xxhash64(seed, col("doc_id").cast("long")), 64 - _POSITION_BITS
    )


def _assign_copies(documents: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    keyed_df = documents.select(
        struct("*").alias("document"), "doc_id", _source_key().alias("key")
    )
    budget_plan = plan.filter(col("budget") == budget).withColumn("key", _source_key())
    copies = col("passes") + (_hash_position(col("seed")) < col("threshold")).cast(
        "int"
    )
    return join_lookup_tables(keyed_df, {"key": budget_plan}, "left").withColumn(
        "copies", coalesce(copies, lit(0))
    )


def _compute_targets(
    hashed_df: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute each source's ``target`` size per budget and the number of full ``passes`` that fit in it."""
    positive_weights = weights.filter("weight > 0").groupBy(_source_key().alias("key"))
    sources = (
        hashed_df.groupBy("source", "key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            positive_weights.agg(F.max("weight").cast("double").alias("weight")),
            "key",
            "left",
        )
        .fillna({"weight": 0.0})
        .withColumn(
            "cap",
            when(col("weight") > 0, col("source_size") * max_repeats).otherwise(0),
        )
    )
    # Water-filling: sources reach their caps in this order. Assuming that only the preceding sources are capped
    # gives a candidate level (size per unit of weight) for the rest. No candidate exceeds the true level and the
    # correct assumption attains it, so take the maximum.
    ordered = with_running_totals(
        sources, [try_divide("cap", "weight"), "key"], ["cap", "weight", "source_size"]
    )
    ordered = ordered.withColumn(
        "budget", explode(lit(sorted({float(budget) for budget in budgets})))
    )
    remaining_size = col("budget") * col("total_source_size") - (
        col("running_cap") - col("cap")
    )
    remaining_weight = col("total_weight") - col("running_weight") + col("weight")
    levels = (
        ordered.filter("weight > 0")
        .groupBy("budget")
        .agg(F.max(remaining_size / remaining_weight).alias("level"))
    )

    target = least(col("cap").cast("double"), col("level") * col("weight"))
    passes = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast("int")
    joined = ordered.join(broadcast(levels), "budget", "left")
    return joined.select(
        "source",
        "key",
        "source_size",
        "budget",
        target.alias("target"),
        passes.alias("passes"),
    )


def _compute_thresholds(
    hashed_df: DataFrame, targets: DataFrame, stage: Stage
) -> DataFrame:
    """Find the hash threshold per source and budget that best matches the target remaining after full passes."""
    remainder = col("target") - col("passes") * col("source_size")
    searches = targets.select(
        "key", "budget", lit(0).cast("long").alias("parent"), remainder.alias("wanted")
    )
    threshold_dfs = []
    for shift in range(_POSITION_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        hashed_df = hashed_df.select(
            "key", "position", "size", shiftright("position", shift).alias("bucket")
        )
        boundaries = stage(_find_boundary_buckets(hashed_df, searches))
        is_included = (2 * col("wanted") >= col("size")).cast("long")
        threshold = shiftleft(col("bucket") + is_included, shift).alias("threshold")
        threshold_dfs.append(
            boundaries.filter("indivisible").select("key", "budget", threshold)
        )

        buckets_to_refine = boundaries.filter("NOT indivisible")
        if buckets_to_refine.isEmpty():
            break
        hashed_df = stage(
            hashed_df.join(buckets_to_refine, ["key", "bucket"], "left_semi")
        )
        searches = buckets_to_refine.select(
            "key", "budget", col("bucket").alias("parent"), "wanted"
        )
    return reduce(DataFrame.union, threshold_dfs)


def _find_boundary_buckets(bucketed_df: DataFrame, searches: DataFrame) -> DataFrame:
    """For each search, find the bucket where the running total reaches ``wanted`` and the size needed from it."""
    parent_window = Window.partitionBy("key", "parent").orderBy("bucket")
    histogram = (
        bucketed_df.groupBy("key", "bucket")
        .agg(
            F.sum("size").alias("size"),
            (F.min("position") == F.max("position")).alias("indivisible"),
        )
        .withColumn("parent", shiftright("bucket", _BITS_PER_LEVEL))
        .withColumn("before", F.sum("size").over(parent_window) - col("size"))
    )
    candidates = histogram.join(searches, ["key", "parent"]).withColumn(
        "wanted", col("wanted") - col("before")
    )
    return candidates.filter("wanted > 0 AND wanted <= size").drop("parent", "before")
