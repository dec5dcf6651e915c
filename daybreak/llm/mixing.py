"""Mix sources to target weights using capped water-filling.

A word budget is allocated to the sources by weight. A source whose allocation would exceed
``max_epochs`` epochs is capped, and the excess is redistributed to the other sources by weight.
Each source is then repeated for as many full epochs as fit, and a seeded sample fills the remainder.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from daybreak.llm.columns import column, unique_column_name, word_count
from daybreak.operators.joins import NARROW_ROW_BYTES, lookup_join
from daybreak.sources.scratch import checkpoint

DRAW_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    max_epochs: int = 3,
    budget_share: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute the number of copies of each document in the mix; use :func:`repeat_rows` to expand them.

    ``weights`` contains the source column and ``weight``. The budget is ``budget_share`` times the total word
    count. Adds ``size`` (word count), the source's ``source_size`` and ``target``, and ``copies``.
    Each source's sampled word count is within half a document of its target. Sampling depends only on
    the rows and the seed, not on partitioning.

    Null is treated as a regular source, and null or empty texts have size 0. Sources with no words or
    no positive weight are not sampled. Rows with the same id and text are sampled as one document
    and get the same ``copies``. If the budget exceeds the combined caps, every source stops at its cap.
    Empty input returns an empty result. Existing columns with these four names are overwritten.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "max_epochs must be at least 1, and budget_share must not be negative"
        )
    # Wrap the source in an array to make the join key null-safe.
    source = array(column(source_column))
    size = word_count(column(text_column))
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), column(id_column), column(text_column)), 64 - DRAW_BITS
    )

    doc_sizes = checkpoint(
        docs.select(
            source.alias("source"), size.alias("size"), sample_hash.alias("draw")
        )
    )
    source_weights = weights.groupBy(source.alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_stats = checkpoint(
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .join(source_weights, "source", "left")
        .withColumn("cap", col("source_size") * max_epochs)
    )
    total_words, plan_bytes = source_stats.selectExpr(
        "coalesce(sum(source_size), 0)",
        f"coalesce(sum({NARROW_ROW_BYTES} + octet_length(string(source))), 0)",
    ).first()
    quotas = _compute_quotas(
        source_stats, _solve_water_level(source_stats, budget_share * total_words)
    )
    plans = quotas.join(
        _compute_cutoffs(doc_sizes, quotas, plan_bytes), "source", "left"
    )
    return _apply_sampling_plans(docs, plans, plan_bytes, source, size, sample_hash)


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``copies`` times, adding a zero-based ``epoch`` column.

    Rows with null ``copies`` are dropped, and an existing ``epoch`` column is overwritten.
    """
    return mixed_df.filter("copies > 0").withColumn(
        "epoch", expr("explode(sequence(0, copies - 1))")
    )


def _solve_water_level(source_stats: DataFrame, budget: float) -> float:
    """Return the words per unit of weight for uncapped sources, or infinity if all sources are capped."""
    level = -1.0
    while True:
        is_capped = col("weight") * level >= col("cap")
        capped_words, uncapped_weight = (
            source_stats.filter("weight > 0")
            .agg(
                F.sum(when(is_capped, col("cap"))),
                F.sum(when(~is_capped, col("weight"))),
            )
            .first()
        )
        if uncapped_weight is None:
            return math.inf
        next_level = (budget - (capped_words or 0)) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level


def _compute_quotas(source_stats: DataFrame, level: float) -> DataFrame:
    """Compute each source's target and split it into full epochs (``whole``) and a ``remainder`` in words."""
    target = when(
        col("weight") > 0, least(col("weight") * level, col("cap"))
    ).otherwise(0.0)
    return (
        source_stats.withColumn("target", target)
        .withColumn("whole", expr("coalesce(int(try_divide(target, source_size)), 0)"))
        .withColumn("remainder", expr("target - whole * source_size"))
    )


def _compute_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, plan_bytes: int
) -> DataFrame:
    """Compute each source's ``cutoff`` so the total size of documents with a lower ``draw`` best fits its remainder.

    A cumulative sum over an entire source would run in a single task. Instead, its n sample hashes are
    bucketed into about sqrt(n) ranges, and only the bucket where the sum reaches the remainder is searched.
    """
    bucket_widths = quotas.filter("remainder > 0").selectExpr(
        "source", "remainder", f"ceil({1 << DRAW_BITS} / sqrt(documents)) AS width"
    )
    bucketed_df = lookup_join(
        doc_sizes, bucket_widths, ["source"], "inner", plan_bytes
    ).withColumn("range", expr("draw DIV width"))
    cutoff_buckets = (
        bucketed_df.groupBy("source", "remainder", "range")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "wanted",
            expr(
                "remainder - (sum(size) OVER (PARTITION BY source ORDER BY range) - size)"
            ),
        )
        .filter("wanted >= 0 AND wanted < size")
        .select("source", "range", "wanted")
    )
    return (
        lookup_join(
            bucketed_df, cutoff_buckets, ["source", "range"], "inner", plan_bytes
        )
        .groupBy("source", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "too_far",
            expr(
                "sum(size) OVER (PARTITION BY source ORDER BY draw) - size / 2 > wanted"
            ),
        )
        .groupBy("source")
        .agg(
            expr("coalesce(min(draw) FILTER (WHERE too_far), max(draw) + 1) AS cutoff")
        )
    )


def _apply_sampling_plans(
    docs: DataFrame,
    plans: DataFrame,
    plan_bytes: int,
    source: Column,
    size: Column,
    sample_hash: Column,
) -> DataFrame:
    join_key = unique_column_name(docs, "source_key")
    plan_col = unique_column_name(docs, "plan")
    plan_lookup = plans.selectExpr(
        f"source AS {join_key}",
        f"struct(source_size, target, whole, cutoff) AS {plan_col}",
    )
    plan = col(plan_col)
    copies = plan["whole"] + when(sample_hash < plan["cutoff"], 1).otherwise(0)
    return (
        lookup_join(
            docs.withColumn(join_key, source),
            plan_lookup,
            [join_key],
            table_bytes=plan_bytes,
        )
        .withColumns(
            {
                "size": size,
                "source_size": plan["source_size"],
                "target": plan["target"],
                "copies": copies,
            }
        )
        .drop(join_key, plan_col)
    )
