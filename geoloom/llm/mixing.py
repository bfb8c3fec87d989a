"""Mix sources to target weights by capped water-filling, using only Spark SQL."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, least, lit, when

from geoloom.functions.expressions import columns
from geoloom.functions.sampling import DEFAULT_SEED, random_fraction
from geoloom.llm.expressions import WORD_PATTERN
from geoloom.operators.joins import broadcast_if_small
from geoloom.operators.ordering import with_global_row_number
from geoloom.session import enable_skew_join
from geoloom.storage.scratch import materialize

# Each pass of the search for a source's sampling cutoff narrows the range by this factor.
_DRAW_RANGES = 256


def with_size(documents: DataFrame) -> DataFrame:
    """Add or replace ``size``, the word count of ``text`` (0 for null)."""
    return documents.withColumn(
        "size", expr(f"bigint(coalesce(regexp_count(text, {WORD_PATTERN}), 0))")
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_global_row_number(sources, ["source IS NULL", "source"], "place")
    weight = get(lit([float(w) for w in weights]), expr(f"int(place % {len(weights)})"))
    return ranked.select("source", weight.alias("weight"))


def allocate_target_sizes(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` size to each row of ``sources (source_size, weight)``.

    A budget of ``total_share`` times the total size is allocated by weight. Each source is capped
    at ``max_epochs`` times its size, and the excess is redistributed until none exceeds its cap. If
    all are capped, the mix is smaller than requested. Each pass collects one row to the driver.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, level * weight))
        level = next_level


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``documents (doc_id, source, size)``.

    Every document gets ``floor(target / source_size)`` copies. To fill the remainder, a source's
    documents are sampled for one extra copy, in a seeded random order based on ``doc_id``, until
    the target is met to within half a document. The result is deterministic.

    A null source is treated as a regular source, and a null size as 0. A source with no positive
    weight in ``weights (source, weight)``, or with zero size, gets no copies; multiple weights for
    a source are summed. Rows with the same id, including null, all count and are sampled together.
    Added columns replace existing ones of the same name. Empty input gives empty output.
    """
    if total_share < 0 or max_epochs < 0:
        raise ValueError("total_share and max_epochs must not be negative")
    enable_skew_join(documents.sparkSession)
    draw_expr = random_fraction(["doc_id"], "mix", seed)
    doc_sizes = materialize(
        documents.selectExpr("source", "coalesce(size, 0) size", f"{draw_expr} draw")
    )
    sources = materialize(
        doc_sizes.drop("draw")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            expr("coalesce(sum(size), 0) AS source_size"),
            expr("greatest(nanvl(double(sum(weight)), 0D), 0D) AS weight"),
        )
    )
    quotas = (
        allocate_target_sizes(sources, total_share, max_epochs)
        .selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS epochs"
        )
        .selectExpr("* EXCEPT (weight)", "target - epochs * source_size AS rest")
    )
    source_count = sources.count()
    plan = materialize(
        _join_on_source(
            quotas, _find_sampling_cutoffs(doc_sizes, quotas, source_count), "left"
        )
    )
    plan = broadcast_if_small(plan, source_count).alias("plan")

    input_df = documents.drop("source_size", "target", "copies").alias("document")
    has_extra_copy = f"coalesce({random_fraction(['document.doc_id'], 'mix', seed)} <= plan.last_draw, false)"
    return input_df.join(plan, expr("document.source <=> plan.source")).selectExpr(
        "document.*",
        "plan.source_size",
        "plan.target",
        f"plan.epochs + int({has_extra_copy}) AS copies",
    )


def explode_copies(documents: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding or replacing a zero-based ``copy_no`` column."""
    sampled = documents.drop("copy_no").filter("copies > 0")
    return sampled.selectExpr("*", "explode(sequence(0, copies - 1)) AS copy_no")


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, source_count: int
) -> DataFrame:
    """Find each source's highest ``draw`` that gets an extra copy, without sorting its documents.

    Each pass buckets the draws, sums the sizes per bucket and narrows the search to the bucket
    where the running total reaches the remaining quota, ``rest``, until it holds a single draw.
    """
    search_ranges = quotas.filter("rest > 0").selectExpr(
        "source", "0D AS low", "1D AS high", "rest"
    )
    preceding_size = (
        "sum(size) OVER (PARTITION BY source ORDER BY low) - size AS before"
    )
    for depth in count(1):
        buckets = (
            _join_on_source(
                doc_sizes,
                broadcast_if_small(search_ranges.drop("size"), source_count),
                "inner",
            )
            .filter("draw BETWEEN low AND high")
            .groupBy("source", "rest", expr(f"floor(draw * {_DRAW_RANGES**depth}D)"))
            .agg(*columns("sum(size) AS size", "min(draw) AS low", "max(draw) AS high"))
        )
        search_ranges = materialize(
            buckets.selectExpr("source", "low", "high", "size", "rest", preceding_size)
            .filter("before < rest AND rest <= before + size")
            .selectExpr("source", "low", "high", "size", "rest - before AS rest")
        )
        if search_ranges.filter("low < high").isEmpty():
            # Draws are multiples of 2**-53, so subtracting that excludes only the boundary draw.
            cutoff_expr = f"if(size / 2 < rest, low, low - {2**-53}D) AS last_draw"
            return search_ranges.selectExpr("source", cutoff_expr)


def _join_on_source(rows: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    renamed = lookup_df.withColumnRenamed("source", "its_source")
    return rows.join(renamed, expr("source <=> its_source"), how).drop("its_source")
