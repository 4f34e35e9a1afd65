"""Suffix array and longest common prefix (LCP) construction by prefix doubling over DataFrames.

The input has one row per symbol: ``sequence`` and ``pos`` give its position, and ``symbol`` is a
long. A suffix extends to the end of its *stretch*, a run of consecutive positions, so the caller
ends a stretch by leaving a gap in ``pos``. ``remaining`` must hold the suffix length and
``stretch_length`` the stretch length.

Level k assigns every suffix a *rank* based on its first 2**k symbols. Ranks preserve lexicographic
order, so the ``names`` column, which holds a suffix's rank at each level, sorts like the suffix.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearily.frames import union_by_name
from wearily.llm.ordering import with_index, with_ordinals
from wearily.llm.tables import stored

# The final rank and the length identify a suffix and are cheaper to shuffle than the rank array.
SUFFIX_ID = ["name", "remaining"]

# Rank for positions past the end of a stretch; sorts before all other ranks.
_END_SENTINEL = -1


def rank_suffixes(symbols_df: DataFrame) -> DataFrame:
    """Replace ``symbol`` with ``names``, a rank array that preserves suffix equality and order.

    Each level sorts the distinct pairs of a rank and the rank one span ahead. A stretch is excluded
    from later levels once the span exceeds its length, and iteration stops when a level breaks no
    ties. ``name`` holds the final rank.
    """
    ranked_df = symbols_df.withColumn("names", F.array("symbol")).drop("symbol")
    finished_dfs, span = [], 1
    while True:
        level_df = stored(_with_rank_pairs(ranked_df, span), "suffix-names")
        active_df = level_df.where(F.col("stretch_length") >= span)
        pairs_df = with_ordinals(
            active_df.select("head", "tail").distinct(), ["head", "tail"]
        )
        if pairs_df.groupBy("head").count().where("count > 1").isEmpty():
            finished_dfs.append(level_df)
            break
        finished_dfs.append(level_df.where(F.col("stretch_length") < span))
        reranked_df = active_df.join(pairs_df, ["head", "tail"])
        ranked_df = reranked_df.withColumn(
            "names", F.array_append("names", F.col("ordinal"))
        )
        ranked_df = ranked_df.drop("head", "tail", "ordinal")
        span = 2 * span
    # Truncate after the first rank that covers the whole suffix; later ranks depend on how many
    # levels its stretch stayed active.
    num_levels = F.length(F.bin("remaining")) + 1
    suffixes_df = (
        union_by_name(finished_dfs)
        .drop("head", "tail")
        .withColumn("names", F.slice("names", 1, num_levels))
    )
    return suffixes_df.withColumn("name", F.element_at("names", -1))


def build_suffix_array(suffixes_df: DataFrame) -> DataFrame:
    """Build the suffix array from :func:`rank_suffixes` output, with one row per distinct suffix.

    Returns ``name``, ``remaining``, ``copies`` (occurrence count), ``first`` (sequence and position
    of the first occurrence), ``ordinal`` and ``index`` (position in the array), and ``lcp`` (length
    of the longest common prefix with the previous entry).
    """
    distinct_df = suffixes_df.groupBy(SUFFIX_ID).agg(
        F.any_value("names").alias("names"),
        F.count("*").alias("copies"),
        F.min(F.struct("sequence", "pos")).alias("first"),
    )
    entries_df = with_index(with_ordinals(distinct_df, ["names"]))
    previous_df = entries_df.select(
        (F.col("index") + 1).alias("index"),
        F.col("first").alias("other"),
        F.col("names").alias("other_ahead"),
        F.col("remaining").alias("other_remaining"),
    )
    pairs_df = entries_df.withColumnRenamed("names", "first_ahead").join(
        previous_df, "index", "left"
    )
    # Each step advances by the longest matching span, so step sizes strictly decrease.
    can_extend = (F.col("step") > 1) & (F.col("lcp") < F.col("other_remaining"))
    step_dfs = [_advance_lcp(pairs_df.withColumn("lcp", F.lit(0)))]
    reachable_df = _filter_reachable_suffixes(
        suffixes_df, step_dfs[0].where(can_extend)
    )
    while not (pending_df := step_dfs[-1].where(can_extend)).isEmpty():
        for side in ("first", "other"):
            pending_df = _with_ranks_at_lcp(pending_df, reachable_df, side)
        step_dfs.append(_advance_lcp(pending_df))
    return (
        union_by_name(step_dfs)
        .where(~can_extend)
        .drop("other", "other_remaining", "step")
    )


def _with_rank_pairs(ranked_df: DataFrame, span: int) -> DataFrame:
    """Add the latest rank as ``head`` and the rank ``span`` positions ahead as ``tail``."""
    lead_rank = F.lead("head", span).over(Window.partitionBy("sequence").orderBy("pos"))
    tail = F.when(F.col("remaining") > span, lead_rank).otherwise(_END_SENTINEL)
    return ranked_df.withColumn("head", F.element_at("names", -1)).withColumn(
        "tail", tail
    )


def _longest_equal_span(left_ranks: Column, right_ranks: Column) -> Column:
    matches = F.filter(
        F.zip_with(left_ranks, right_ranks, lambda a, b: a == b), lambda x: x
    )
    num_levels = F.array_size(matches)
    return F.when(num_levels > 0, F.pow(2, num_levels - 1).cast("int")).otherwise(0)


def _advance_lcp(pairs_df: DataFrame) -> DataFrame:
    """Increment ``lcp`` by ``step``, the longest span on which both sides' next ranks match."""
    step = _longest_equal_span(F.col("first_ahead"), F.col("other_ahead"))
    advanced_df = pairs_df.withColumn("step", step).withColumn(
        "lcp", F.col("lcp") + F.col("step")
    )
    return stored(advanced_df.drop("first_ahead", "other_ahead"), "common-prefixes")


def _filter_reachable_suffixes(
    suffixes_df: DataFrame, pairs_df: DataFrame
) -> DataFrame:
    """Keep only the suffixes that later LCP steps can reach, to avoid a full scan per step.

    For each pair, the later steps sum to less than the first step.
    """
    sides_df = pairs_df.select("step", F.inline(F.array("first", "other")))
    bounds_df = sides_df.groupBy("sequence").agg(
        F.min(F.col("pos") + F.col("step")).alias("nearest"),
        F.max(F.col("pos") + 2 * F.col("step").cast("long")).alias("farthest"),
    )
    reachable_df = suffixes_df.join(bounds_df, "sequence").where(
        "pos BETWEEN nearest AND farthest"
    )
    return stored(reachable_df.select("sequence", "pos", "names"), "suffixes-ahead")


def _with_ranks_at_lcp(
    pairs_df: DataFrame, suffixes_df: DataFrame, side: str
) -> DataFrame:
    """Add the ranks of the suffix at offset ``lcp`` in ``side``; null if its stretch ends there."""
    ranks_df = suffixes_df.withColumnRenamed("names", f"{side}_ahead")
    join_keys = {
        "sequence": F.col(f"{side}.sequence"),
        "pos": F.col(f"{side}.pos") + F.col("lcp"),
    }
    return (
        pairs_df.withColumns(join_keys)
        .join(ranks_df, list(join_keys), "left")
        .drop(*join_keys)
    )
