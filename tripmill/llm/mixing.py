"""Mix corpus sources to target weights using systematic sampling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.frames import (
    ensure_parallelism,
    store,
    with_prefix_sums,
    text_or_empty,
)
from tripmill.llm.words import WORD_PATTERN
from tripmill.operators.joins import null_safe_join

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its word count in ``source_size``.
WeightingFn = Callable[[DataFrame], DataFrame]

# Expected copy counts use fixed-point integers, so their sums don't depend on summation order.
_FIXED_POINT_SCALE = 1 << 24


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingFn:
    """Assign weights by source name. ``None`` matches the null source, and unlisted sources get ``default``."""
    if min(default, *weights.values(), 0) < 0:
        raise ValueError("A weight can't be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return null_safe_join(sources, weights_df, ["source"], "left").fillna(
            float(default), ["weight"]
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightingFn:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(
            sources, [], [F.col("source").asc_nulls_last()], turn=F.lit(1)
        )
        weights = F.lit([float(weight) for weight in cycle])
        return ranked.withColumn(
            "weight", F.get(weights, (F.col("turn") % len(cycle)).cast("int"))
        ).drop("turn")

    return add_weights


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weighted share of ``budget`` * total words, capped at ``max_epochs`` epochs.

    This is water-filling: repeatedly redistributing the shortfall of capped sources converges to a single level of
    words per unit of weight. Sources reach their caps in order of cap / weight. Capping the wrong number of sources
    gives a lower level, so the maximum candidate level is the correct one and no iteration is needed.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    active_sources = sources.where(weight > 0)
    cumulative = with_prefix_sums(
        active_sources,
        [],
        [cap / weight, "source"],
        capped_words=cap,
        capped_weight=weight,
    )
    remaining_words = sources.agg(F.sum("source_size")).scalar() * float(
        budget
    ) - F.col("capped_words")
    remaining_weight = active_sources.agg(F.sum(weight)).scalar() - F.col(
        "capped_weight"
    )
    levels = cumulative.select(
        (remaining_words / F.greatest(remaining_weight, weight)).alias("level")
    )
    level = levels.agg(F.max("level")).first()[0] or 0.0
    return sources.withColumn(
        "target", F.when(weight > 0, F.least(cap, weight * level)).otherwise(0.0)
    )


def plan_mix(
    docs: DataFrame,
    weighting: WeightingFn,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to sample.

    A document's expected copy count is its source's target / source size. These counts are accumulated per source from
    a random offset, and a document is sampled once for each integer its interval crosses, so it gets its expected count
    rounded up or down. Sorting documents by size keeps a source's sampled word count within its longest document's
    size of the target. The sample depends on the seed and the rows, but not on row order.

    Returns each row's ``doc_id``, ``source``, ``text_hash``, ``size`` in words, ``source_size``, ``target`` and
    ``copies``. Null text has zero words, and a null source or id is treated as a regular value. Each duplicate row is a
    separate document with its own interval, so heavy duplication doesn't skew a source away from its target.
    Sources with zero words or weight are not sampled. Other columns are ignored, and empty input returns no rows.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget can't be negative, and max_epochs must be positive"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    rows = ensure_parallelism(docs.select("doc_id", "source", "text")).select(
        *_row_key_columns(), word_count.alias("size")
    )
    # This tiebreaker only lets duplicate rows be split across tasks. They are identical, so their order doesn't matter.
    doc_sizes = store(rows.withColumn("number", F.monotonically_increasing_id()))
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(
        store(weighting(sources)), budget, max_epochs
    ).select("source", "source_size", "target")

    expected_copies = F.coalesce(
        F.round(F.try_divide("target", "source_size") * _FIXED_POINT_SCALE), F.lit(0)
    ).cast("long")
    sort_keys = [
        "size",
        F.xxhash64("doc_id", "text_hash", F.lit(seed)),
        "doc_id",
        "number",
    ]
    cumulative = with_prefix_sums(
        null_safe_join(doc_sizes, targets, ["source"]),
        ["source"],
        sort_keys,
        before=expected_copies,
    )
    start = F.col("before") + F.pmod(
        F.xxhash64("source", F.lit(seed)), F.lit(_FIXED_POINT_SCALE)
    )
    return cumulative.withColumn(
        "copies",
        F.floor((start % _FIXED_POINT_SCALE + expected_copies) / _FIXED_POINT_SCALE),
    ).drop("before", "number")


def mix_sources(
    docs: DataFrame,
    weighting: WeightingFn,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, with all its columns, repeated according to ``plan_mix``."""
    plan = plan_mix(docs, weighting, budget, max_epochs, seed)
    by_document = plan.groupBy(
        F.struct("doc_id", "source", "text_hash").alias("document")
    )
    copy_counts = store(
        by_document.agg(
            F.count("*").alias("rows"), F.sum("copies").alias("copies")
        ).where(F.col("copies") > 0)
    )
    keyed_rows = docs.select(
        F.struct(*_row_key_columns()).alias("document"), F.struct("*").alias("row")
    )
    sampled = _distribute_copies(keyed_rows, copy_counts)
    return sampled.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _distribute_copies(keyed_rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return each ``row`` with its share of the ``copies`` sampled for all ``rows`` with the same id, source and text.

    Rows are numbered only when the copies don't divide evenly among them, which can only happen for duplicates.
    """
    is_divisible = F.col("copies") % F.col("rows") == 0
    sampled = keyed_rows.join(copy_counts.where(is_divisible), "document").withColumn(
        "nth", F.lit(0)
    )
    if not copy_counts.where(~is_divisible).isEmpty():
        duplicates = store(
            keyed_rows.join(copy_counts.where(~is_divisible), "document").withColumn(
                "tie", F.monotonically_increasing_id()
            )
        )
        sort_keys = [F.xxhash64(F.col("row").cast("string")), "tie"]
        sampled = sampled.unionByName(
            with_prefix_sums(duplicates, ["document"], sort_keys, nth=F.lit(1)).drop(
                "tie"
            )
        )
    return sampled.select(
        "row", F.floor((F.col("copies") + F.col("nth")) / F.col("rows")).alias("copies")
    )


def _row_key_columns() -> list[Column]:
    return [
        F.col("doc_id"),
        F.col("source"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]
