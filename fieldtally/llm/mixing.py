"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

If a source's target is 1.4 times its size, every document is included once. The remaining 0.4 is a fixed-size
sample: documents are ranked by random odds divided by their inclusion odds, and the lowest ranks are selected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.execution import store_step
from fieldtally.operators.joins import lookup
from fieldtally.operators.ranking import number_rows

# Preference scores are integers below this value, so their sums do not depend on summation order.
_PREFERENCE_SCALE = 1000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` maps sources to weights (unlisted sources get 0), or is a sequence cycled over the sources in code
    point order, nulls last. The total budget is ``share`` times the corpus word count. Each source is capped at
    ``max_copies`` times its size, and the excess is redistributed by weight. Documents much shorter than ``stub_words``
    are less likely to be sampled. Of ``draws`` samples per source, the one closest to the target word count is used.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_copies: int = 3
    stub_words: int = 50
    draws: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or self.share < 0
            or min(self.max_copies, self.stub_words, self.draws) < 1
        ):
            raise ValueError(
                "weights and share must not be negative, and the counts must be positive"
            )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _sampling_units(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        *extra_cols,
        _source_key(F.col("source")).alias("source_key"),
        F.xxhash64(F.col("doc_id").cast("long"), text).alias("ticket"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("size"),
    )


def _preference(config: MixConfig) -> Column:
    return F.expr(f"{_PREFERENCE_SCALE} * size DIV (size + {config.stub_words})")


def _pareto_rank(config: MixConfig) -> Column:
    """Divide random odds by inclusion odds. Probabilities vary by preference, with word-weighted mean ``fraction``."""
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "draw", "ticket"), 12
    )
    uniform = (random_bits + 0.5) / 2.0**52
    inclusion_prob = F.col("fraction") + F.col("tilt") * (
        _preference(config) - F.col("mean_preference")
    )
    return F.try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            arg
            for name in weights
            for arg in (_source_key(F.lit(name)), F.lit(float(weights[name])))
        ]
        mapped_weight = F.try_element_at(F.create_map(*map_args), "source_key")
        return sources.withColumn("weight", F.coalesce(mapped_weight, F.lit(0.0)))
    numbered, _ = number_rows(sources, ["source_key"], "place", sources.columns)
    weight_cycle = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", F.get(weight_cycle, (F.col("place") % len(weights)).cast("int"))
    )


def _target_size(sources: DataFrame, config: MixConfig) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = F.col("source_size").cast("double") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return F.least(cap, F.col("weight") * words_per_weight)
        words_per_weight = next_estimate


def _allocate(units: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, full copies, and the inclusion probabilities and sample size for the remainder."""
    preference = _preference(config)
    totals = units.groupBy("source_key").agg(
        F.sum("size").alias("source_size"),
        F.count_if(F.col("size") > 0).alias("documents"),
        F.sum(preference).alias("preferences"),
        F.try_divide(F.sum(preference * F.col("size")), F.sum("size")).alias(
            "mean_preference"
        ),
    )
    sources = _with_weights(store_step(totals, "source-sizes"), config.weights)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_size = F.expr(
        "fraction * documents + tilt * (preferences - documents * coalesce(mean_preference, 0))"
    )
    allocation = (
        sources.withColumn("target", _target_size(sources, config))
        .withColumns({"whole": F.floor(rate), "fraction": rate - F.floor(rate)})
        .withColumn(
            "tilt", F.least("fraction", 1 - F.col("fraction")) / _PREFERENCE_SCALE
        )
        .withColumn("sample_size", F.round(expected_size).cast("long"))
    )
    return store_step(allocation, "source-allocation")


def _find_sample_cutoffs(counts: DataFrame, order_col: str) -> DataFrame:
    """For each source and draw, return the row at which the cumulative count reaches the sample size."""
    window = Window.partitionBy("source_key", "draw").orderBy(order_col)
    cumulative = counts.withColumns(
        {
            "rows_before": F.col("rows_before")
            + F.sum("rows").over(window)
            - F.col("rows"),
            "words_before": F.col("words_before")
            + F.sum("words").over(window)
            - F.col("words"),
        }
    )
    return cumulative.filter(
        "rows_before < sample_size AND sample_size <= rows_before + rows"
    )


def _build_sampling_plan(units: DataFrame, config: MixConfig) -> DataFrame:
    """Return the allocation with each source's selected ``draw`` and its cutoff rank, ``last_rank``.

    To avoid sorting a whole source, its ranks are counted in about sqrt(documents) buckets, and only the
    bucket containing the cutoff is sorted.
    """
    allocation = _allocate(units, config)
    ranked = (
        lookup(
            units.filter("size > 0"), allocation.filter("sample_size > 0"), "source_key"
        )
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(config.draws))))
        .withColumn("rank", _pareto_rank(config))
        .withColumn("cell", F.expr("floor(rank / (1 + rank) * sqrt(documents))"))
    )
    sample_keys = ["source_key", "draw", "sample_size"]
    aggs = [F.count("*").alias("rows"), F.sum("size").alias("words")]
    buckets = (
        ranked.groupBy(*sample_keys, "cell")
        .agg(*aggs)
        .selectExpr("*", "0L AS rows_before", "0L AS words_before")
    )
    cutoff_buckets = store_step(
        _find_sample_cutoffs(buckets, "cell").drop("rows", "words"), "last-cells"
    )
    ranks = lookup(ranked, cutoff_buckets, [*sample_keys, "cell"]).withColumn(
        "wanted", F.expr("fraction * source_size")
    )
    ranks = ranks.groupBy(
        *sample_keys, "wanted", "rows_before", "words_before", "rank"
    ).agg(*aggs)
    draw_result = F.expr(
        "struct(abs(words_before + words - wanted) AS miss, draw, rank AS last_rank)"
    )
    best_draws = (
        _find_sample_cutoffs(ranks, "rank")
        .groupBy("source_key")
        .agg(F.min(draw_result).alias("best"))
    )
    return store_step(
        allocation.join(
            best_draws.select("source_key", "best.*"), "source_key", "left"
        ),
        "mix-plan",
    )


def _with_copies(
    units: DataFrame, plan: DataFrame, config: MixConfig, skew_reference: DataFrame
) -> DataFrame:
    is_sampled = F.coalesce(_pareto_rank(config) <= F.col("last_rank"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("whole") + is_sampled.cast("long")
    ).otherwise(0)
    return lookup(units, plan, "source_key", skewed_like=skew_reference).withColumn(
        "copies", copies.cast("int")
    )


def mix_allocation(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    Null is treated as its own source. Null or blank text has size 0 and no copies. Sampling is deterministic given
    the seed, ids and texts. Duplicate rows are counted separately but sampled together, so a sample may exceed its
    planned size. Other columns are ignored, and empty input produces empty output.
    """
    units = store_step(
        _sampling_units(
            docs, F.col("doc_id").cast("long"), F.col("source").cast("string")
        ),
        "mix-units",
    )
    mixed = _with_copies(units, _build_sampling_plan(units, config), config, units)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy assigned by :func:`mix_allocation`."""
    units = store_step(_sampling_units(docs), "mix-units")
    mixed = _with_copies(
        _sampling_units(docs, F.struct("*").alias("row")),
        _build_sampling_plan(units, config),
        config,
        units,
    )
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )
