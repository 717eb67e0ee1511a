"""Mixing sources to target weights, by repeating and thinning their documents.

Only built-in functions run. Texts are never grouped by source: sizes are summed, and each source's rate
is joined back, so neither a huge source nor a huge number of sources ends up in one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.corpus import (
    null_safe_key,
    split_words,
    stored_result,
    text_or_empty,
)
from factorloom.operators.skew import with_running_totals, salted_join
from factorloom.sources.scratch import materialize

SOURCE_SALTS = 64


@dataclass(frozen=True)
class MixtureConfig:
    """What a mix should hold, in words.

    ``weights`` maps sources to weights, and gives the others none. A sequence is instead dealt out to the
    sources again and again, by code point and with the null source last. The sources share ``budget`` times
    the size of the corpus by weight. No target exceeds ``max_repeats`` times its source's size; the excess
    goes to the other sources, again by weight.

    A few long documents can take a small source far from its target. So each source tries ``n_seeds`` seeds
    from ``seed`` on, and draws with the one that comes nearest.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    n_seeds: int = 16

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_repeats) < 0
            or self.n_seeds < 1
        ):
            raise ValueError(
                "A mixture needs weights and a seed, and none of its numbers may be negative"
            )


def plan_sampling(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Per input row: the whole ``row``, its ``size``, its source's figures and its number of ``copies``.

    The source's figures are ``source_size``, ``target`` and their ratio, the ``rate``. A document gets
    floor(rate) copies, and one more if a hash of its ``doc_id`` falls below the rate's fraction, so reruns and
    retries agree. A null text has size 0, null is a source of its own, and a source without words has rate 0.
    Rows that repeat a ``doc_id``, or have none, all count and share one draw. A long text is counted whole and
    never cut, so it may take its source past the target. Columns may have any names, and no rows give no rows.
    """
    sized = docs.select(
        "doc_id",
        F.struct("*").alias("row"),
        null_safe_key(F.col("source")).alias("source_key"),
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
    )
    rates = stored_result(
        docs.sparkSession,
        lambda: _compute_sampling_rates(materialize(sized.drop("row")), mixture),
    )
    copies = _sample_copy_count(F.col("seed")).alias("copies")
    return _join_source_stats(sized, rates).select(
        "row", "size", "source_size", "target", "rate", copies
    )


def mix_documents(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Every row, unchanged, as often as ``plan_copies`` says."""
    planned = plan_sampling(docs, mixture).filter("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _join_source_stats(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return salted_join(rows, sources, ["source_key"], ["doc_id"], salts=SOURCE_SALTS)


def _sample_copy_count(seed: Column) -> Column:
    draw = F.shiftrightunsigned(
        F.xxhash64(seed.cast("long"), F.col("doc_id").cast("long")), 11
    ) / float(2**53)
    return F.floor("rate") + (draw < F.col("rate") % 1).cast("long")


def _compute_sampling_rates(sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``rate`` and the ``seed`` of its draws."""
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    rates = materialize(
        _allocate_budget(_assign_source_weights(sources, mixture.weights), mixture)
    )

    def trial(seed: int) -> Column:
        miss = F.abs(
            F.sum(F.col("size") * _sample_copy_count(F.lit(seed))) - F.col("target")
        )
        return F.struct(miss.alias("miss"), F.lit(seed).cast("long").alias("seed"))

    trials = F.array(*(trial(mixture.seed + n) for n in range(mixture.n_seeds)))
    return (
        _join_source_stats(sizes, rates)
        .groupBy(*rates.columns)
        .agg(F.array_min(trials)["seed"].alias("seed"))
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        names = F.array(*(null_safe_key(F.lit(name)) for name in weights))
        by_name = F.map_from_arrays(
            names, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(by_name[F.col("source_key")], F.lit(0.0))
        )
    ranked = with_running_totals(
        sources.withColumn("n", F.lit(1)), [], ["source_key"], ["n"]
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("n_before") % len(weights)).cast("int"),
    )
    return ranked.select("source_key", "source_size", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Find the words per unit of weight at which the capped targets add up to the budget.

    Sources reach their caps in the order of size per weight. Supposing that just those before some source are
    capped never overstates that level, and gives it exactly for the first uncapped one. So it is the maximum.
    """
    sources = materialize(sources)
    weighed = sources.filter("weight > 0").withColumn(
        "room", F.col("source_size") / F.col("weight")
    )
    totals = with_running_totals(
        weighed, [], ["room", "source_key"], ["source_size", "weight"]
    )
    budget = float(mixture.budget * (sources.agg(F.sum("source_size")).first()[0] or 0))
    left = budget - mixture.max_repeats * F.col("source_size_before")
    weight_left = F.greatest(F.col("weight_total") - F.col("weight_before"), "weight")
    level = totals.agg(F.max(left / weight_left)).first()[0] or 0.0

    most = F.lit(float(mixture.max_repeats))
    target = F.least(most * F.col("source_size"), level * F.col("weight"))
    rate = F.least(
        most, F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    )
    return sources.select(
        "source_key", "source_size", target.alias("target"), rate.alias("rate")
    )
