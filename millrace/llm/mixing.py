"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

Upsampling a source by 1.4 includes each document once, plus an extra copy with probability 0.4.
Independent sampling would only meet the target in expectation. Pivotal sampling uses dependent rounding
instead: it shifts probability between two documents, preserving their expected word count, until one is
selected or rejected. The other carries over to the next pair. These steps run in the nodes of a tree,
and each node passes its one undecided document to its parent, so a task only holds one node of a source
at a time, regardless of the source's size.

Only built-in Spark functions are used, and random draws are hash-based, so reruns are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import (
    skew_safe_join,
    join_to_documents,
    temp_column_name,
    stored,
)
from millrace.llm.words import WORD_PATTERN
from millrace.operators.ordered import with_running_totals

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_copies`` per document.

    ``fanout`` is the mean number of documents per node of the sampling tree.
    """

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fanout: int = 64

    def __post_init__(self):
        if self.share < 0 or self.max_copies < 1 or self.fanout < 2:
            raise ValueError(
                "share must not be negative, max_copies must be at least 1 and fanout at least 2"
            )


def named_weights(weights: Mapping[str | None, float]) -> WeightingFunction:
    """Weight sources by name. Unlisted sources get weight 0 and are excluded from the mix."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cycled_weights(weights: Sequence[float]) -> WeightingFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumns(
            {"is_null": F.col("source").isNull(), "one": F.lit(1)}
        )
        numbered = with_running_totals(
            flagged, {"number": "one"}, order_by=["is_null", "source"]
        )
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("number") - 1) % len(weights)
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightingFunction,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``unit`` per input row.

    Sizes are word counts. ``copies`` is ``target / source_size`` rounded up or down, or 0 if the text
    is null or has no words. A null source forms its own group. Rows with the same source, id and text
    form one sampling ``unit`` and get the same number of copies. Each source's last undecided unit is
    rounded to the nearest integer, so a source misses its target by at most half of its largest unit.
    """
    size = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("bigint")
    doc_sizes = stored(
        documents.select(
            "doc_id",
            "source",
            size.alias("size"),
            _sampling_unit_id(settings).alias("unit"),
        ),
        "sizes",
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources = stored(compute_source_targets(weight_fn(totals), settings), "targets")
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    doc_rates = skew_safe_join(doc_sizes, sources, ["source"]).withColumn(
        "chance", rate - F.floor(rate)
    )

    candidates = doc_rates.where((F.col("chance") > 0) & (F.col("size") > 0))
    selected = _sample_extra_copies(
        candidates, sources.agg(F.max("rows")).first()[0] or 0, settings
    ).withColumn("extra", F.lit(1))
    copies = (
        F.when(F.col("size") > 0, F.floor(rate) + F.zeroifnull("extra"))
        .otherwise(0)
        .cast("int")
    )
    plan = skew_safe_join(doc_rates, selected, ["source", "unit"], "left").withColumn(
        "copies", copies
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "unit"
    )


def mix(
    documents: DataFrame,
    weight_fn: WeightingFunction,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Replicate each document by its copy count from :func:`plan_mix`, preserving all columns."""
    unit_col = temp_column_name("unit")
    copies_col = temp_column_name("copies")
    selected = (
        plan_mix(documents, weight_fn, settings)
        .where(F.col("copies") > 0)
        .select("source", "unit", "copies")
    )
    plan = stored(selected.distinct().toDF("source", unit_col, copies_col), "mix")
    joined = join_to_documents(
        documents.withColumn(unit_col, _sampling_unit_id(settings)),
        plan,
        [unit_col, "source"],
    )
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(unit_col, copies_col)


def compute_source_targets(
    sources: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add a ``target`` word count proportional to ``weight``, capped at ``max_copies * source_size``.

    Any excess is redistributed by water-filling, so all uncapped sources get the same words per unit
    of weight. Sources saturate in order of cap / weight. Assuming that the first k are saturated and
    splitting the remainder among the rest never overestimates that level, and is exact for the correct
    k, so the level is the maximum over all k.
    """
    has_weight = F.col("weight") > 0
    capped = sources.withColumn("cap", settings.max_copies * F.col("source_size"))
    total_words, total_weight = capped.agg(
        F.sum("source_size"), F.sum(F.when(has_weight, F.col("weight")))
    ).first()
    weighted = capped.where(has_weight).withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    cumulative = with_running_totals(
        weighted, {"caps": "cap", "weights": "weight"}, order_by=["full_at", "source"]
    )
    remaining_words = float(settings.share) * (total_words or 0) - (
        F.col("caps") - F.col("cap")
    )
    remaining_weight = (total_weight or 0) - (F.col("weights") - F.col("weight"))
    level = (
        cumulative.agg(F.max(F.try_divide(remaining_words, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    target = F.when(
        has_weight, F.least(F.col("cap").cast("double"), level * F.col("weight"))
    ).otherwise(0.0)
    return capped.withColumn("target", target).drop("cap")


def _sampling_unit_id(settings: MixSettings) -> Column:
    return F.xxhash64(F.lit(settings.seed), "doc_id", "text")


def _sample_extra_copies(
    candidates: DataFrame, max_source_rows: int, settings: MixSettings
) -> DataFrame:
    """Return each ``source`` and ``unit`` sampled for an extra copy. ``mass`` is a unit's expected extra word count."""
    leaf = F.pmod("unit", F.ceil(F.col("rows") / settings.fanout)).alias("node")
    units = candidates.groupBy("source", leaf, "unit", "chance").agg(
        F.sum("size").alias("size")
    )
    undecided = units.withColumn("mass", F.col("chance") * F.col("size"))
    levels = []
    while not levels or settings.fanout ** len(levels) < max_source_rows:
        draw = F.pmod(F.xxhash64("unit", F.lit(len(levels))), 2**53) / 2**53
        node_units = F.sort_array(
            F.collect_list(F.struct("unit", "size", "mass", draw.alias("draw")))
        )
        nodes = undecided.groupBy("source", "node").agg(node_units.alias("entrants"))
        levels.append(
            stored(
                nodes.select(
                    "source", "node", _pivotal_sample(F.col("entrants")).alias("result")
                ),
                "duels",
            )
        )
        undecided = levels[-1].select(
            "source", F.floor(F.col("node") / settings.fanout).alias("node"), "result.*"
        )
    rounded_up = undecided.where(2 * F.col("mass") >= F.col("size")).select(
        "source", "unit"
    )
    return reduce(
        DataFrame.union,
        (level.select("source", F.explode("result.winners")) for level in levels),
        rounded_up,
    )


def _pivotal_sample(units: Column) -> Column:
    """Return a node's selected units (``winners``) and the ``unit``, ``size`` and ``mass`` of its undecided unit."""

    def make_state(pivot: Column, mass: Column, selected: Column) -> Column:
        return F.struct(
            pivot["unit"].alias("unit"),
            pivot["size"].alias("size"),
            mass.alias("mass"),
            selected.alias("winners"),
        )

    def pivotal_step(pivot: Column, candidate: Column) -> Column:
        total = pivot["mass"] + candidate["mass"]
        selected = pivot["winners"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            if_selected = make_state(
                donor,
                total - recipient["size"],
                F.concat(selected, F.array(recipient["unit"])),
            )
            return F.when(total >= recipient["size"], if_selected).otherwise(
                make_state(recipient, total, selected)
            )

        # Move the pivot to its maximum or minimum feasible mass, with probabilities that preserve its expected mass.
        max_mass = F.least(pivot["size"], total)
        min_mass = total - F.least(candidate["size"], total)
        pivot_receives = (
            candidate["draw"] * (max_mass - min_mass) < pivot["mass"] - min_mass
        )
        return F.when(pivot_receives, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    initial_state = make_state(
        units[0], units[0]["mass"], F.array().cast("array<bigint>")
    )
    return F.aggregate(F.slice(units, 2, F.size(units)), initial_state, pivotal_step)
