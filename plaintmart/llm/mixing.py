"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using built-in Spark functions.

Among all sampling rates that meet each source's token target, the mix uses those that minimise the
KL divergence from the original token distribution while preserving the corpus's proportions of short and
long documents. The solution is an exponential tilt: rate = min(cap, exp(source dual + length-class dual)).

Source targets are met exactly. The length proportions are soft constraints, since the targets may make them
infeasible. Given the few class duals, each source's dual is solved within its own row. Each Newton step on
the class duals then needs one aggregation over the sources, so sources are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
)

from plaintmart.functions.arrays import let
from plaintmart.llm.frames import settle, temp_column_name, with_fields
from plaintmart.operators.frames import named
from plaintmart.operators.lookups import Lookup
from plaintmart.operators.numbering import assign_surrogate_keys

# Length class k starts at size 4**k, so 32 classes cover every possible size.
LENGTH_CLASSES = 32

# Documents of each source and length class are hashed into buckets, and rates are rounded per bucket.
NUM_SAMPLING_BUCKETS = 1024

# A class whose rates are tilted by a factor f may deviate from its target share by a factor of f ** SLACK.
SLACK = 0.1

# Newton's method stops when at most this fraction of all tokens is in the wrong class.
TOLERANCE = 1e-4
MAX_STEP = 4.0
MAX_EVALUATIONS = 40


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to each distinct ``source``, in code point order with null last."""
    sources, _ = settle(docs.select(col("source").cast("string")).distinct())
    sort_key = coalesce(concat(lit("0"), "source"), lit("1"))
    [ranked] = assign_surrogate_keys(
        sources.select(sort_key.alias("sortable")), {"rank": ["sortable"]}
    ).values()
    source = when(col("sortable") != "1", substr("sortable", lit(2)))
    weight = lit([float(weight) for weight in weights])[
        (col("rank") - 1) % len(weights)
    ]
    return ranked.rows.select(*named(source=source, weight=weight))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies to sample of each row of ``docs(doc_id, source, size)``, with ``size`` in tokens.

    A budget of ``budget_ratio`` times the total size is allocated by ``weights(source, weight)``. Each target is
    capped at ``max_copies`` times its source's size, and the excess is redistributed by weight. Adds
    ``source_size``, ``target``, the tilted sampling ``rate``, and ``copies`` (the rate rounded up or down).

    Null is treated as a regular source. Sources without a positive weight are not sampled, and duplicate weight
    rows are summed. Documents with a null or non-positive size get zero copies. Rounding is determined only by
    ``seed``, id and size, so it is consistent across reruns and duplicate rows. ``docs`` is scanned twice.
    """
    if max_copies < 1 or budget_ratio < 0:
        raise ValueError("max_copies is at least 1, and budget_ratio is not negative.")
    source = col("source").cast("string")
    size = greatest(col("size").cast("long"), lit(0))
    length_class = floor(log2(greatest(size, lit(1))) / 2).cast("int")
    bucket = pmod(xxhash64(lit(seed), "doc_id", size), lit(NUM_SAMPLING_BUCKETS))

    bucketed_docs = docs.select(
        *named(source=source, length_class=length_class, lot=bucket, size=size)
    )
    sources, _ = settle(_summarise_sources(bucketed_docs, weights))
    sources = sources.withColumn(
        "target", _target_tokens(sources, budget_ratio, max_copies)
    )
    duals = _solve_class_duals(sources.filter("target > 0"), max_copies)
    cell_plans = _round_copy_counts(
        _compute_sampling_rates(duals, max_copies), max_copies
    )
    plans = sources.select("source", "source_size", "target", inline(cell_plans))

    temp_col = temp_column_name()
    plan = col(temp_col)
    plan_lookup = (
        Lookup.measured(plans, "source").for_join().select(struct("*").alias(temp_col))
    )
    joined = docs.join(
        plan_lookup,
        source.eqNullSafe(plan.source) & (length_class == plan.length_class),
        "left",
    )
    fields = {
        "source_size": plan.source_size,
        "target": plan.target,
        "rate": when(size > 0, plan.rate).otherwise(0.0),
        "copies": when(
            size > 0, plan.whole + (bucket < plan.lots_rounded_up).cast("int")
        ).otherwise(0),
    }
    return with_fields(joined, struct(*named(**fields)), fields).drop(temp_col)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    return mixed_docs.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def _summarise_sources(bucketed_docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Aggregate to one row per source with its ``weight``, ``source_size`` and ``cells``, longest class first.

    Each cell holds the per-bucket token totals of one length class, so a row has at most
    ``LENGTH_CLASSES * NUM_SAMPLING_BUCKETS`` bucket totals regardless of the source's document count.
    """
    token_sum = F.sum("tokens")
    buckets = bucketed_docs.groupBy("source", "length_class", "lot").agg(
        F.sum("size").alias("tokens")
    )
    cells = buckets.groupBy("source", "length_class").agg(
        *named(tokens=token_sum, lots=sort_array(collect_list(struct("lot", "tokens"))))
    )
    source_weights = weights.select(
        col("source").cast("string"), col("weight").cast("double")
    ).dropna(subset="weight")
    cell = when(isnotnull("tokens"), struct("length_class", "tokens", "lots"))
    aggregations = named(
        weight=greatest(F.sum("weight"), lit(0.0)),
        source_size=token_sum,
        cells=sort_array(collect_list(cell), asc=False),
    )
    combined = cells.unionByName(source_weights, allowMissingColumns=True)
    return combined.groupBy("source").agg(*aggregations).dropna(subset="source_size")


def _target_tokens(sources: DataFrame, budget_ratio: float, max_copies: int) -> Column:
    """Compute source targets by water-filling: raise the tokens per unit weight until no more sources hit their cap."""
    cap = (max_copies * col("source_size")).cast("double")
    level = 0.0
    prev_uncapped_count = None
    while True:
        is_uncapped = col("weight") * level < cap
        total_tokens, capped_tokens, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_uncapped, 0.0).otherwise(cap)),
            F.sum(when(is_uncapped, col("weight"))),
            count_if(is_uncapped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_uncapped_count:
            return least(cap, col("weight") * level)
        level = max(
            level, (budget_ratio * total_tokens - capped_tokens) / uncapped_weight
        )
        prev_uncapped_count = uncapped_count


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _compute_sampling_rates(duals: np.ndarray, max_copies: int) -> Column:
    """Add a sampling ``rate`` to each of a source's ``cells``, given the class duals and the source's target.

    The sampled token count is a concave, piecewise linear function of the source's scale factor, with one
    segment for each choice of the most tilted cell still below the cap. The factor that meets the
    target is therefore the maximum of the per-segment solutions.
    """
    tilts = lit(np.exp(duals))

    def with_rates(cells: Column) -> Column:
        def solve_segment(last_uncapped: Column) -> Column:
            capped_tokens = _array_sum(
                F.filter(cells, lambda cell: cell.tilt > last_uncapped.tilt).tokens
            )
            tilted_tokens = transform(
                cells,
                lambda cell: (cell.tilt <= last_uncapped.tilt).cast("int")
                * cell.tilt
                * cell.tokens,
            )
            return try_divide(
                col("target") - max_copies * capped_tokens, _array_sum(tilted_tokens)
            )

        def apply_factor(factor: Column) -> Column:
            cap = lit(float(max_copies))
            return transform(
                cells,
                lambda cell: cell.withField("rate", least(cap, factor * cell.tilt)),
            )

        return let(
            greatest(array_max(transform(cells, solve_segment)), lit(0.0)), apply_factor
        )

    return let(
        transform(
            "cells", lambda cell: cell.withField("tilt", tilts[cell.length_class])
        ),
        with_rates,
    )


def _solve_class_duals(sources: DataFrame, max_copies: int) -> np.ndarray:
    """Minimise the convex dual with damped Newton steps, halving any that overshoot without reducing the gradient."""
    duals, damping = np.zeros(LENGTH_CLASSES), 1.0
    gradient, hessian = _compute_gradient_and_hessian(sources, duals, max_copies)
    for _ in range(MAX_EVALUATIONS):
        if np.abs(gradient).sum() <= TOLERANCE:
            break
        step = np.linalg.lstsq(hessian, -gradient, rcond=None)[0]
        new_duals = duals + damping * step / max(1.0, np.abs(step).max() / MAX_STEP)
        new_gradient, new_hessian = _compute_gradient_and_hessian(
            sources, new_duals, max_copies
        )
        if new_gradient @ step <= 0 or np.linalg.norm(new_gradient) < np.linalg.norm(
            gradient
        ):
            duals = new_duals
            gradient = new_gradient
            hessian = new_hessian
            damping = min(1.0, 2 * damping)
        else:
            damping /= 2
    return duals


def _compute_gradient_and_hessian(
    sources: DataFrame, duals: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian with respect to the class duals, per sampled token, in one aggregation.

    Tilting a class shifts tokens from each source's other classes in proportion to their uncapped sampled
    tokens. This is the Schur complement obtained by eliminating the source duals.
    """

    def uncapped_tokens(cell: Column) -> Column:
        return when(
            cell.rate < max_copies * (1 - 1e-12), cell.rate * cell.tokens
        ).otherwise(0.0)

    left, right = col("one"), col("other")
    cell_pairs = (
        sources.select(_compute_sampling_rates(duals, max_copies).alias("cells"))
        .select(transform("cells", lambda cell: cell.dropFields("lots")).alias("cells"))
        .select(
            "cells",
            _array_sum(transform("cells", uncapped_tokens)).alias("free"),
            explode_outer("cells").alias("one"),
        )
        .select("free", left, explode_outer("cells").alias("other"))
    )
    pair_totals = cell_pairs.groupBy(left.length_class, right.length_class).agg(
        F.sum(left.tokens),
        F.sum(left.rate * left.tokens),
        F.sum(try_divide(uncapped_tokens(left) * uncapped_tokens(right), col("free"))),
    )
    tokens, sampled_tokens, coupling = np.zeros((3, LENGTH_CLASSES, LENGTH_CLASSES))
    for row, column, *values in pair_totals.collect():
        tokens[row, column], sampled_tokens[row, column], coupling[row, column] = (
            value or 0.0 for value in values
        )

    mix_size = sampled_tokens.trace() or 1.0
    target_shares = tokens.diagonal() / (tokens.trace() or 1.0) * np.exp(-SLACK * duals)
    hessian = (np.diag(coupling.sum(axis=1)) - coupling) / mix_size + np.diag(
        SLACK * target_shares
    )
    # Round off floating-point noise from the summation order across tasks, so reruns take the same steps.
    return (sampled_tokens.diagonal() / mix_size - target_shares).round(
        9
    ), hessian.round(9)


def _round_copy_counts(cells: Column, max_copies: int) -> Column:
    """Round each cell's rate to ``whole`` copies per document, plus one for buckets below ``lots_rounded_up``.

    Each class's rounding error carries over to the next shorter class, where smaller documents allow finer
    adjustment. This keeps a source much closer to its target than independent rounding would.
    """

    def round_cell(state: Column, cell: Column) -> Column:
        base_copies = least(floor(cell.rate), lit(max_copies - 1)).cast("int")

        def round_bucket(acc: Column, bucket: Column) -> Column:
            should_round_up = (
                (acc.lots == NUM_SAMPLING_BUCKETS)
                & (2 * acc.owed >= bucket.tokens)
                & (cell.rate > 0)
            )
            return when(
                should_round_up, acc.withField("owed", acc.owed - bucket.tokens)
            ).otherwise(acc.withField("lots", least(acc.lots, bucket.lot)))

        def append_plan(acc: Column) -> Column:
            plan = struct(
                *named(
                    length_class=cell.length_class,
                    rate=cell.rate,
                    whole=base_copies,
                    lots_rounded_up=acc.lots,
                )
            )
            return struct(*named(owed=acc.owed, plans=concat(state.plans, array(plan))))

        initial_acc = struct(
            *named(
                owed=state.owed + (cell.rate - base_copies) * cell.tokens,
                lots=lit(NUM_SAMPLING_BUCKETS).cast("long"),
            )
        )
        return aggregate(cell.lots, initial_acc, round_bucket, append_plan)

    plans = array().cast(
        "array<struct<length_class: int, rate: double, whole: int, lots_rounded_up: bigint>>"
    )
    return aggregate(
        cells,
        struct(*named(owed=lit(0.0), plans=plans)),
        round_cell,
        lambda state: state.plans,
    )
