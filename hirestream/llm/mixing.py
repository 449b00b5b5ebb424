"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), in built-in functions.

Among all document rates that meet the constraints on words, the ones closest to uniform in relative
entropy are exponential tilts: ``min(max_copies, exp(source's multiplier + stratum's multiplier))``.
Each source's target is a hard constraint. That the strata, such as languages, keep their shares
of the corpus is a soft one, since the targets may not allow it.

Newton's method minimises the convex dual. Given the strata's multipliers, those of the sources
have a closed form, so they never leave the cluster: one aggregation per step returns only the
gradient and Hessian of the strata. The rates are then rounded into whole copies.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from hirestream.llm.arrays import let
from hirestream.llm.corpus import pack_columns, save_step, unpack_columns, split_words
from hirestream.operators.joins import lookup_join
from hirestream.operators.running import row_number, with_window_measures, running_sum

# The largest strata get a constraint each, and all others share one.
_MAX_STRATA = 32
# A stratum whose rates are tilted by a factor of e may miss its share by this part of it.
_SLACK = 0.05
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 200


def _source_join_key() -> Column:
    """The source as a join key that treats null as a value."""
    return struct("source")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each ``source`` with a ``weight``: ``cycle`` dealt out over the sources by code point, null last."""
    ordered = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    ranked = with_window_measures(
        save_step(ordered.withColumn("at", monotonically_increasing_id())),
        [],
        ["at"],
        n=row_number(),
    )
    weight = lit([float(value) for value in cycle])[
        ((col("n") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _aggregate_sources(sized: DataFrame, weights: DataFrame, strata: int) -> DataFrame:
    """One row per source with its ``weight``, its words, and their ``sizes`` stratum by stratum."""
    sizes = array(
        *(
            F.sum(when(col("stratum") == n, col("size")).otherwise(0))
            for n in range(strata)
        )
    )
    sources = sized.groupBy("key").agg(
        F.sum("size").alias("source_size"), sizes.alias("sizes")
    )
    weight = F.max("weight").cast("double").alias("weight")
    weighed = (
        weights.where("weight > 0").groupBy(_source_join_key().alias("key")).agg(weight)
    )
    return sources.join(weighed, "key", "left").fillna(0.0, ["weight"])


def _with_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Share ``scale`` times all words by weight, and share again what exceeds a source's ``max_copies``."""
    size = col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_full = (weight > 0) & (weight * level >= max_copies * size)
        sums = (F.sum(size), F.sum(when(is_full, size)), F.sum(when(~is_full, weight)))
        total, full_size, open_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        raised = (
            (scale * total - max_copies * full_size) / open_weight
            if open_weight
            else level
        )
        if raised <= level:
            return sources.withColumn(
                "target", least(weight * level, (max_copies * size).cast("double"))
            )
        level = raised


def _with_rates(
    sources: DataFrame, multipliers: np.ndarray, max_copies: int
) -> DataFrame:
    """Add the ``rates`` of each stratum that meet the source's target, given the strata's multipliers.

    Strata reach ``max_copies`` in the order of their tilts. Each guess of which ones have reached it
    implies a factor for the source, no guess overstates it, and the right guess is exact.
    """
    tilts = lit(np.exp(multipliers).tolist())

    def factor(limit: Column) -> Column:
        full = zip_with(
            "sizes", tilts, lambda size, tilt: when(tilt > limit, size).otherwise(0)
        )
        rest = zip_with(
            "sizes",
            tilts,
            lambda size, tilt: when(tilt > limit, 0).otherwise(size * tilt),
        )
        return try_divide(
            col("target") - max_copies * _array_sum(full), _array_sum(rest)
        )

    def rates(own: Column) -> Column:
        return transform(tilts, lambda tilt: least(own * tilt, lit(float(max_copies))))

    return sources.withColumn(
        "rates", let(coalesce(array_max(transform(tilts, factor)), lit(0.0)), rates)
    )


def _derivatives(
    rated: DataFrame, strata: int, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """The words that each stratum gets, and how they change with the strata's multipliers."""
    free = zip_with(
        "sizes",
        "rates",
        lambda size, rate: when(rate < max_copies, size * rate).otherwise(0.0),
    )
    cells = rated.withColumn("free", free).select(
        "*", posexplode("free").alias("row", "own")
    )
    cells = cells.withColumn("all_free", _array_sum(col("free"))).select(
        "*", posexplode("free").alias("col", "other")
    )
    diagonal = col("row") == col("col")
    sums = cells.groupBy("row", "col").agg(
        F.sum(col("sizes")[col("row")] * col("rates")[col("row")]),
        F.sum(col("own") * (diagonal.cast("double") - try_divide("other", "all_free"))),
    )
    taken = np.zeros(strata)
    hessian = np.zeros((strata, strata))
    for row, column, words_taken, change in sums.collect():
        taken[row], hessian[row, column] = words_taken, change or 0.0
    return taken, hessian


def _fit_multipliers(
    sources: DataFrame, stratum_sizes: np.ndarray, max_copies: int
) -> np.ndarray:
    """The strata's multipliers, by Newton steps that are halved until the gradient shrinks."""
    shares = stratum_sizes / max(stratum_sizes.sum(), 1)
    accepted = step = np.zeros(len(shares))
    least_error = np.inf
    for _ in range(_MAX_ITERATIONS):
        multipliers = accepted + step
        taken, hessian = _derivatives(
            _with_rates(sources, multipliers, max_copies), len(shares), max_copies
        )
        wanted = shares * taken.sum()
        penalty = _SLACK * np.maximum(wanted, 1)
        gradient = taken - wanted + penalty * multipliers
        error = np.linalg.norm(gradient) / max(taken.sum(), 1)
        if error < _TOLERANCE:
            # Rounding hides the order in which the tasks' sums were added, so that reruns agree.
            return multipliers.round(6)
        if error < least_error:
            accepted, least_error = multipliers, error
            step = -np.linalg.solve(hessian + np.diag(penalty), gradient)
        else:
            step = step / 2
    raise RuntimeError(f"The rates did not settle in {_MAX_ITERATIONS} steps.")


def _with_sampling_ranks(rows: DataFrame) -> DataFrame:
    """Add the ``whole`` copies of each row's rate, and its ``lot`` for one more: the lower, the sooner.

    This is Pareto sampling (Rosén, 1997), which picks a row about as often as its rate's fraction says.
    """
    rate = F.round(col("rates")[col("stratum")], 9)
    fraction = rate - floor(rate)
    draw = (shiftrightunsigned("draw", 12) + 0.5) / 2**52
    lot = when(fraction > 0, log(draw / (1 - draw) * (1 - fraction) / fraction) * 2**40)
    return rows.withColumns(
        {"rate": rate, "whole": floor(rate), "lot": lot.cast("long")}
    )


def _compute_rank_cutoffs(sized: DataFrame, rated: DataFrame) -> DataFrame:
    """For each source the ``last_lot`` that wins a copy, which brings it within half a document of its target.

    A small source can still be far off then, so the one ``swapped_lot`` that helps most has its fate reversed.
    """
    whole = zip_with(
        "sizes", "rates", lambda size, rate: size * floor(F.round(rate, 9))
    )
    rated = rated.select(
        "key", "rates", (col("target") - _array_sum(whole)).alias("missing")
    )
    entered = _with_sampling_ranks(lookup_join(sized, rated, "key", "inner")).where(
        col("lot").isNotNull()
    )
    lots = save_step(
        entered.groupBy("key", "missing", "lot").agg(F.sum("size").alias("size"))
    )
    summed = with_window_measures(
        lots, ["key"], ["lot"], so_far=running_sum(col("size"))
    )
    winners = summed.where(col("so_far") - col("size") / 2 < col("missing"))
    cuts = save_step(
        winners.groupBy("key").agg(
            F.max("lot").alias("last_lot"), F.max("so_far").alias("won")
        )
    )

    miss = col("missing") - zeroifnull("won")
    new_miss = F.abs(
        miss + when(col("lot") <= col("last_lot"), col("size")).otherwise(-col("size"))
    )
    best_swap = F.min(when(new_miss < F.abs(miss), struct(new_miss, "lot")))["lot"]
    return (
        lookup_join(lots, cuts, "key")
        .groupBy("key", "last_lot")
        .agg(best_swap.alias("swapped_lot"))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    keep_shares_of: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each row make a mix of ``scale`` times the corpus's words.

    ``weights`` gives each ``source`` a ``weight``. Null is a source like any other, and a source
    without a positive weight is left out. No row gets more than ``max_copies``; what a source cannot
    supply is shared among the others. The values of the column ``keep_shares_of`` keep their shares of
    the words as far as the targets allow.

    Every row comes back with ``size`` (its words), ``source_size``, ``target``, ``rate`` and
    ``copies``, which replace columns of those names. A source misses its target by at most half of
    one document. Rows with the same id and text draw the same lot, so they count as one document
    there. A null or empty text has size 0 and no copies, a long one is taken whole or not at all,
    and an empty table stays empty. The same ``seed`` gives the same mix.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError("scale must not be negative, and max_copies must be positive.")
    facts = {
        "key": _source_join_key(),
        "value": xxhash64(keep_shares_of or lit(0)),
        "draw": xxhash64(lit(seed), "doc_id", "text"),
        "size": F.size(split_words("text")).cast("long"),
    }
    rows = pack_columns(docs, **facts)
    sized = save_step(rows.drop("row"))

    values = (
        sized.groupBy("value")
        .agg(F.sum("size").alias("size"))
        .orderBy(desc("size"), "value")
    )
    largest = dict(values.take(_MAX_STRATA))
    # Stratum 0 holds all values that are not among the largest.
    stratum = array_position(lit(list(largest)).cast("array<long>"), col("value")).cast(
        "int"
    )
    sized = sized.withColumn("stratum", stratum)
    sources = _with_targets(
        save_step(_aggregate_sources(sized, weights, len(largest) + 1)),
        scale,
        max_copies,
    )
    others = sources.agg(F.sum(col("sizes")[0])).first()[0] or 0
    multipliers = _fit_multipliers(
        sources, np.array([others, *largest.values()], float), max_copies
    )

    rated = save_step(_with_rates(sources, multipliers, max_copies))
    plan = save_step(
        rated.drop("sizes").join(_compute_rank_cutoffs(sized, rated), "key", "left")
    )
    planned = _with_sampling_ranks(
        lookup_join(rows.withColumn("stratum", stratum), plan, "key")
    )
    lot = col("lot")
    wins = (lot <= col("last_lot")).eqNullSafe(True) != (
        lot == col("swapped_lot")
    ).eqNullSafe(True)
    copies = col("whole") + wins.cast("int")
    results = {name: col(name) for name in ("size", "source_size", "target", "rate")}
    return unpack_columns(
        planned, **results, copies=when(col("size") > 0, copies).otherwise(0)
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as many times as its ``copies`` say."""
    return unpack_columns(
        pack_columns(
            mixed, copy=explode(array_repeat(lit(0), col("copies").cast("int")))
        )
    )
