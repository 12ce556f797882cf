"""Team windows for team keys too large for one task.

The normal plan puts every row of a team into one window partition.  A key that
holds a large share of all rows (in the canonical table every nameless team
shares the name '') would then be windowed by a single task.  For such hot
keys this module computes the same values with work spread over many tasks:

1. Each hot team's rows get their rank in the team order from a range sort
   (which splits even one key across partitions) and per-partition offsets.
2. Overall windows (previous N rows) and the previous kickoff run over ordered
   chunks of C consecutive rows.  Each chunk also receives the H rows just
   before it as a halo, so every frame is complete; halo rows are dropped
   after the windows.  The same chunk windows count each row's earlier rows at
   each venue, with per-chunk totals carried across chunks.
3. Venue windows run the same way over each venue's own sequence of rows.
   The latest non-null venue value is carried across chunks by a small
   per-chunk summary.
4. A row takes the venue value at the other venue through an equi-join on
   (team, venue, index of the latest earlier row at that venue).  The index is
   unique, so the join spreads a hot team evenly.

All summaries have one row per chunk or per partition, never one per data row.
The results equal the normal plan's exactly: the same frames are averaged in
the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typing import NamedTuple

from matchform.functions.calendar import MICROS_PER_DAY, utc_micros
from matchform.session import checkpointed

_LOCAL_BITS = 33


class Spec(NamedTuple):
    """One feature: output ``name``, the ``metric`` averaged, ``venue`` (None, 1 or 0), window ``size``."""

    name: str
    metric: str
    venue: int | None
    size: int


def _rank_within_team(hot: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``_rank``, each row's 0-based place in its team's order."""
    ordered = checkpointed(hot.orderBy(F.col("team"), *order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), _LOCAL_BITS)
    spans = ordered.groupBy(part.alias("_p"), F.col("team")).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    # One row per (partition, hot team) pair: at most partitions + hot teams rows.
    earlier = Window.partitionBy("team").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = ordered.withColumn("_p", part).join(F.broadcast(spans), ["_p", "team"])
    ranked = joined.withColumn("_rank", F.col("_before") + F.col("_id") - F.col("_first"))
    return ranked.drop("_id", "_p", "_first", "_n", "_before")


def _with_halo(rows: DataFrame, index: str, chunk: str, size: int, halo: int) -> DataFrame:
    """Rows keyed by ``chunk`` = index div size, plus the last ``halo`` rows of each chunk copied into the next."""
    core = rows.withColumn(chunk, F.floor(F.col(index) / size)).withColumn("_halo", F.lit(False))
    tail = (
        rows.filter(F.pmod(F.col(index), F.lit(size)) >= size - halo)
        .withColumn(chunk, F.floor(F.col(index) / size) + 1)
        .withColumn("_halo", F.lit(True))
    )
    return core.unionByName(tail)


def _prior(metric: str, window, n: int) -> Column:
    return F.avg(F.col(metric)).over(window.rowsBetween(-n, -1))


def hot_team_features(
    hot: DataFrame, specs: list[Spec], rest: bool, order: list[Column], chunk_rows: int
) -> DataFrame:
    """Features given by ``specs`` (and rest, when asked) for rows of hot teams."""
    overall = [f for f in specs if f.venue is None]
    venue = [f for f in specs if f.venue is not None]
    venue_sizes = {f.size for f in venue}
    if len(venue_sizes) > 1:
        raise ValueError("hot_team_features: venue features must share one window size")
    venue_size = venue_sizes.pop() if venue_sizes else 1
    halo = max([1] + [f.size for f in specs])
    size = max(chunk_rows, halo)

    ranked = _rank_within_team(hot, order)

    # Overall windows, rest and venue counts over chunks of the team order.
    framed = _with_halo(ranked, "_rank", "_chunk", size, halo)
    team_w = Window.partitionBy("team", "_chunk").orderBy("_rank")
    before = team_w.rowsBetween(Window.unboundedPreceding, -1)
    cols: dict[str, Column] = {f.name: _prior(f.metric, team_w, f.size) for f in overall}
    if rest:
        elapsed = utc_micros(F.col("date")) - F.lag(utc_micros(F.col("date"))).over(team_w)
        cols["days_rest"] = ((elapsed - F.pmod(elapsed, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")
    cols["_home_in_chunk"] = F.count(F.when(~F.col("_halo") & (F.col("is_home") == 1), F.lit(1))).over(before)
    cols["_away_in_chunk"] = F.count(F.when(~F.col("_halo") & (F.col("is_home") == 0), F.lit(1))).over(before)
    windowed = framed.withColumns(cols).filter(~F.col("_halo")).drop("_halo")

    totals = ranked.withColumn("_chunk", F.floor(F.col("_rank") / size)).groupBy("team", "_chunk").agg(
        F.count_if(F.col("is_home") == 1).alias("_h"), F.count_if(F.col("is_home") == 0).alias("_a")
    )
    prior_chunks = Window.partitionBy("team").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "team",
        "_chunk",
        F.coalesce(F.sum("_h").over(prior_chunks), F.lit(0)).alias("_h_before"),
        F.coalesce(F.sum("_a").over(prior_chunks), F.lit(0)).alias("_a_before"),
    )
    rows = windowed.join(totals, ["team", "_chunk"])
    home_before = F.col("_h_before") + F.col("_home_in_chunk")
    away_before = F.col("_a_before") + F.col("_away_in_chunk")
    rows = rows.withColumns({"_home_before": home_before, "_away_before": away_before}).drop(
        "_chunk", "_h_before", "_a_before", "_home_in_chunk", "_away_in_chunk"
    )
    if not venue:
        return rows.drop("_rank", "_home_before", "_away_before")

    # Index of each row within its own venue's sequence.
    rows = rows.withColumn(
        "_vidx", F.when(F.col("is_home") == 1, F.col("_home_before")).otherwise(F.col("_away_before"))
    )
    vsize = max(chunk_rows, venue_size)
    vframed = _with_halo(rows, "_vidx", "_vchunk", vsize, venue_size)
    venue_w = Window.partitionBy("team", "is_home", "_vchunk").orderBy("_vidx")
    running = venue_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    metrics = sorted({f.metric for f in venue})
    means = {f"_m_{m}": _prior(m, venue_w, venue_size) for m in metrics}
    vrows = vframed.withColumns(means)
    filled = {
        f"_f_{m}": F.last(F.when(~F.col("_halo"), F.col(f"_m_{m}")), ignorenulls=True).over(running) for m in metrics
    }
    vrows = vrows.withColumns(filled).filter(~F.col("_halo"))

    # Latest non-null venue value of each earlier chunk, for chunks that start with nulls.
    last_of_chunk = vrows.groupBy("team", "is_home", "_vchunk").agg(
        *[F.max_by(F.col(f"_m_{m}"), F.when(F.col(f"_m_{m}").isNotNull(), F.col("_vidx"))).alias(f"_l_{m}") for m in metrics]
    )
    earlier_chunks = Window.partitionBy("team", "is_home").orderBy("_vchunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_of_chunk.select(
        "team", "is_home", "_vchunk", *[F.last(f"_l_{m}", ignorenulls=True).over(earlier_chunks).alias(f"_c_{m}") for m in metrics]
    )
    vrows = vrows.join(carry, ["team", "is_home", "_vchunk"])
    venue_values = vrows.select(
        "team",
        F.col("is_home").alias("_venue"),
        F.col("_vidx").alias("_at"),
        *[F.coalesce(F.col(f"_f_{m}"), F.col(f"_c_{m}")).alias(f"_v_{m}") for m in metrics],
    )

    out = rows
    for flag, before_col in ((1, "_home_before"), (0, "_away_before")):
        # The latest row at venue `flag` at or before this row: the row itself, or the last earlier one.
        at = F.when(F.col("is_home") == flag, F.col("_vidx")).otherwise(F.col(before_col) - 1)
        side = venue_values.filter(F.col("_venue") == flag).select(
            "team", "_at", *[F.col(f"_v_{m}").alias(f"_s{flag}_{m}") for m in metrics]
        )
        out = out.withColumn("_at", at).join(side, ["team", "_at"], "left").drop("_at")
    named = {f.name: F.col(f"_s{f.venue}_{f.metric}") for f in venue}
    out = out.withColumns(named)
    temp = [f"_s{flag}_{m}" for flag in (1, 0) for m in metrics]
    return out.drop(*temp, "_rank", "_home_before", "_away_before", "_vidx")
