"""Piecewise-constant segments of tumor LogR along each contig, at the least total cost.

A cut of a contig's sites costs the squared distance of every LogR from the mean of
its segment, plus a penalty per segment. The best cut is found exactly by dynamic
programming with functional pruning: for every possible segment mean only the best
place for the segment to end is kept, which leaves a handful of places however long
the contig is. Sites of one depth run share a LogR and enter as one weighted value.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.functions.ratios import log_ratio
from locusdepth.operators.coverage import runs_at_targets
from locusdepth.plans.cohort import pair_depth_runs, tumor_normal_pairs
from locusdepth.plans.sites import capture_pieces

PENALTY = 300.0
TIE = 1e-6


def best_cut(values: np.ndarray, weights: np.ndarray, penalty: float) -> list[int]:
    """First index of each segment of the cheapest cut of weighted values.

    Costs within ``TIE`` of each other tie; fewer segments win, then the earlier
    start of the first segment that differs. Works from the last value to the first,
    so that the earliest next start can be chosen at every step.
    """
    n = len(values)
    values = values - np.average(values, weights=weights)
    total = [np.concatenate([[0.0], np.cumsum(weights * values ** k)]) for k in range(3)]
    low, high = values.min() - 1, values.max() + 1
    least, segments, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    # Piece p: for segment means from left[p] to right[p], a segment best ends before ends[p].
    left, right, ends = np.array([low]), np.array([high]), np.array([n])
    for i in range(n - 1, -1, -1):
        if i < n - 1:
            # A segment that ends at i costs the same for every mean; the others keep
            # the means for which they cost no more than that.
            weight, first, second = (t[ends] - t[i + 1] for t in total)
            mean = first / weight
            spare = least[i + 1] - least[ends] - (second - first * mean)
            reach = np.sqrt(np.maximum(spare, 0) / weight)
            from_, to = np.maximum(left, mean - reach), np.minimum(right, mean + reach)
            kept = (spare >= 0) & (from_ < to)
            from_, to, old = from_[kept], to[kept], ends[kept]
            left, right, ends = (np.empty(2 * len(old) + 1, t) for t in (float, float, int))
            left[0], left[2::2], left[1::2] = low, to, from_
            right[-1], right[:-1:2], right[1::2] = high, from_, to
            ends[::2], ends[1::2] = i + 1, old
            some = left < right
            left, right, ends = left[some], right[some], ends[some]
        weight, first, second = (t[ends] - t[i] for t in total)
        cost = second - first * first / weight + penalty + least[ends]
        least[i] = cost.min()
        tied = ends[cost <= least[i] + TIE]
        segments[i], following[i] = min((segments[end] + 1, end) for end in tied)
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def segmented_log_ratios(reads: DataFrame, loci_lists: DataFrame, specimens: DataFrame,
                         penalty: float = PENALTY) -> DataFrame:
    """Segments of every paired tumor's finite LogR at capture sites.

    Columns: tumor_sample_id, contig, start_pos, end_pos (after the last site), sites,
    mean_log_r. One task cuts one contig of one tumor; it holds a row per change of
    depth inside the targets, which the contig's length bounds whatever the depth.
    """
    targets = capture_pieces(loci_lists)
    runs = runs_at_targets(pair_depth_runs(reads, tumor_normal_pairs(specimens), targets), targets)
    finite = runs.where("tumor_depth > 0 and normal_depth > 0").select(
        "tumor_sample_id", "contig", "start_pos", "end_pos", log_ratio("tumor_depth", "normal_depth").alias("log_r"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("start_pos", ignore_index=True)
        sites = (rows.end_pos - rows.start_pos).to_numpy()
        starts = best_cut(rows.log_r.to_numpy(), sites.astype(float), penalty)
        lasts = np.array([*starts[1:], len(rows)]) - 1
        count = np.add.reduceat(sites, starts)
        return pd.DataFrame({
            "tumor_sample_id": rows.tumor_sample_id[0], "contig": rows.contig[0],
            "start_pos": rows.start_pos.to_numpy()[starts], "end_pos": rows.end_pos.to_numpy()[lasts],
            "sites": count, "mean_log_r": np.add.reduceat(sites * rows.log_r.to_numpy(), starts) / count})

    # Workers get this module's code with the job, not from an installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # A stated number of partitions is not merged by size: cutting is work for the
    # processor, and the rows of many contigs would otherwise fit one small task.
    tasks = int(reads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return finite.repartition(tasks, "tumor_sample_id", "contig").groupBy("tumor_sample_id", "contig").applyInPandas(
        cut, "tumor_sample_id string, contig string, start_pos bigint, end_pos bigint, sites bigint, mean_log_r double")
