"""Segments equal the best of all cuts, found by trying every one site by site."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pytest
from builders import loci_df, read_row, reads_df
from locusdepth.plans.copy_number import allele_imbalance, fit_copy_numbers, grid_distances
from locusdepth.plans.segments import best_cut, segmented_log_ratios


def _try_all(x, penalty):
    """(cost, segments, starts) of the best cut of single sites, in quadratic time."""
    best = [(0.0, 0, ())] * (len(x) + 1)
    for i in range(len(x) - 1, -1, -1):
        options = [(((x[i:j] - x[i:j].mean()) ** 2).sum() + penalty + best[j][0], best[j][1] + 1, (i, *best[j][2]))
                   for j in range(i + 1, len(x) + 1)]
        least = min(o[0] for o in options)
        best[i] = min((o for o in options if o[0] <= least + 1e-6), key=lambda o: o[1:])
    return best[0]


@pytest.mark.parametrize("seed", range(60))
def test_best_of_all_cuts(seed):
    random = np.random.default_rng(seed)
    levels = np.repeat(random.normal(0, 2, 4), 10)
    values = np.round(levels + random.normal(0, [0.0, 0.3, 1.0][seed % 3], 40), seed % 4)
    weights = random.integers(1, 4, 40)
    penalty = [0.5, 3.0, 20.0][seed // 3 % 3]
    sites = np.repeat(values, weights)
    first = np.concatenate([[0], np.cumsum(weights)])
    assert tuple(int(first[i]) for i in best_cut(values, weights.astype(float), penalty)) == _try_all(sites, penalty)[2]


def test_ties_take_fewer_segments_then_earlier_starts():
    one = np.ones
    assert best_cut(np.array([0.0, 2.0]), one(2), 2.0) == [0]
    assert best_cut(np.array([0.0, 1.0, 2.0]), one(3), 1.0) == [0, 1]
    assert best_cut(np.full(5, 3.0), one(5), 1.0) == [0] and best_cut(np.array([1.0]), one(1), 1.0) == [0]


def test_long_flat_contigs_take_linear_time():
    noise = np.random.default_rng(1).normal(0, 0.5, 50_000)
    began = time.time()
    assert best_cut(noise, np.ones(50_000), 300.0) == [0]
    assert time.time() - began < 30


def test_segments_of_a_gained_region(spark):
    people = spark.createDataFrame([("t", 1, "tumor"), ("n", 1, "normal")], "sample_id string, patient_id bigint, kind string")
    reads = reads_df(spark, [read_row("n", "1", 0, "900M"), read_row("t", "1", 0, "1000M"), *[read_row("t", "1", 500, "300M")] * 7,
                             read_row("n", "2", 5, "9M"), read_row("t", "2", 5, "9M"), read_row("t", "3", 5, "9M")])
    loci = loci_df(spark, ["1:100-200, 1:400-950", "2:0-10, 3:0-10"])
    got = segmented_log_ratios(reads, loci, people).orderBy("contig", "start_pos").collect()
    assert [tuple(r) for r in got] == [("t", "1", 100, 500, 200, 0.0), ("t", "1", 500, 800, 300, 3.0), ("t", "1", 800, 900, 100, 0.0),
                                       ("t", "2", 5, 10, 5, 0.0)]


def test_purity_ploidy_and_copies_are_recovered(spark):
    purity, copies = 0.7, [(1, 1), (2, 1), (1, 0), (2, 0), (3, 1), (1, 1)]
    ploidy = sum(a + b for a, b in copies) / len(copies)
    rows = []
    for i, (major, minor) in enumerate(copies):
        here = purity * (major + minor) + 2 * (1 - purity)
        baf = (purity * minor + 1 - purity) / here
        # The sample is sequenced three times as deeply as its normal.
        rows.append(("t", "1", i * 100, i * 100 + 100, 100, float(np.log2(3 * here / 2)), 9, 0.5 - baf, 2))
    rows.append(("t", "X", 0, 10, 10, float(np.log2(3)), 0, None, 1))
    segments = spark.createDataFrame(rows, "tumor_sample_id string, contig string, start_pos bigint, end_pos bigint, "
                                           "sites bigint, mean_log_r double, snps bigint, imbalance double, normal_copies int")
    got = fit_copy_numbers(segments).orderBy("contig", "start_pos").collect()
    assert {r.purity for r in got} == {purity} and abs(got[0].ploidy - ploidy) < 0.05
    assert [(r.major_copies, r.minor_copies) for r in got] == [*copies, (None, None)]
    assert got[-1].copies == 1


def test_imbalance_leaves_out_the_noise_of_few_reads(spark):
    segments = spark.createDataFrame([("t", "1", 0, 9000), ("t", "2", 0, 10)], "tumor_sample_id string, contig string, start_pos bigint, end_pos bigint")
    # Two reads show 0, 1 or 2 B alleles at one, two and one of four balanced sites.
    sites = [("t", "1", 10 + 2500 * i, 2 - b, b, b / 2) for i, b in enumerate([0, 1, 1, 2])]
    snps = spark.createDataFrame(sites, "tumor_sample_id string, contig string, pos bigint, tumor_ref_count bigint, "
                                        "tumor_alt_count bigint, tumor_baf double")
    got = {r.contig: (r.snps, r.imbalance) for r in allele_imbalance(segments, snps).collect()}
    assert got == {"1": (4, 0.0), "2": (0, None)}


def test_one_task_sums_the_whole_grid_for_a_contig():
    rows = [(0.8, 0.1, 2, 30), (1.7, None, 2, 5)]
    segments = pd.DataFrame([("t", *r) for r in rows], columns=["tumor_sample_id", "ratio", "imbalance", "normal_copies", "sites"])
    got = grid_distances(segments.astype({"imbalance": float}))
    assert len(got) == 91 * 71 and set(got.sites) == {35}
    for r in got.iloc[::500].itertuples():
        want = 0.0
        for ratio, imbalance, normal, sites in rows:
            here = ratio * (2 * (1 - r.purity) + r.purity * r.ploidy) * normal / 2
            copies = [(here - normal * (1 - r.purity)) / r.purity]
            if imbalance is not None:
                minor = (here * (0.5 - imbalance) - (1 - r.purity)) / r.purity
                copies = [copies[0] - minor, minor]
            want += sites * sum((c - max(round(c), 0)) ** 2 for c in copies)
        assert abs(r.off - want) < 1e-6
