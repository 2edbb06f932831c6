"""Physical plans: no pair-explosion joins, Python in the hot path, or wasted shuffles."""

from __future__ import annotations

import os
import re

import pytest
from locusdepth import jobs
from locusdepth.plans.depth import pileup_base_counts

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_log_ratio_plan_is_a_combined_sweep_and_a_sort(spark, data_root, static_plans):
    plan = _plan(jobs.tumor_log_ratios(spark, os.path.join(data_root, "sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan
    shuffles = re.findall(r"Exchange (hashpartitioning\([^)]*\)|rangepartitioning)", plan)
    # Range sort, window on (contig, bin), per-position sums on (contig, bin, pos),
    # the capture targets' own changes summed and merged without a row per site, and
    # the small set of their bins.
    assert len(shuffles) == 6, shuffles
    assert "partial_sum" in plan, "events must be combined before the shuffle"
    assert len(re.findall(r"Exchange rangepartitioning", plan)) == 1
    scan = [l for l in plan.splitlines() if "aligned_reads" in l and "FileScan" in l][0]
    assert "In(sample_id" in scan and "seq" not in scan.split("ReadSchema")[1]


@pytest.mark.parametrize("name", [
    "tumor_log_ratios", "site_depth", "cohort_log_ratios", "sex_adjusted_log_ratios", "target_coverage",
    "approx_depth_quantiles", "loci_log_ratios", "masked_depth", "segmented_log_ratios", "unmatched_log_ratios"])
def test_reads_far_from_targets_are_not_shuffled(spark, data_root, static_plans, name):
    lines = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))).splitlines()
    scans = [i for i, l in enumerate(lines) if "FileScan" in l and "cigar" in l.split("ReadSchema")[1] and "start_pos" in l]
    indent = lambda l: len(l) - len(l.lstrip(" :+-*("))
    checked = 0
    for at in scans:
        above, least = [], indent(lines[at])
        for line in reversed(lines[:at]):  # the operators that the scan's rows pass, nearest first
            if indent(line) < least:
                above.append(line)
                least = indent(line)
        first = next(i for i, l in enumerate(above) if "Exchange" in l)
        if any("Generate" in l for l in above[:first]):  # cut at bins; other scans only list the samples
            assert any("BroadcastHashJoin" in l and "LeftSemi" in l for l in above[:first]), above
            checked += 1
    assert checked


@pytest.mark.parametrize("name", ["site_depth", "pileup", "pileup_base_counts", "coverage_runs",
                                  "cohort_log_ratios", "allele_frequency", "copy_number_inputs",
                                  "reads_overlapping_loci", "catalogue_ref_check",
                                  "reference_bases", "read_flag_summary", "merge_loci"])
def test_no_cartesian_or_python(spark, data_root, static_plans, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


@pytest.mark.parametrize("name", ["pileup_base_counts", "allele_frequency", "copy_number_inputs"])
def test_counting_reuses_join_partitioning(spark, data_root, static_plans, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    join_at = plan.index("SortMergeJoin")
    above = plan[:join_at]
    assert "Exchange hashpartitioning" not in above.split("HashAggregate")[-1], \
        "counting after the join must not shuffle again"


def test_spread_only_touches_few_split_tables(spark, scratch):
    from locusdepth.sources.tables import spread
    path = os.path.join(scratch, "t.parquet")
    spark.range(1000).repartition(16).write.parquet(path)
    many = spread(spark.read.parquet(path), min_partitions=8)
    assert "RoundRobinPartitioning" not in _plan(many)
    few = spread(spark.read.parquet(path).coalesce(1), min_partitions=8)
    assert "RoundRobinPartitioning" in _plan(few)
