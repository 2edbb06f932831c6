"""Randomised checks of the sweeps and binned joins against brute-force counts."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from locusdepth.operators.coverage import paired_site_depth, sample_site_depth
from locusdepth.operators.intervals import (
    base_set, bin_of, coverage_runs, covered_pieces, expand_bases, in_base_set, union_intervals,
)

SETTINGS = dict(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture,
                                       HealthCheck.too_slow])
IV_SCHEMA = "sample_id string, contig string, start_pos bigint, end_pos bigint"

interval = st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["1", "2"]),
                     st.integers(0, 120), st.integers(0, 40)).map(
    lambda t: (t[0], t[1], t[2], t[2] + t[3]))
intervals = st.lists(interval, min_size=1, max_size=40)
sites = st.lists(st.tuples(st.sampled_from(["1", "2"]), st.integers(0, 170)), max_size=60)
bins = st.sampled_from([3, 7, 16, 64, 4096])


def _depth(ivs, contig, pos, sample):
    return sum(1 for s, c, a, b in ivs if s == sample and c == contig and a <= pos < b)


@settings(**SETTINGS)
@given(ivs=intervals, pts=sites, bin_size=bins)
def test_sample_site_depth_is_brute_force(spark, ivs, pts, bin_size):
    reads = spark.createDataFrame(ivs, IV_SCHEMA)
    s = spark.createDataFrame(pts, "contig string, pos bigint")
    targets = covered_pieces(s.select("contig", F.col("pos").alias("start_pos"), (F.col("pos") + 1).alias("end_pos")),
                             [], bin_size)
    got = Counter(tuple(r) for r in sample_site_depth(reads, targets, bin_size).collect())
    want = Counter()
    for c, p in set(pts):
        for sample in {"a", "b", "c"}:
            d = _depth(ivs, c, p, sample)
            if d:
                want[(sample, c, p, d)] += 1
    assert got == want


@settings(**SETTINGS)
@given(ivs=intervals, pts=sites, bin_size=bins)
def test_paired_depth_is_brute_force_and_swaps(spark, ivs, pts, bin_size):
    reads = spark.createDataFrame(ivs, IV_SCHEMA)
    s = spark.createDataFrame(pts, "contig string, pos bigint")
    got = {(r.contig, r.pos): (r.tumor_depth, r.normal_depth)
           for r in paired_site_depth(reads, s, "a", "b", bin_size).collect()}
    want = {}
    for c, p in set(pts):
        t, n = _depth(ivs, c, p, "a"), _depth(ivs, c, p, "b")
        if t + n:
            want[(c, p)] = (t, n)
    assert got == want
    swapped = {(r.contig, r.pos): (r.normal_depth, r.tumor_depth)
               for r in paired_site_depth(reads, s, "b", "a", bin_size).collect()}
    assert swapped == got


def _base_depths(ivs):
    d = Counter()
    for s, c, a, b in ivs:
        for p in range(a, b):
            d[(s, c, p)] += 1
    return d


@settings(**SETTINGS)
@given(ivs=intervals, bin_size=bins)
def test_coverage_runs_tile_the_depth(spark, ivs, bin_size):
    reads = spark.createDataFrame(ivs, IV_SCHEMA)
    runs = [tuple(r) for r in coverage_runs(reads, ["sample_id"], bin_size).collect()]
    rebuilt = Counter()
    for s, c, a, b, d in runs:
        for p in range(a, b):
            rebuilt[(s, c, p)] += d
    assert rebuilt == _base_depths(ivs)
    ends = {(s, c, b): d for s, c, a, b, d in runs}
    for s, c, a, b, d in runs:
        assert ends.get((s, c, a)) != d, "adjacent runs must differ in depth"


@settings(**SETTINGS)
@given(ivs=intervals, bin_size=bins)
def test_union_is_idempotent_and_exact(spark, ivs, bin_size):
    reads = spark.createDataFrame(ivs, IV_SCHEMA)
    merged = union_intervals(reads, ["sample_id"], bin_size)
    again = union_intervals(merged, ["sample_id"], bin_size)
    m1 = sorted(tuple(r) for r in merged.select("sample_id", "contig", "start_pos", "end_pos")
                .collect())
    m2 = sorted(tuple(r) for r in again.select("sample_id", "contig", "start_pos", "end_pos")
                .collect())
    assert m1 == m2
    covered = {k for k in _base_depths(ivs)}
    assert {(s, c, p) for s, c, a, b in m1 for p in range(a, b)} == covered
    for (s, c, a, b), (s2, c2, a2, b2) in zip(m1, m1[1:]):
        assert (s, c) != (s2, c2) or b < a2, "merged intervals neither overlap nor touch"
    bases = Counter(tuple(r) for r in expand_bases(reads, ["sample_id"], bin_size).collect())
    assert set(bases) == covered and max(bases.values(), default=1) == 1


def test_hot_bin_depth_is_exact(spark):
    # Made-up amplicon-like input: 30,000 reads stacked on one locus next to sparse reads.
    from pyspark.sql import functions as F
    hot = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, "b").otherwise("a").alias("sample_id"),
        F.lit("1").alias("contig"), (1000 + F.col("id") % 7).alias("start_pos"),
        (1100 + F.col("id") % 5).alias("end_pos"))
    sparse = spark.createDataFrame([("a", "1", 5000, 5100), ("b", "1", 5050, 5060)], IV_SCHEMA)
    reads = hot.unionByName(sparse)
    sites = spark.createDataFrame([("1", 1000), ("1", 1006), ("1", 1100), ("1", 1104),
                                   ("1", 5055)], "contig string, pos bigint")
    got = {(r.contig, r.pos): (r.tumor_depth, r.normal_depth)
           for r in paired_site_depth(reads, sites, "a", "b").collect()}
    rows = hot.collect() + sparse.collect()
    want = {}
    for c, p in [("1", 1000), ("1", 1006), ("1", 1100), ("1", 1104), ("1", 5055)]:
        t = sum(1 for r in rows if r.sample_id == "a" and r.start_pos <= p < r.end_pos)
        n = sum(1 for r in rows if r.sample_id == "b" and r.start_pos <= p < r.end_pos)
        if t + n:
            want[(c, p)] = (t, n)
    assert got == want


@settings(**SETTINGS)
@given(ivs=st.lists(st.tuples(st.sampled_from(["1", "2"]), st.integers(-3, 400), st.integers(0, 300)), max_size=6),
       bin_size=st.sampled_from([64, 128, 4096]))
def test_base_sets_hold_the_covered_bases(spark, ivs, bin_size):
    rows = [(c, a, a + n) for c, a, n in ivs]
    known = base_set(spark.createDataFrame(rows, "contig string, start_pos bigint, end_pos bigint"), bin_size)
    sites = spark.range(-5, 720).select(F.explode(F.array(F.lit("1"), F.lit("2"))).alias("contig"), F.col("id").alias("pos"))
    found = (sites.withColumn("bin", bin_of("pos", bin_size)).join(known, ["contig", "bin"], "left")
             .where(in_base_set()).select("contig", "pos").collect())
    assert sorted(map(tuple, found)) == sorted({(c, p) for c, a, b in rows for p in range(a, b)})
