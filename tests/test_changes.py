"""Recurring copy changes against a count at every base."""

from __future__ import annotations

import os
import random

from locusdepth.plans import changes

SEGMENTS = "tumor_sample_id string, contig string, start_pos long, end_pos long, sites long, mean_log_r double"
SPECIMENS = "sample_id string, patient_id long, kind string"


def test_patients_are_counted_at_every_base(spark, monkeypatch):
    monkeypatch.setattr(changes, "WIDE_BIN", 16)
    rng = random.Random(8)  # invented tumors, some of one patient
    patient = {f"t{i}": i // 2 for i in range(8)}
    segments = []
    for tumor in patient:
        for contig in ("1", "X"):
            at = rng.randrange(5)
            while at < 90:
                end = at + rng.randint(1, 25)
                segments.append((tumor, contig, at, end, end - at, rng.choice((-1.0, -0.25, 0.0, 0.0, 0.25, 0.5, 2.0))))
                at = end + rng.choice((0, 0, 4))
    want = {}
    for tumor in patient:
        own = [s for s in segments if s[0] == tumor]
        half = sum(s[4] for s in own) / 2
        centre = min(m for m in {s[5] for s in own} if sum(s[4] for s in own if s[5] <= m) >= half)
        for _, contig, a, b, _, mean in own:
            for pos in range(a, b):
                if abs(mean - centre) >= 0.3:
                    want.setdefault((contig, pos), (set(), set()))[mean < centre].add(patient[tumor])
    got = changes.recurrent_changes(
        spark.createDataFrame(segments, SEGMENTS),
        spark.createDataFrame([(t, p, "tumor") for t, p in patient.items()], SPECIMENS)).collect()
    assert {(r.contig, p): (r.gained, r.lost) for r in got for p in range(r.start_pos, r.end_pos)} == {
        at: (len(g), len(l)) for at, (g, l) in want.items()}
    ends = {(r.contig, r.end_pos): (r.gained, r.lost) for r in got}
    assert all(ends.get((r.contig, r.start_pos)) != (r.gained, r.lost) for r in got)
