"""Jobs without a reference statement, checked against Python computations at sf0.01."""

from __future__ import annotations

import math
import os
from decimal import Decimal

from compare import duckdb_for
from locusdepth import jobs
from locusdepth.plans import duckdb_sql


def _double(v) -> str:
    """A double as Java prints it: shortest round-trip digits, E below 1e-3 or from 1e7."""
    if v is None:
        return "NA"
    v = float(v)
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "0.0"
    a = abs(v)
    if 1e-3 <= a < 1e7:
        text = format(Decimal(repr(v)), "f")
        return text if "." in text else text + ".0"
    digits, exp = Decimal(repr(v)).as_tuple().digits, Decimal(repr(v)).adjusted()
    mant = "".join(map(str, digits)).rstrip("0") or "0"
    return ("-" if v < 0 else "") + mant[0] + "." + (mant[1:] or "0") + "E" + str(exp)


def _rank(c: str):
    if c in {str(i) for i in range(1, 23)}:
        return (0, int(c), c)
    order = {"X": 23, "x": 23, "Y": 24, "y": 24, "MT": 25}
    return (0, order[c], c) if c in order else (1, 0, c)


def test_log_ratio_lines_match_formatted_reference(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = duckdb_for(folder).execute(duckdb_sql.TUMOR_LOG_RATIOS).fetchall()
    rows.sort(key=lambda r: (_rank(r[0]), r[1]))
    got = [tuple(r) for r in jobs.log_ratio_lines(spark, folder).collect()]
    assert [o for o, _ in got] == list(range(1, len(rows) + 1))
    for (_, line), (c, p, lr, t, n) in zip(got, rows):
        label, text_lr, text_t, text_n = line.split("\t")
        assert (label, text_t, text_n) == (f"chr{c}:{p}", _double(t), _double(n))
        # Each number is printed as the shortest text of the double it holds ...
        assert text_lr == _double(None if text_lr == "NA" else float(text_lr))
        # ... and LogR agrees with C's log2 up to the last place (Spark's log2 is ln/ln 2).
        if lr is None or math.isinf(lr):
            assert text_lr == _double(lr)
        else:
            assert math.isclose(float(text_lr), lr, rel_tol=1e-14, abs_tol=1e-15)


def test_sex_adjustment_matches_reference(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb_for(folder)
    lr = con.execute(duckdb_sql.COHORT_LOG_RATIOS).fetchall()
    specimens = con.execute("SELECT sample_id, patient_id, kind, sex FROM specimens").fetchall()
    kind = {s: (k or "").strip().lower() for s, _, k, _ in specimens}
    patient = {s: p for s, p, _, _ in specimens}
    sex_of = {}
    for s, p, _, x in sorted(specimens, key=lambda r: (kind[r[0]] != "tumor", r[0])):
        x = (x or "").strip().upper()
        if x in ("F", "M") and p not in sex_of:
            sex_of[p] = x
    want = set()
    for t, n, c, p, r, td, nd in lr:
        sex = sex_of.get(patient[t])
        if sex == "F" and c == "Y":
            continue
        adj = r - 1.0 if (sex == "M" and c in ("X", "Y") and r is not None) else r
        want.add((t, c, p, sex, None if r is None else round(r, 9),
                  None if adj is None else round(adj, 9)))
    got = {(r.tumor_sample_id, r.contig, r.pos, r.sex,
            None if r.log_r is None else round(r.log_r, 9),
            None if r.adjusted_log_r is None else round(r.adjusted_log_r, 9))
           for r in jobs.sex_adjusted_log_ratios(spark, folder).collect()}
    assert got == want
