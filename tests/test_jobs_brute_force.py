"""Jobs whose result SQL cannot state, checked against brute force in pandas and numpy.

Each job runs over the regular and the odd tables; the same answer is then
computed row by row from the Parquet files and compared.
"""

from __future__ import annotations

import math
import os
import unicodedata

import numpy as np
import pandas as pd
import pytest

from tablequality.plans import completeness, evaluation, occurrences, ranges, reports, slices, statistics
from tablequality.sources.tables import CATEGORICAL, MEASURED

TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def data_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def finite(s: pd.Series) -> pd.Series:
    v = pd.to_numeric(s, errors="coerce").astype(float)
    return v.notna() & np.isfinite(v.fillna(0.0))


def present(s: pd.Series) -> pd.Series:
    """Cells a range measure scores: not null and not NaN; infinities are values."""
    return pd.to_numeric(s, errors="coerce").astype(float).notna()


def key(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    return unicodedata.normalize("NFKC", value).strip().lower()


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (
            b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)


def test_sample_tightness(spark, data_dir):
    got = statistics.sample_tightness(spark, data_dir).collect()
    assert len(got) == 1
    df = read(data_dir, "incoming_readings")
    ok = np.logical_and.reduce([finite(df[c]) for c in MEASURED])
    x = df.loc[ok, list(MEASURED)].astype(float).to_numpy()
    assert got[0]["n"] == len(x)
    w = np.linalg.eigvalsh(x.T @ x)
    assert close(got[0]["eig_max"], w[-1], rel=1e-9)
    assert close(got[0]["eig_min"], w[0], rel=1e-6, abs_=1e-6 * abs(w[-1]))
    assert close(got[0]["spread"], w[-1] - w[0], rel=1e-9)


def test_inject_outliers_round_trip(spark, data_dir):
    dirty = evaluation.inject_outliers(spark, data_dir).toPandas()
    clean = read(data_dir, "trusted_readings")[["reading_id", *MEASURED]]
    assert len(dirty) == len(clean)
    merged = clean.merge(dirty, on="reading_id", suffixes=("", "_dirty"), validate="one_to_one")
    for c in MEASURED:
        v, d, err = merged[c].astype(float), merged[f"{c}_dirty"].astype(float), merged[f"{c}_err"]
        filled = v.notna()
        # Exactly round(rate * n) of the non-null cells are replaced, and only those.
        assert err.sum() == round(0.1 * filled.sum())
        assert not err[~filled].any()
        kept = ~err
        assert ((v[kept] == d[kept]) | (v[kept].isna() & d[kept].isna())).all()
        lo, hi = np.nanmin(v.to_numpy()), np.nanmax(v.to_numpy())
        replaced = d[err]
        assert np.isfinite(replaced).all()
        assert ((replaced < lo) | (replaced > hi)).all()


def test_inject_outliers_ignores_partitioning(spark, data_dir):
    from tablequality.operators.evaluation import inject_outliers
    from tablequality.plans.common import trusted

    base = trusted(spark, data_dir).select("reading_id", *MEASURED)
    one = inject_outliers(base, MEASURED, 0.1, 7).orderBy("reading_id").collect()
    other = inject_outliers(base.repartition(5), MEASURED, 0.1, 7).orderBy("reading_id").collect()
    assert one == other


def test_outlier_risk_approx_fences_within_rank_error(spark, data_dir):
    got = {r["subject"]: r for r in ranges.outlier_risk_approx(spark, data_dir).collect()}
    exact = {r["subject"]: r for r in ranges.outlier_risk(spark, data_dir).collect()}
    clean = read(data_dir, "trusted_readings")
    dirty = read(data_dir, "incoming_readings")
    for c in MEASURED:
        v = np.sort(clean.loc[finite(clean[c]), c].astype(float).to_numpy())
        n = len(v)
        slack = int(math.ceil(n / 10_000)) + 1
        # Each approximate quartile is a value whose rank is within the sketch's error of the exact one.
        q = {}
        for p in (0.25, 0.75):
            r = p * (n - 1)
            q[p] = (v[max(0, int(math.floor(r)) - slack)], v[min(n - 1, int(math.ceil(r)) + slack)])
        iqr_lo = q[0.75][0] - q[0.25][1]
        iqr_hi = q[0.75][1] - q[0.25][0]
        low, high = got[c]["low"], got[c]["high"]
        assert q[0.25][0] - 1.5 * iqr_hi - 1e-9 <= low <= q[0.25][1] - 1.5 * iqr_lo + 1e-9
        assert q[0.75][0] + 1.5 * iqr_lo - 1e-9 <= high <= q[0.75][1] + 1.5 * iqr_hi + 1e-9
        # Counts follow from the fences actually used.
        w = dirty.loc[present(dirty[c]), c].astype(float)
        assert got[c]["b"] == len(w) == exact[c]["b"]
        assert got[c]["a"] == int(((w < low) | (w > high)).sum())


def test_range_score_by_site(spark, data_dir):
    got = {(r["site_key"], r["subject"]): r for r in ranges.range_score_by_site(spark, data_dir).collect()}
    clean, dirty = read(data_dir, "trusted_readings"), read(data_dir, "incoming_readings")
    dirty = dirty.assign(site_key=dirty["site"].map(key))
    want = {}
    for c in MEASURED:
        lo = clean.loc[present(clean[c]), c].astype(float).min()
        hi = clean.loc[present(clean[c]), c].astype(float).max()
        cells = dirty.loc[present(dirty[c])]
        inside = cells[c].astype(float).between(lo, hi)
        groups = cells.assign(inside=inside).groupby("site_key", dropna=False)["inside"]
        for site, s in groups:
            site = None if isinstance(site, float) and math.isnan(site) else site
            want[(site, c)] = (float(s.sum()), float(len(s)))
    scored = {k for k, r in got.items() if r["b"] and r["b"] > 0}
    assert scored == set(want)
    for k, (a, b) in want.items():
        assert got[k]["a"] == a and got[k]["b"] == b
        assert close(got[k]["x"], a / b)


def test_record_completeness_by_site(spark, data_dir):
    got = {r["site_key"]: r for r in completeness.record_completeness_by_site(spark, data_dir).collect()}
    df = read(data_dir, "incoming_readings")
    items = [c for c in completeness.REPORTED_ITEMS if c != "site"]
    filled = pd.DataFrame({c: present(df[c]) if c in MEASURED else df[c].notna() for c in items})
    share = filled.sum(axis=1) / len(items)
    per = pd.DataFrame({"site_key": df["site"].map(key), "share": share}).groupby("site_key", dropna=False)
    want = {}
    for site, s in per["share"]:
        site = None if isinstance(site, float) and math.isnan(site) else site
        want[site] = (float(s.sum()), float(len(s)))
    assert set(got) == set(want)
    for k, (a, b) in want.items():
        assert close(got[k]["a"], a) and got[k]["b"] == b
        assert close(got[k]["x"], a / b)


def test_status_occurrence_normalized(spark, data_dir):
    got = {r["subject"]: r for r in occurrences.status_occurrence_normalized(spark, data_dir).collect()}
    clean, dirty = read(data_dir, "trusted_readings"), read(data_dir, "incoming_readings")

    def norm(s: pd.Series) -> pd.Series:
        k = s.map(key)
        return k.where(k != "")

    ck, dk = norm(clean["status"]), norm(dirty["status"])
    p = ck.value_counts(dropna=True) / len(clean)
    observed = dk.value_counts(dropna=True)
    e = p * len(dirty)
    a = float(np.minimum(observed.reindex(e.index).fillna(0).to_numpy(), e.to_numpy()).sum())
    b = float(e.sum())
    assert close(got["status"]["a"], a) and close(got["status"]["b"], b)
    assert close(got["status"]["x"], a / b if b else float("nan"))


def _bins(v: pd.Series, lo: float, hi: float, bins: int = 10) -> pd.Series:
    """Bin labels as the distance measure forms them: 0 below, 1..bins inside, bins + 1 above."""
    v = pd.to_numeric(v, errors="coerce").astype(float)

    def one(x):
        if math.isnan(x):
            return None
        if x < lo:
            return "0"
        if x > hi:
            return str(bins + 1)
        if hi == lo:
            return str(bins)
        return str(min(math.floor((x - lo) / (hi - lo) * bins) + 1, bins))

    return v.map(one)


def test_distance_by_site(spark, data_dir):
    got = {(r["site_key"], r["subject"]): r for r in statistics.distance_by_site(spark, data_dir).collect()}
    clean, dirty = read(data_dir, "trusted_readings"), read(data_dir, "incoming_readings")
    values = {}
    for name, df in (("ref", clean), ("obs", dirty)):
        cols = {c: df[c] for c in ("status", "firmware")}
        for c in MEASURED:
            ref = pd.to_numeric(clean[c], errors="coerce").astype(float)
            cols[c] = _bins(df[c], ref.min(), ref.max())
        values[name] = (df["site"].map(key), cols)
    want = {}
    obs_sites, obs_cols = values["obs"]
    ref_sites, ref_cols = values["ref"]
    for c in ("status", "firmware", *MEASURED):
        obs = pd.DataFrame({"s": obs_sites, "v": obs_cols[c]}).dropna(subset=["v"])
        ref = pd.DataFrame({"s": ref_sites, "v": ref_cols[c]}).dropna(subset=["v"])
        for site, group in obs.groupby("s", dropna=False):
            site = None if isinstance(site, float) and math.isnan(site) else site
            theirs = ref[ref["s"].isna()] if site is None else ref[ref["s"] == site]
            p = group["v"].value_counts(normalize=True)
            if len(theirs) == 0:
                want[(site, c)] = (len(group), None)
                continue
            q = theirs["v"].value_counts(normalize=True)
            keys = set(p.index) | set(q.index)
            want[(site, c)] = (len(group), 0.5 * sum(abs(p.get(k, 0.0) - q.get(k, 0.0)) for k in keys))
    assert set(got) == set(want)
    for k, (n, x) in want.items():
        assert got[k]["n"] == n
        assert close(got[k]["x"], x), k


def _identity(row) -> tuple:
    """A hashable form of a reading in which equal readings are equal, as grouping compares them."""
    def norm(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return ("missing", None) if v is None else ("nan",)
        if isinstance(v, float) and v == 0.0:
            return 0.0
        if isinstance(v, dict):
            return tuple((k, norm(x)) for k, x in sorted(v.items()))
        if isinstance(v, (list, tuple, np.ndarray)):
            return tuple(norm(x) for x in v)
        if v is pd.NaT:
            return ("missing", None)
        return v
    return tuple(norm(v) for v in row)


def test_daily_quality_scorecard(spark, data_dir):
    got = {(r["day"], r["measure"], r["subject"]): r
           for r in reports.daily_quality_scorecard(spark, data_dir).collect()}
    clean, dirty = read(data_dir, "trusted_readings"), read(data_dir, "incoming_readings")
    days = dirty["ts"].dt.date.astype(object).where(dirty["ts"].notna(), None)
    want = {}
    bounds = {c: (clean.loc[present(clean[c]), c].astype(float).min(),
                  clean.loc[present(clean[c]), c].astype(float).max()) for c in MEASURED}
    profile = {c: clean[c].dropna().value_counts() / len(clean) for c in CATEGORICAL}
    identities = [_identity(r) for r in dirty.itertuples(index=False)]
    for day in set(days):
        rows = dirty[(days.isna()) if day is None else (days == day)]
        for c in MEASURED:
            cells = rows.loc[present(rows[c]), c].astype(float)
            lo, hi = bounds[c]
            want[(day, "Acc-I-7", c)] = (float(cells.between(lo, hi).sum()), float(len(cells)))
        for c in CATEGORICAL:
            k = rows[c].dropna().value_counts()
            e = profile[c] * len(rows)
            want[(day, "Com-ML-2", c)] = (float(sum(min(k.get(v, 0), e[v]) for v in e.index)), float(e.sum()))
        mine = [identities[i] for i in np.flatnonzero(((days.isna()) if day is None else (days == day)).to_numpy())]
        want[(day, "Con-ML-1", "table")] = (float(len(mine) - len(set(mine))), float(len(mine)))
    assert set(got) == set(want)
    for key, (a, b) in want.items():
        assert close(got[key]["a"], a) and close(got[key]["b"], b), key
        assert close(got[key]["x"], a / b if b else None), key


def test_find_bad_slices(spark, data_dir):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in slices.find_bad_slices(spark, data_dir).collect()}
    clean, dirty = read(data_dir, "trusted_readings"), read(data_dir, "incoming_readings")
    history = {}
    for d in read(data_dir, "devices").sort_values(["installed_at", "registration_id"]).itertuples():
        history.setdefault(d.device_id, []).append((d.installed_at, d.model))
    schemas = dict(read(data_dir, "ingest_batches")[["batch_id", "schema_version"]].itertuples(index=False))
    bounds = {c: (clean.loc[present(clean[c]), c].min(), clean.loc[present(clean[c]), c].max()) for c in MEASURED}
    text = lambda v: None if pd.isna(v) else str(v)
    want, whole = {}, [0, 0]
    for r in dirty.itertuples():
        cells = [(getattr(r, c), *bounds[c]) for c in MEASURED if not pd.isna(getattr(r, c))]
        a, b = sum(not lo <= v <= hi for v, lo, hi in cells), len(cells)
        models = [model for since, model in history.get(r.device_id, []) if since <= r.ts]
        values = {"site": key(r.site), "firmware": text(r.firmware), "model": text(models[-1]) if models else None,
                  "schema_version": text(schemas.get(r.batch_id))}
        names = list(values)
        for i, p in enumerate(names):
            for q in (None, *names[i + 1:]):
                sums = want.setdefault((p, values[p], q, values.get(q)), [0, 0])
                sums[0], sums[1] = sums[0] + a, sums[1] + b
        whole = [whole[0] + a, whole[1] + b]
    assert set(got) == set(want)
    for slice_, (a, b) in want.items():
        x = a / b if b else None
        assert got[slice_][:2] == (a, b) and close(got[slice_][2], x)
        assert close(got[slice_][3], x / (whole[0] / whole[1]) if b else None)
