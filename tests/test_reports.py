"""Reports against brute-force pandas versions on the small tables."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from regspark.operators import components
from regspark.plans import jobs, models, reports
from regspark.plans.register import RegisterBuild
from regspark.sources import extracts


def rows(df, cols=None):
    pdf = df.toPandas()
    cols = cols or list(pdf.columns)
    return Counter(tuple(_n(v) for v in r) for r in pdf[cols].itertuples(index=False))


def _n(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def month_index(d):
    return d.year * 12 + d.month - 1


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    build = RegisterBuild.from_dir(spark, data_dir)
    last = reports.period_bounds(build.obs)[1]
    snap = build.month_snapshot(last)
    return {
        "dir": data_dir, "build": build, "last": last,
        "obs": build.obs.toPandas(), "business": build.business.toPandas(),
        "lts": build.load_time_snapshots.toPandas(), "location": build.location.toPandas(),
        "branch": build.branch.toPandas(), "names": build.branch_names.toPandas(),
        "snap": snap, "snap_pd": snap.toPandas(),
    }


def pairs_by_business(df, time, cols):
    out = []
    for _, g in df.sort_values(time).groupby("opendata_id"):
        recs = g.to_dict("records")
        out += list(zip(recs, recs[1:]))
    return out


def test_size_band_transitions(tables):
    expected = Counter()
    for a, b in pairs_by_business(tables["obs"], "period", ["employees_range"]):
        if a["employees_range"] != b["employees_range"]:
            expected[(a["employees_range"], b["employees_range"])] += 1
    got = rows(reports.size_band_transitions(tables["build"].obs),
               ["from_band", "to_band", "moves"])
    assert got == Counter({k + (v,): 1 for k, v in expected.items()})


def test_type_changes(tables):
    changes, who = Counter(), defaultdict(set)
    for a, b in pairs_by_business(tables["obs"], "period", ["business_type"]):
        if a["business_type"] != b["business_type"]:
            key = (a["business_type"], b["business_type"])
            changes[key] += 1
            who[key].add(a["opendata_id"])
    got = rows(reports.type_changes(tables["build"].obs))
    assert got == Counter({k + (changes[k], len(who[k])): 1 for k in changes})


def test_active_spells(tables):
    expected = Counter()
    for bid, g in tables["obs"].groupby("opendata_id"):
        months = sorted(month_index(p) for p in g["period"])
        runs, start = [], months[0]
        for prev, cur in zip(months, months[1:] + [None]):
            if cur is None or cur != prev + 1:
                runs.append((start, prev))
                start = cur
        for i, (s, e) in enumerate(runs, 1):
            expected[(bid, i, e - s + 1)] += 1
    got = rows(reports.active_spells(tables["build"].obs), ["opendata_id", "spell_no", "months"])
    assert got == expected


def test_monthly_register_counts(tables):
    obs, business = tables["obs"], tables["business"]
    got = {r["period"]: r for r in
           reports.monthly_register_counts(tables["build"].obs, tables["build"].business)
           .collect()}
    seen = defaultdict(set)
    for r in obs.itertuples():
        seen[month_index(r.period)].add(r.opendata_id)
    lo, hi = min(seen), max(seen)
    assert len(got) == hi - lo + 1
    for p, row in got.items():
        m = month_index(p)
        present = seen.get(m, set())
        before = set().union(*[seen.get(k, set()) for k in range(lo, m - 1)]) if m - 1 > lo \
            else set()
        returning = {b for b in present if b not in seen.get(m - 1, set()) and b in before}
        created = set(business.loc[business.created_on.map(month_index) == m, "opendata_id"])
        ended = set(business.loc[business.updated_on.map(month_index) == m, "opendata_id"])
        active = ((business.created_on.map(month_index) <= m)
                  & (business.updated_on.map(month_index) >= m)).sum()
        assert (row["present"], row["first_seen"], row["last_seen"], row["returning"],
                row["rebuilt_active"]) == (len(present), len(created), len(ended),
                                           len(returning), active)
    assert tables["snap"].count() == got[tables["last"]]["rebuilt_active"]


def test_cube_and_rollup(tables):
    snap = tables["snap_pd"]
    cube = rows(reports.district_size_type_cube(tables["snap"]))
    dims = ["bezirk", "employees_range", "business_type"]
    expected = Counter()
    for mask in range(8):
        keep = [d for i, d in enumerate(dims) if not mask & (4 >> i)]
        groups = snap.groupby(keep, dropna=False).size() if keep else pd.Series([len(snap)])
        for key, n in groups.items():
            key = key if isinstance(key, tuple) else (key,)
            vals = dict(zip(keep, key))
            expected[(mask, *[_n(vals.get(d)) for d in dims], n)] += 1
    assert cube == expected
    rollup = rows(reports.industry_rollup_counts(tables["snap"]))
    assert sum(n for (lvl, *_, n), c in rollup.items() if lvl == "all") == len(snap)
    ihk = snap.groupby(["branch_top_level_id", "nace_id", "ihk_branch_id"], dropna=False).size()
    assert sum(1 for k in rollup if k[0] == "ihk") == len(ihk)


def test_top_industries_and_age_stats(tables):
    snap = tables["snap_pd"]
    got = rows(reports.top_industries_by_district(tables["snap"]))
    expected = Counter()
    coded = snap[snap.ihk_branch_id.notna()]
    for bez, g in coded.groupby("bezirk", dropna=False):
        counts = g.groupby("ihk_branch_id").size().reset_index(name="n")
        counts = counts.sort_values(["n", "ihk_branch_id"], ascending=[False, True]).head(5)
        for rank, r in enumerate(counts.itertuples(), 1):
            expected[(_n(bez), rank, int(r.ihk_branch_id), r.n)] += 1
    assert got == expected
    stats = {r["branch_top_level_id"]: r for r in
             reports.age_stats_by_section(tables["snap"]).collect()}
    for sec, g in snap.groupby("branch_top_level_id", dropna=False):
        ages = sorted(int(a) for a in g.business_age.dropna())
        row = stats[None if pd.isna(sec) else int(sec)]
        assert row["businesses"] == len(g) and row["with_age"] == len(ages)
        if ages:
            assert row["median_age"] == ages[(len(ages) + 1) // 2 - 1]
            assert row["min_age"] == ages[0] and row["max_age"] == ages[-1]
        else:
            assert row["median_age"] is None


def test_approximate_reports_within_bounds(tables):
    obs, snap = tables["obs"], tables["snap_pd"]
    est = {(r["period"], r["bezirk"]): r["businesses_est"] for r in
           reports.approx_distinct_by_district(tables["build"].obs).collect()}
    exact = obs.groupby(["period", "bezirk"], dropna=False).opendata_id.nunique()
    assert len(est) == len(exact)
    for (p, b), n in exact.items():
        assert abs(est[(p, _n(b))] - n) <= 0.2 * n
    q = {r["branch_top_level_id"]: r for r in
         reports.approx_age_quantiles(tables["snap"]).collect()}
    for sec, g in snap[snap.business_age.notna()].groupby("branch_top_level_id", dropna=False):
        ages = sorted(g.business_age.astype(int))
        row = q[None if pd.isna(sec) else int(sec)]
        for name, p in [("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9)]:
            lo = ages.index(row[name])
            hi = len(ages) - 1 - ages[::-1].index(row[name])
            tol = max(1, 0.01 * len(ages))
            assert lo - tol <= p * len(ages) <= hi + 1 + tol
    coded = obs[obs.ihk_branch_id.notna()]
    counts = coded.groupby("ihk_branch_id").size()
    top = {r["ihk_branch_id"]: r["lines_est"] for r in
           reports.approx_top_industries(tables["build"].obs).collect()}
    n = len(coded)
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(top)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.005 * n for k, v in top.items())


def test_sample_is_reproducible_and_stratified(tables):
    a = reports.stratified_snapshot_sample(tables["snap"], 0.1, 42)
    b = reports.stratified_snapshot_sample(tables["snap"], 0.1, 42)
    assert rows(a) == rows(b)
    sampled = a.toPandas().groupby("bezirk", dropna=False).size()
    for bez, n in tables["snap_pd"].groupby("bezirk", dropna=False).size().items():
        k = sampled.get(bez, 0)
        assert abs(k - 0.1 * n) <= 3 * math.sqrt(n * 0.1 * 0.9) + 1


def test_components_match_union_find(tables):
    loc = tables["location"]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for _, g in loc.groupby("opendata_id"):
        nodes = [(float(a), float(b)) for a, b in zip(g.latitude, g.longitude)]
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            ra, rb = find(nodes[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    smallest = {}
    for n in parent:
        r = find(n)
        smallest[r] = min(smallest.get(r, n), n)
    got = components.co_location_components(tables["build"].location).collect()
    assert len(got) == len(parent)
    for r in got:
        node = (float(r["latitude"]), float(r["longitude"]))
        assert (float(r["component_latitude"]), float(r["component_longitude"])) \
            == smallest[find(node)]


def test_band_imputation_is_no_worse_than_the_most_common_band(tables):
    accuracy, majority = models.band_holdout_accuracy(tables["snap"])
    assert accuracy >= majority > 0
    imputed = models.size_band_imputation(tables["snap"]).toPandas()
    unknown = (tables["snap_pd"].employees_range == 15).sum()
    assert len(imputed) == unknown
    assert imputed.predicted_band.between(0, 14).all()


def test_exit_model_is_calibrated_on_training_rows(tables):
    features = models.exit_features(tables["build"].obs, tables["build"].load_time_snapshots)
    train = features.filter("exited is not null")
    fitted = models.exit_model(train)
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F
    scored = fitted.transform(train).select(
        vector_to_array("probability")[1].alias("p"), "exited")
    mean_p, rate = scored.agg(F.avg("p"), F.avg("exited")).first()
    assert abs(mean_p - rate) < 0.01


def test_check_headers(spark, tables):
    got = {r["file_id"]: r for r in jobs.check_extract_headers(spark, tables["dir"]).collect()}
    files = extracts.read_extract_files(spark, tables["dir"]).toPandas()
    lines = extracts.read_table(spark, tables["dir"], "extract_rows").toPandas()
    required = {"opendata_id", "business_type", "business_age", "employees_range", "latitude",
                "longitude", "postcode", "bezirk", "ortsteil", "prognoseraum", "bezirksregion",
                "planungsraum", "ihk_branch_id", "ihk_branch_desc", "nace_id", "nace_desc",
                "branch_top_level_id", "branch_top_level_desc"}
    for f in files.itertuples():
        names = f.header.lower().split(",")
        row = got[f.file_id]
        assert list(row["missing"]) == sorted(required - set(names))
        assert list(row["repeated"]) == sorted({n for n in names if names.count(n) > 1})
        assert list(row["unknown"]) == sorted(set(names) - required)
        mine = lines[lines.file_id == f.file_id]
        assert row["lines"] == len(mine)
        assert row["malformed"] == int((mine.n_fields != 18).sum())
    assert sum(r["effective"] for r in got.values()) == len({r["period"] for r in got.values()})
