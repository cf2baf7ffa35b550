"""Statistics jobs against independent NumPy computations on the policyholder and expression tables."""

import math
import os

import numpy as np
import pytest

from quarry.functions import distributions as D
from quarry.plans import expression, insurance


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/policyholders.parquet").collect()]


def design(rows):
    used = [r for r in rows if r["bmi"] is not None]
    x = np.array([[1.0, r["age"], r["bmi"], r["children"], r["sex"] == "male", r["smoker"] == "yes",
                   r["region"] == "northwest", r["region"] == "southeast", r["region"] == "southwest"]
                  for r in used], dtype=float)
    y = np.array([r["charges"] for r in used])
    return used, x, y


def test_ols_summary_and_fit(spark, folder, rows):
    _, x, y = design(rows)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    n, p = x.shape
    rss = float(((y - x @ beta) ** 2).sum())
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (n - p))
    got = {r["term"]: r for r in insurance.insurance_ols_summary(spark, folder).collect()}
    names = ["(Intercept)", "age", "bmi", "children", "sexmale", "smokeryes", "regionnorthwest", "regionsoutheast",
             "regionsouthwest"]
    for i, nm in enumerate(names):
        assert got[nm]["estimate"] == pytest.approx(beta[i], rel=1e-8, abs=1e-6)
        assert got[nm]["std_error"] == pytest.approx(se[i], rel=1e-8)
        assert got[nm]["p_value"] == pytest.approx(D.t_two_sided(beta[i] / se[i], n - p), rel=1e-6, abs=1e-300)
    fit = insurance.insurance_ols_fit_stats(spark, folder).first()
    tss = float(((y - y.mean()) ** 2).sum())
    assert fit["r2"] == pytest.approx(1 - rss / tss, rel=1e-10)
    assert fit["aic"] == pytest.approx(n * math.log(2 * math.pi * rss / n) + n + 2 * (p + 1), rel=1e-10)


def test_influence_and_residuals(spark, folder, rows):
    used, x, y = design(rows)
    n, p = x.shape
    hat = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x.T @ x), x)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ beta
    mse = (e ** 2).sum() / (n - p)
    cooks = e ** 2 * hat / (p * mse * (1 - hat) ** 2)
    got = {r["policy_id"]: r for r in insurance.insurance_influence(spark, folder).collect()}
    for r, h, c in zip(used, hat, cooks):
        assert got[r["policy_id"]]["leverage"] == pytest.approx(h, rel=1e-7)
        assert got[r["policy_id"]]["cooks_d"] == pytest.approx(c, rel=1e-6, abs=1e-12)
    assert sum(g["leverage"] for g in got.values()) == pytest.approx(p)
    diag = {r["policy_id"]: r for r in insurance.insurance_residual_diagnostics(spark, folder).collect()}
    std = e / (math.sqrt(mse) * np.sqrt(1 - hat))
    for r, s in zip(used, std):
        assert diag[r["policy_id"]]["std_residual"] == pytest.approx(s, rel=1e-6)


def test_vif_and_penalized(spark, folder, rows):
    _, x, y = design(rows)
    r = np.corrcoef(x[:, 1:].T)
    got = {g["term"]: g["gvif"] for g in insurance.insurance_vif(spark, folder).collect()}
    assert got["age"] == pytest.approx(np.linalg.inv(r)[0, 0], rel=1e-8)
    xc = x[:, 1:] - x[:, 1:].mean(0)
    yc = y - y.mean()
    ridge = np.linalg.solve(xc.T @ xc + 50 * np.eye(8), xc.T @ yc)
    est = {(g["model"], g["term"]): g["estimate"] for g in insurance.charges_penalized_regression(spark, folder).collect()}
    assert est[("ridge", "bmi")] == pytest.approx(ridge[1], rel=1e-8)
    lasso = np.array([est[("lasso", t)] for t in ["age", "bmi", "children", "sexmale", "smokeryes", "regionnorthwest",
                                                  "regionsoutheast", "regionsouthwest"]])
    n = len(y)
    grad = xc.T @ (yc - xc @ lasso) / n          # optimality: |grad_j| <= alpha, = alpha * sign(w_j) if w_j != 0
    for g, w in zip(grad, lasso):
        if abs(w) > 1e-9:
            assert g == pytest.approx(50 * math.copysign(1, w), rel=1e-5)
        else:
            assert abs(g) <= 50 + 1e-6


def test_group_tests(spark, folder, rows):
    groups = {}
    for r in rows:
        groups.setdefault(r["smoker"], []).append(r["charges"])
    vals = [np.array(v) for _, v in sorted(groups.items())]
    allv = np.concatenate(vals)
    ssb = sum(len(v) * (v.mean() - allv.mean()) ** 2 for v in vals)
    ssw = sum(((v - v.mean()) ** 2).sum() for v in vals)
    aov = {(r["factor"], r["source"]): r for r in insurance.charges_anova_oneway(spark, folder).collect()}
    assert aov[("smoker", "between")]["ss"] == pytest.approx(ssb, rel=1e-9)
    assert aov[("smoker", "within")]["ss"] == pytest.approx(ssw, rel=1e-9)
    k = len(vals)
    w = np.array([len(v) / v.var(ddof=1) for v in vals])
    m = (w * np.array([v.mean() for v in vals])).sum() / w.sum()
    a = (w * (np.array([v.mean() for v in vals]) - m) ** 2).sum() / (k - 1)
    lam = ((1 - w / w.sum()) ** 2 / np.array([len(v) - 1 for v in vals])).sum()
    stat = a / (1 + 2 * (k - 2) * lam / (k * k - 1))
    welch = {r["factor"]: r for r in insurance.charges_welch_anova(spark, folder).collect()}
    assert welch["smoker"]["statistic"] == pytest.approx(stat, rel=1e-9)
    # Fligner-Killeen with mid-ranks
    med = [np.median(v) for v in vals]
    dev = np.concatenate([np.abs(v - md) for v, md in zip(vals, med)])
    order = dev.argsort(kind="stable")
    ranks = np.empty(len(dev))
    ranks[order] = np.arange(1, len(dev) + 1)
    for u in np.unique(dev):
        idx = dev == u
        ranks[idx] = ranks[idx].mean()
    s = D.norm_ppf((1 + ranks / (len(dev) + 1)) / 2)
    bounds = np.cumsum([0] + [len(v) for v in vals])
    stat_f = sum(len(v) * (s[bounds[i]:bounds[i + 1]].mean() - s.mean()) ** 2 for i, v in enumerate(vals)) / s.var(ddof=1)
    fl = {r["factor"]: r for r in insurance.charges_fligner_test(spark, folder).collect()}
    assert fl["smoker"]["statistic"] == pytest.approx(stat_f, rel=1e-7)


def test_tukey_intervals(spark, folder, rows):
    groups = {}
    for r in rows:
        groups.setdefault(r["region"], []).append(r["charges"])
    vals = {k: np.array(v) for k, v in groups.items()}
    n_total, k = sum(len(v) for v in vals.values()), len(vals)
    mse = sum(((v - v.mean()) ** 2).sum() for v in vals.values()) / (n_total - k)
    q = D.qtukey(0.95, k, n_total - k)
    got = {(r["level_a"], r["level_b"]): r for r in insurance.charges_tukey_hsd(spark, folder).collect()
           if r["factor"] == "region"}
    assert len(got) == k * (k - 1) // 2
    for (a, b), r in got.items():
        diff = vals[b].mean() - vals[a].mean()
        se = math.sqrt(mse / 2 * (1 / len(vals[a]) + 1 / len(vals[b])))
        assert a < b
        assert r["diff"] == pytest.approx(diff, rel=1e-9)
        assert r["lwr"] == pytest.approx(diff - q * se, rel=1e-7, abs=1e-6)
        assert r["p_adj"] == pytest.approx(1 - D.ptukey(abs(diff) / se, k, n_total - k), abs=1e-9)


def test_shapiro_wilk_separates_normal_from_skewed(spark):
    rng = np.random.default_rng(11)
    normal = spark.createDataFrame([(i, float(v)) for i, v in enumerate(rng.normal(size=400))], "k long, v double")
    skewed = spark.createDataFrame([(i, float(v)) for i, v in enumerate(rng.exponential(size=400))], "k long, v double")
    a = insurance.shapiro_wilk(normal, "v", "k").first()
    b = insurance.shapiro_wilk(skewed, "v", "k").first()
    assert 0.98 < a["statistic"] <= 1.0 and a["p_value"] > 0.01
    assert b["statistic"] < 0.95 and b["p_value"] < 1e-6


def test_tissue_tests_and_fdr(spark, folder):
    e = [r.asDict() for r in spark.read.parquet(f"{folder}/expression.parquet").collect()]
    tissue = {r["sample_id"]: r["tissue"] for r in spark.read.parquet(f"{folder}/samples.parquet").collect()}
    by = {}
    for r in e:
        if r["value"] is not None and r["value"] > 0 and r["sample_id"] in tissue:
            by.setdefault(r["probe_id"], {"tumor": [], "normal": []})[tissue[r["sample_id"]]].append(math.log2(r["value"]))
    got = {r["probe_id"]: r for r in expression.tissue_probe_tests(spark, folder).collect()}
    ps = {}
    for pid, g in by.items():
        a, b = np.array(g["tumor"]), np.array(g["normal"])
        if len(a) < 2 or len(b) < 2:
            continue
        sp = (((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()) / (len(a) + len(b) - 2)
        t = (a.mean() - b.mean()) / math.sqrt(sp * (1 / len(a) + 1 / len(b)))
        assert got[pid]["t"] == pytest.approx(t, rel=1e-7)
        ps[pid] = D.t_two_sided(t, len(a) + len(b) - 2)
    keys = sorted(ps, key=lambda k: (ps[k], k))
    m = len(keys)
    adj = np.minimum.accumulate([ps[k] * m / (i + 1) for i, k in enumerate(keys)][::-1])[::-1]
    for k, a in zip(keys, adj):
        assert got[k]["adj_p"] == pytest.approx(min(a, 1.0), rel=1e-6)


def test_smoking_fits_match_lstsq(spark, folder):
    e = [r.asDict() for r in spark.read.parquet(f"{folder}/expression.parquet").collect()]
    meta = {r["sample_id"]: r for r in spark.read.parquet(f"{folder}/samples.parquet").collect()}
    per = {}
    for r in e:
        s = meta.get(r["sample_id"])
        if s is None or s["tissue"] != "tumor" or r["value"] is None or r["value"] <= 0:
            continue
        per.setdefault(r["probe_id"], []).append((s["individual"], math.log2(r["value"])))
    got = {r["probe_id"]: r for r in expression.probe_smoking_fits(spark, folder).collect()}
    checked = 0
    for pid, obs in per.items():
        x = np.array([[1.0, ind == "current smoker", ind == "former smoker"] for ind, _ in obs], dtype=float)
        y = np.array([v for _, v in obs])
        if len(y) < 4 or x[:, 1].std() == 0 or x[:, 2].std() == 0 or np.linalg.matrix_rank(x) < 3:
            assert pid not in got
            continue
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        rss = float(((y - x @ beta) ** 2).sum())
        assert got[pid]["coef_current"] == pytest.approx(beta[1], rel=1e-7, abs=1e-9)
        assert got[pid]["sigma"] == pytest.approx(math.sqrt(rss / (len(y) - 3)), rel=1e-6)
        checked += 1
    assert checked > 0


def test_moderated_statistics_are_consistent(spark, folder):
    from quarry.operators import matrix as M
    out = [r.asDict() for r in expression.probe_moderated_tests(spark, folder).collect()]
    d0, s02 = out[0]["d0"], out[0]["s02"]
    stats = [(r["s2"], r["df_total"] - d0) for r in out]
    e0, e1 = M.squeeze_prior(stats)
    assert d0 == pytest.approx(e0, rel=1e-6) and s02 == pytest.approx(e1, rel=1e-6)
    for r in out:
        d = r["df_total"] - d0
        assert r["s2_post"] == pytest.approx((d0 * s02 + d * r["s2"]) / (d0 + d), rel=1e-9)
        assert abs(r["t"]) > 0 and 0 <= r["p_value"] <= 1 and r["p_value"] <= r["adj_p"] + 1e-12


def test_sample_pca_matches_numpy(spark, folder):
    e = [r.asDict() for r in spark.read.parquet(f"{folder}/expression.parquet").collect()]
    samples = sorted({r["sample_id"] for r in spark.read.parquet(f"{folder}/samples.parquet").collect()})
    probes = {}
    for r in e:
        probes.setdefault(r["probe_id"], {})[r["sample_id"]] = (math.log2(r["value"]) if r["value"] and r["value"] > 0
                                                                 else None)
    cols = []
    for vals in probes.values():
        v = [vals.get(s) for s in samples]
        if all(x is not None for x in v) and np.std(v) > 0:
            v = np.array(v)
            cols.append((v - v.mean()) / v.std(ddof=1))
    z = np.array(cols).T
    ev = np.sort(np.linalg.eigvalsh(z @ z.T))[::-1]
    ev = ev[ev > 1e-9 * ev.max()]
    got = [r["variance_ratio"] for r in expression.expression_pca_samples(spark, folder).orderBy("component").collect()]
    assert got == pytest.approx(list(ev / ev.sum()), rel=1e-7)
