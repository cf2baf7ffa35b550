"""Per-probe models on small invented tables: constant probes, missing values and designs of several factors."""

import numpy as np
import pytest

from quarry.operators import matrix
from quarry.plans import expression

LEVELS = {"tissue": ["normal", "tumor"], "individual": ["never smoker", "former smoker", "current smoker"], "gender": ["female", "male"]}


@pytest.fixture(scope="module")
def probes(spark, tmp_path_factory):
    draw = np.random.default_rng(11)
    samples = [(f"s{k:02}", *(str(draw.choice(v)) for v in LEVELS.values()), "normal", 50) for k in range(40)]
    values = {f"p{k}": draw.normal(8, 1, 40) for k in range(8)}
    values["flat"] = np.full(40, 7.1)
    values["steps"] = np.where([s[1] == "tumor" for s in samples], 7.1, 3.3)
    for k in (1, 2, 3):
        values[f"p{k}"][draw.choice(40, 5 * k, False)] = np.nan
    values["p4"][:] = np.nan
    values["p4"][:5] = 1.0
    values["p5"][[s[1] == "tumor" for s in samples]] = np.nan  # no tumour value: its effect can't be told
    folder = tmp_path_factory.mktemp("probes")
    spark.createDataFrame(samples, "sample_id string, tissue string, individual string, gender string, disease_state string, age int").write.parquet(
        str(folder / "samples.parquet"))
    rows = [(p, "g", 1, s[0], None if np.isnan(v) else float(2.0**v)) for p, vs in values.items() for s, v in zip(samples, vs)]
    spark.createDataFrame(rows, "probe_id string, gene_symbol string, entrez_id long, sample_id string, value double").repartition(3).write.parquet(
        str(folder / "expression.parquet"))
    return str(folder), samples, values


def test_design_fits_equal_least_squares(spark, probes):
    folder, samples, values = probes
    terms = {"(Intercept)": np.ones(40)} | {
        f + level: np.array([float(s[1 + i] == level) for s in samples]) for i, f in enumerate(LEVELS) for level in LEVELS[f][1:]}
    found = {(r.probe_id, r.term): r for r in expression.probe_design_fits(spark, folder).collect()}
    fitted = {p for p, _ in found}
    assert fitted == set(values) - {"p4", "p5"} and len(found) == len(fitted) * len(terms)
    x = np.stack(list(terms.values()), 1)
    for probe in fitted - {"flat", "steps"}:
        has = ~np.isnan(values[probe])
        beta, rss, *_ = np.linalg.lstsq(x[has], values[probe][has], rcond=None)
        df = int(has.sum()) - x.shape[1]
        error = np.sqrt(rss[0] / df * np.diag(np.linalg.inv(x[has].T @ x[has])))
        for k, term in enumerate(terms):
            row = found[probe, term]
            assert (row.estimate, row.std_error, row.t_value) == pytest.approx((beta[k], error[k], beta[k] / error[k]))
            assert row.df == df and 0 <= row.p_value <= row.adj_p <= 1
    for term in terms:
        flat = found["flat", term]
        assert (flat.t_value, flat.p_value, flat.adj_p) == (None, None, None)
        assert flat.estimate == pytest.approx(7.1 * (term == "(Intercept)")) and flat.std_error == 0


def test_design_of_chosen_samples(spark, probes):
    folder, *_ = probes
    rows = expression.probe_design_fits(spark, folder, {"gender": "male"}, "tissue = 'tumor'").collect()
    assert {r.term for r in rows} == {"(Intercept)", "genderfemale"}
    with pytest.raises(ValueError, match="baseline"):
        expression.probe_design_fits(spark, folder, {"tissue": "normal"}, "tissue = 'tumor'")


def test_probes_constant_within_groups_have_no_statistics(spark, probes):
    folder, *_ = probes
    for job, columns in ((expression.tissue_probe_tests, ("t", "p_value", "adj_p")), (expression.probe_smoking_fits, ("t_current", "p_current"))):
        rows = {r.probe_id: r for r in job(spark, folder).collect()}
        constant = ["flat", "steps"] if job is expression.tissue_probe_tests else ["flat"]
        assert all(rows[p][c] is None for p in constant for c in columns)
        assert all(rows[p][c] == rows[p][c] is not None for p in ("p0", "p6") for c in columns)
    moderated = {r.probe_id: r for r in expression.probe_moderated_tests(spark, folder).collect()}
    assert moderated["flat"].s2 == 0 and moderated["p0"].s02 > 0.1


def test_sample_products_add_up_over_blocks_of_features(spark, monkeypatch):
    monkeypatch.setattr(matrix, "BLOCK_VALUES", 500)
    x = np.random.default_rng(5).normal(size=(90, 40))
    x[0], x[1, 3] = 2.7, np.nan  # a constant feature and an incomplete one take no part
    rows = [(f"p{i}", f"s{j}", None if np.isnan(v) else float(v)) for (i, j), v in np.ndenumerate(x)]
    found = matrix.sample_products(spark.createDataFrame(rows, "probe string, sample string, v double"), "probe", "sample", "v", [f"s{j}" for j in range(40)])
    z = (x[2:] - x[2:].mean(1, keepdims=True)) / x[2:].std(1, ddof=1, keepdims=True)
    assert found == pytest.approx(np.triu(z.T @ z), abs=1e-9)


def test_fits_in_many_blocks_with_a_pattern_of_gaps_for_each_feature(spark, monkeypatch):
    monkeypatch.setattr(matrix, "BLOCK_VALUES", 500)
    draw = np.random.default_rng(6)
    y, x = draw.normal(9, 1, (80, 40)), np.c_[np.ones(40), np.arange(40) % 2, np.arange(40) % 3 == 1]
    y[draw.random(y.shape) < 0.2] = np.nan
    rows = [(f"p{i}", f"s{j}", None if np.isnan(v) else float(v)) for (i, j), v in np.ndenumerate(y)]
    design = matrix.Design([f"s{j}" for j in range(40)], ["(Intercept)", "odd", "third"], x)
    long = spark.createDataFrame(rows, "probe string, sample string, v double")
    found = {(r.probe, r.term): (r.estimate, r.df) for r in matrix.feature_fits(long, "probe", "sample", "v", design).collect()}
    for i, values in enumerate(y):
        has = np.isfinite(values)
        beta = np.linalg.lstsq(x[has], values[has], rcond=None)[0]
        assert [found[f"p{i}", t] for t in design.terms] == [(pytest.approx(b), has.sum() - 3) for b in beta]
    with pytest.raises(Exception, match="more than one value"):
        matrix.feature_fits(long.union(long), "probe", "sample", "v", design).collect()
