"""Document rates against a dense solver, and domains that are too rare for their weight. All rows are made up."""

import numpy as np

from clickwatch.llm import mixing, toxicity


def table(spark, tokens, posterior):
    rows = [(i, int(n), [float(x) for x in p]) for i, (n, p) in enumerate(zip(tokens, posterior))]
    return spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")


def test_rates_come_as_close_as_a_dense_solver(spark):
    rng = np.random.default_rng(4)
    tokens = rng.integers(0, 900, 300)
    posterior = rng.dirichlet([0.3, 0.3, 0.3], 300)
    rated, totals, targets = mixing.fit_rates(table(spark, tokens, posterior), np.array([0.7, 0.25, 0.05]))
    got = np.array([r.rate for r in rated.orderBy("doc_id").collect()])
    assert np.allclose(totals, (got * tokens) @ posterior) and (got >= 0).all()

    rate, scale = np.ones(300), 1 / np.maximum(np.maximum(tokens @ posterior, targets), 1)
    steep = np.linalg.eigvalsh(np.sqrt(scale)[:, None] * (posterior.T * tokens @ posterior) * np.sqrt(scale)).max()
    for _ in range(20_000):
        rate = np.maximum(0, rate + posterior @ (scale * (targets - (rate * tokens) @ posterior)) / steep)
    assert np.allclose(totals, (rate * tokens) @ posterior, atol=1e-3 * targets.sum())
    assert np.allclose(totals / totals.sum(), [0.7, 0.25, 0.05], atol=0.001)


def test_alike_memberships_leave_a_gap_and_a_warning(spark, caplog):
    known = table(spark, [100] * 50, [[0.6, 0.4], [0.7, 0.3]] * 25)
    rated, totals, targets = mixing.fit_rates(known, np.array([0.97, 0.03]))
    assert totals[1] > targets[1] and rated.where("rate < 0 OR isnan(rate)").isEmpty()
    docs = spark.createDataFrame([(i, "the same words") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, ["clean", "poor"][i % 2]) for i in range(20)], "doc_id long, domain string")
    assert mixing.mix(docs, labels).count() == 20 and "domain weights not met" in caplog.text


def test_a_rare_domain_does_not_shrink_the_others(spark):
    posterior = [[0.999, 0.001]] * 400 + [[0.01, 0.99]]
    rated, totals, _ = mixing.fit_rates(table(spark, [100] * 401, posterior), np.array([0.97, 0.03]))
    assert rated.where("doc_id < 400 AND rate < 1").isEmpty() and totals.sum() < 1.1 * 40_100


def test_groups_are_swapped_in_every_language():
    for sentence, other in [
        ("The muslims came.", "The jews came."), ("Die Muslime kamen.", "Die juden kamen."),
        ("Les musulmans sont venus.", "Les juifs sont venus."), ("Los musulmanes vinieron.", "Los judíos vinieron."),
    ]:
        assert (sentence, other) in set(toxicity.counterfactuals(sentence))
