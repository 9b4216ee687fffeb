from pyspark.sql import functions as F

from clickwatch.plans import models as m
from clickwatch.plans.labels import latest_labels
from clickwatch.sources.events import click_events
from clickwatch.sources.tables import read_table


def test_classifier_scores_every_address_and_ranks_bots_first(spark, sf_dir, tmp_path):
    events = click_events(spark, sf_dir)
    features = m.ip_features(events).cache()
    labels = latest_labels(read_table(spark, sf_dir, "ip_labels"))
    scores, _ = m.train_bot_classifier(features, labels, str(tmp_path / "model"))
    n_ips = events.where(F.col("ip").isNotNull()).select("ip").distinct().count()
    rows = scores.collect()
    assert len(rows) == n_ips == len({r.ip for r in rows})
    assert all(0.0 <= r.bot_score <= 1.0 for r in rows)
    # Addresses that trip the window rules behave like bots and must outscore typical users.
    by_ip = {r.ip: r.bot_score for r in rows}
    bursty = [r.ip for r in features.where(F.col("flagged_share") > 0).select("ip").collect()]
    assert bursty
    typical = sorted(by_ip.values())[len(by_ip) // 2]
    assert min(by_ip[ip] for ip in bursty) > typical


def test_same_input_same_scores(spark, small_dir, tmp_path):
    events = click_events(spark, small_dir)
    labels = latest_labels(read_table(spark, small_dir, "ip_labels"))
    features = m.ip_features(events)
    a, _ = m.train_bot_classifier(features, labels, str(tmp_path / "a"))
    b, _ = m.train_bot_classifier(features, labels, str(tmp_path / "b"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_clusters_cover_every_address(spark, small_dir):
    features = m.ip_features(click_events(spark, small_dir))
    clusters = m.behaviour_clusters(features, k=3)
    assert clusters.count() == features.count()
    assert clusters.select("cluster").distinct().count() <= 3


def test_suspect_labels_work_out_features_of_labelled_addresses_only(spark, odd_dir, monkeypatch):
    from clickwatch.plans import models

    seen, features_of = [], models.ip_features
    monkeypatch.setattr(models, "ip_features", lambda events: seen.append(events) or features_of(events))
    models.suspect_labels(spark, odd_dir)
    labels = spark.read.parquet(f"{odd_dir}/ip_labels.parquet")
    assert seen[0].join(labels, "ip", "left_anti").isEmpty()
