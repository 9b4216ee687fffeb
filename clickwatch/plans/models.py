"""Learned detectors: a bot classifier and behaviour clusters.

Both work on one row of traffic features per address, built by two
aggregations keyed on the address (whole-table activity and the maxima of
its window features) and joined on that key. The jobs store those rows once:
every pass of training and scoring reads them, not the events. Training and
scoring are Spark ML pipelines, so they run distributed like the other jobs.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.config import STANDARD
from clickwatch.operators.features import window_features
from clickwatch.plans.labels import latest_labels
from clickwatch.plans.reports import activity_profile
from clickwatch.sinks.tables import write_table
from clickwatch.sources.events import click_events
from clickwatch.sources.tables import read_table
from clickwatch.workspace import new_folder

FEATURES = (
    "log_events", "log_timed_events", "click_share", "view_share", "log_categories", "log_active_minutes",
    "log_events_per_minute", "log_span_minutes", "log_max_window_cnt", "log_max_window_uniq", "log_windows",
    "log_mean_window_cnt", "flagged_share",
)


def ip_features(events: DataFrame) -> DataFrame:
    """One row per non-null address with numeric traffic features (see FEATURES)."""
    events = events.where(F.col("ip").isNotNull())
    activity = activity_profile(events)
    features = window_features(events, STANDARD)
    flagged = (F.col("cnt") > STANDARD.max_events) & (F.col("uniq_cnt") > STANDARD.max_categories)
    windows = features.groupBy("ip").agg(
        F.max("cnt").alias("max_window_cnt"),
        F.max("uniq_cnt").alias("max_window_uniq"),
        F.count(F.lit(1)).alias("windows"),
        F.avg("cnt").alias("mean_window_cnt"),
        F.avg(flagged.cast("double")).alias("flagged_share"),
    )
    joined = activity.join(windows, "ip", "left").fillna(0, ["max_window_cnt", "max_window_uniq", "windows",
                                                              "mean_window_cnt", "flagged_share"])
    span = F.coalesce((F.col("last_seen") - F.col("first_seen")) / 60.0, F.lit(0.0))
    per_minute = F.col("timed_events") / F.greatest(F.col("active_minutes"), F.lit(1))
    return joined.select(
        "ip",
        log("events").alias("log_events"),
        log("timed_events").alias("log_timed_events"),
        (F.col("clicks") / F.col("events")).alias("click_share"),
        (F.col("views") / F.col("events")).alias("view_share"),
        log("categories").alias("log_categories"),
        log("active_minutes").alias("log_active_minutes"),
        F.log1p(per_minute).alias("log_events_per_minute"),
        F.log1p(span).alias("log_span_minutes"),
        log("max_window_cnt").alias("log_max_window_cnt"),
        log("max_window_uniq").alias("log_max_window_uniq"),
        log("windows").alias("log_windows"),
        F.log1p(F.col("mean_window_cnt")).alias("log_mean_window_cnt"),
        F.col("flagged_share").cast("double").alias("flagged_share"),
    )


def log(col: str) -> F.Column:
    return F.log1p(F.col(col).cast("double"))


def held_out_fifth(ip: F.Column, seed: int) -> F.Column:
    """A fifth of addresses, chosen from the address hash alone."""
    return F.pmod(F.xxhash64(ip, F.lit(seed)), F.lit(5)) == 0


def classifier(columns: tuple[str, ...] = FEATURES) -> Pipeline:
    """Logistic regression of ``label`` on standardised ``columns``."""
    assembler = VectorAssembler(inputCols=list(columns), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler, LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=200)])


def train_bot_classifier(features: DataFrame, labels: DataFrame, model_path: str, seed: int = 17,
                         columns: tuple[str, ...] = FEATURES):
    """Fit on labelled addresses outside the held-out fifth, save the model, score everyone.

    ``columns`` names the features to learn from. Returns (scores, held-out
    ROC AUC or None when the held-out set lacks a class).
    """
    labelled = features.join(labels.select("ip", F.col("is_bot").cast("double").alias("label")), "ip")
    labelled = labelled.withColumn("held_out", held_out_fifth(F.col("ip"), seed))
    fitted = classifier(columns).fit(labelled.where(~F.col("held_out")))
    fitted.write().save(model_path)
    held = fitted.transform(labelled.where(F.col("held_out")))
    classes = held.agg(F.count_if(F.col("label") == 1).alias("bots"), F.count_if(F.col("label") == 0).alias("humans")).first()
    auc = None
    if classes["bots"] and classes["humans"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                            metricName="areaUnderROC").evaluate(held)
    return score(fitted, features, labelled.select("ip", "held_out")), auc


def score(model: PipelineModel, features: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """bot_score in [0, 1] for every address of ``features``."""
    scored = model.transform(features).select("ip", vector_to_array("probability")[1].alias("bot_score"))
    if held is None:
        return scored
    return scored.join(held, "ip", "left").select("ip", "bot_score", F.coalesce("held_out", F.lit(False)).alias("held_out"))


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot likelihood of every address, learned from the latest analyst labels."""
    events = click_events(spark, data_dir)
    folder = new_folder(spark, "bot_classifier")
    features = write_table(ip_features(events), f"{folder}/features")
    labels = latest_labels(read_table(spark, data_dir, "ip_labels"))
    scores, auc = train_bot_classifier(features, labels, f"{folder}/model")
    spark.createDataFrame([(json.dumps({"held_out_roc_auc": auc}),)], "value string").write.text(
        f"{folder}/metrics"
    )
    return scores


def label_suspicion(features: DataFrame, labels: DataFrame, columns: tuple[str, ...] = FEATURES, folds: int = 5,
                    seed: int = 17) -> DataFrame:
    """How far the traffic of each labelled address speaks against its label: ip, is_bot, suspicion in [0, 1].

    The addresses are dealt into ``folds`` by their hash. Each fold is scored by
    a model of the others, so no label takes part in its own judgement. With
    nothing else to learn from, an address gets 0.5.
    """
    labelled = features.join(labels.select("ip", "is_bot"), "ip").withColumn("label", F.col("is_bot").cast("double"))
    fold = F.pmod(F.xxhash64(F.col("ip"), F.lit(seed)), F.lit(folds))
    labelled = write_table(labelled.withColumn("fold", fold), new_folder(features.sparkSession, "labelled-features"))
    judged = []
    for k in range(folds):
        own, others = labelled.where(F.col("fold") == k), labelled.where(F.col("fold") != k)
        judged.append(own.select("ip", F.lit(0.5).alias("bot_score")) if others.isEmpty() else score(classifier(columns).fit(others), own))
    scores = reduce(DataFrame.unionByName, judged)
    return labelled.select("ip", "is_bot").join(scores, "ip").select(
        "ip", "is_bot", F.when(F.col("is_bot"), 1 - F.col("bot_score")).otherwise(F.col("bot_score")).alias("suspicion"))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels to review first, before the next model learns from them."""
    labels = latest_labels(read_table(spark, data_dir, "ip_labels"))
    # An address's features come from its own events alone, and only labelled addresses are judged or learned from.
    events = click_events(spark, data_dir).join(F.broadcast(labels.select("ip")), "ip", "left_semi")
    return label_suspicion(write_table(ip_features(events), new_folder(spark, "ip_features")), labels)


def behaviour_clusters(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means over standardised traffic features: (ip, cluster, features...)."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)
    fitted = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    return fitted.transform(features).select("ip", F.col("cluster").cast("int").alias("cluster"), *FEATURES)


def ip_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses grouped into behaviour clusters, to find bot families the rules miss."""
    features = ip_features(click_events(spark, data_dir))
    return behaviour_clusters(write_table(features, new_folder(spark, "ip_features")))
