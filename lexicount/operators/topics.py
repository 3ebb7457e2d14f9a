"""Curator topic labels against keyword counts, and models learnt from them.

Labels ``(file_path, topic, labeled_at, labeler)`` can be given again later;
the newest one is current, and a null topic means the curator was unsure.
The models use Spark MLlib, whose training runs as distributed aggregations
over the feature rows, one row per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_topic_labels(doc_topics: DataFrame) -> DataFrame:
    """``(doc_id, topic, labeled_at, labeler, n_labels)``: the newest label of each page."""
    newest = F.max(F.struct("labeled_at", "topic", "labeler"))
    return doc_topics.groupBy("file_path").agg(newest.alias("c"), F.count(F.lit(1)).alias("n_labels")).select(
        F.col("file_path").alias("doc_id"),
        F.col("c.topic").alias("topic"),
        F.col("c.labeled_at").alias("labeled_at"),
        F.col("c.labeler").alias("labeler"),
        "n_labels",
    )


def labeled_pages(current: DataFrame, documents: DataFrame) -> DataFrame:
    """``(doc_id, topic)``: corpus pages whose current topic is not null."""
    return (
        current.where(F.col("topic").isNotNull())
        .select("doc_id", "topic")
        .join(documents.select("doc_id"), "doc_id")
    )


def keyword_hits_by_topic(pages: DataFrame, counts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``(topic, keyword, n_pages, n_docs, hits)`` for every topic and keyword, zeros included."""
    per_topic = pages.groupBy("topic").agg(F.count(F.lit(1)).alias("n_pages"))
    grid = per_topic.select("topic", "n_pages", F.explode(F.array(*[F.lit(k) for k in keywords])).alias("keyword"))
    hits = (
        pages.join(counts, "doc_id")
        .groupBy("topic", "keyword")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("hits"))
    )
    return grid.join(hits, ["topic", "keyword"], "left").select(
        "topic",
        "keyword",
        F.col("n_pages").cast("long").alias("n_pages"),
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
    )


def winner_label_agreement(pages: DataFrame, winners: DataFrame) -> DataFrame:
    """``(topic, winner, n_docs)``: curator topic against dominant keyword, null winner included."""
    joined = pages.join(winners.select("doc_id", F.col("keyword").alias("winner")), "doc_id", "left")
    return joined.groupBy("topic", "winner").agg(F.count(F.lit(1)).alias("n_docs"))


def profile_features(documents: DataFrame, wide_counts: DataFrame, k: int) -> DataFrame:
    """``(doc_id, total, features, shares)``: keyword shares per corpus document, in ``features`` with log total hits.

    ``wide_counts`` is ``(doc_id, n0..n{k-1})`` for documents with a hit;
    documents without one get zero shares.
    """
    joined = documents.select("doc_id").join(wide_counts, "doc_id", "left")
    ns = [F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("double") for i in range(k)]
    total = sum(ns[1:], ns[0]) if k > 1 else ns[0]
    cols = [F.when(total > 0, n / total).otherwise(0.0).alias(f"s{i}") for i, n in enumerate(ns)]
    df = joined.select("doc_id", total.alias("total"), *cols, F.log1p(total).alias("log_total"))
    names = [f"s{i}" for i in range(k)]
    df = VectorAssembler(inputCols=names, outputCol="shares").transform(df)
    assembler = VectorAssembler(inputCols=[*names, "log_total"], outputCol="features")
    return assembler.transform(df).select("doc_id", "total", "features", "shares")


def _classifier(label_col: str = "topic") -> Pipeline:
    indexer = StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip")
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01, featuresCol="features", labelCol="label")
    return Pipeline(stages=[indexer, lr])


def _with_topic_names(model, predictions: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    conv = IndexToString(inputCol="prediction", outputCol="predicted_topic", labels=labels)
    out = conv.transform(predictions).withColumn("probs", vector_to_array("probability"))
    return out, labels


def topic_classifier(features: DataFrame, pages: DataFrame) -> DataFrame:
    """``(doc_id, predicted_topic, probability)`` for every corpus page without a current topic."""
    train = features.join(pages, "doc_id")
    model = _classifier().fit(train)
    unlabeled = features.join(pages, "doc_id", "left_anti")
    lr_model = model.stages[1]
    pred = lr_model.transform(unlabeled)
    pred, _ = _with_topic_names(model, pred)
    return pred.select("doc_id", "predicted_topic", F.array_max("probs").alias("probability"))


def label_noise_review(
    features: DataFrame, pages: DataFrame, folds: int = 3, threshold: float = 0.8, seed: int = 7
) -> DataFrame:
    """``(doc_id, topic, predicted_topic, p_topic, p_predicted, disputed)`` for labelled pages.

    Each page is scored by a model trained on the other folds, so a page's
    own label never supports itself.  ``disputed`` marks pages where the
    model gives another topic at least ``threshold`` probability.
    """
    data = features.join(pages, "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(folds))
    )
    scored = None
    for f in range(folds):
        train = data.where(F.col("fold") != f)
        test = data.where(F.col("fold") == f)
        model = _classifier().fit(train)
        pred = model.stages[1].transform(test)
        pred, labels = _with_topic_names(model, pred)
        label_arr = F.array(*[F.lit(x) for x in labels])
        p_topic = F.coalesce(F.get(F.col("probs"), F.array_position(label_arr, F.col("topic")).cast("int") - 1), F.lit(0.0))
        part = pred.select(
            "doc_id",
            "topic",
            "predicted_topic",
            p_topic.alias("p_topic"),
            F.array_max("probs").alias("p_predicted"),
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored.withColumn(
        "disputed", (F.col("predicted_topic") != F.col("topic")) & (F.col("p_predicted") >= threshold)
    )


def profile_clusters(features: DataFrame, k: int = 4, seed: int = 11, max_iter: int = 30) -> DataFrame:
    """``(doc_id, cluster, total)``: k-means over keyword share profiles of documents with hits.

    Lloyd iterations refine the centres until they settle or ``max_iter``
    is reached; each iteration is one distributed aggregation.
    """
    with_hits = features.where(F.col("total") > 0)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="shares", predictionCol="cluster").fit(with_hits)
    return model.transform(with_hits).select("doc_id", F.col("cluster").cast("int").alias("cluster"), "total")
