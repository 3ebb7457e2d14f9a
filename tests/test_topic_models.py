"""Topic models on made-up pages whose topics follow their keywords."""

from __future__ import annotations

import pytest

from lexicount.operators.topics import label_noise_review, profile_features, topic_classifier
from lexicount.plans import update_queries as queries

TOPICS = ("games", "state")


@pytest.fixture(scope="module")
def features(spark):
    """Pages d0 to d89: even ones hold the first keyword most, odd ones the second."""
    rows = [(f"d{k}", *((20 + k % 7, k % 3) if k % 2 == 0 else (k % 3, 20 + k % 5))) for k in range(90)]
    wide = spark.createDataFrame(rows, "doc_id string, n0 long, n1 long")
    return profile_features(wide, wide, 2).cache()


def labels(spark, wrong=()):
    rows = [(f"d{k}", TOPICS[(k + (k in wrong)) % 2]) for k in range(60)]
    return spark.createDataFrame(rows, "doc_id string, topic string")


def test_pages_without_a_label_get_the_topic_of_their_keywords(spark, features):
    found = {r["doc_id"]: r for r in topic_classifier(features, labels(spark)).collect()}
    assert {d: r["predicted_topic"] for d, r in found.items()} == {f"d{k}": TOPICS[k % 2] for k in range(60, 90)}
    assert all(0.5 < r["probability"] <= 1 for r in found.values())


def test_wrong_labels_are_disputed_and_right_ones_are_not(spark, features):
    found = {r["doc_id"]: r for r in label_noise_review(features, labels(spark, wrong=(7, 20))).collect()}
    assert len(found) == 60
    assert {d for d, r in found.items() if r["disputed"]} == {"d7", "d20"}
    assert all(r["p_topic"] <= r["p_predicted"] for r in found.values())


def test_every_page_is_either_labeled_or_predicted(spark, small_dir):
    predicted = [r["doc_id"] for r in queries.topic_classifier(spark, small_dir).collect()]
    reviewed = [r["doc_id"] for r in queries.label_noise_review(spark, small_dir).collect()]
    pages = {r["doc_id"] for r in queries._documents(spark, small_dir).collect()}
    assert len(predicted) + len(reviewed) == len(pages) and {*predicted, *reviewed} == pages
