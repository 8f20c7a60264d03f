"""Tests for toxicity (positive-unlabelled learning) and quality (importance resampling) models."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm import samples
from tests.llm.samples import to_row_multiset, create_documents_df, generate_text
from tripstar.llm import queries, toxicity
from tripstar.llm.arrays import RaggedArray
from tripstar.llm.importance import ImportanceModel, keep_resampled, resample
from tripstar.llm.toxicity import ToxicityModel, minimise_risk
from tripstar.sources.tables import TableDirectory


def test_detects_toxic_held_out_documents(spark, large_folder):
    labels = dict(samples.read_rows(large_folder, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]


def test_flags_unlabelled_toxic_documents(spark):
    # "Grobnik" is a synthetic insult. Only 10% of the texts containing it are labelled positive.
    texts = {
        n: generate_text(n, 40) + f" Grobnik{n % 7}!" * (n % 5 == 0)
        for n in range(1000, 3000)
    }
    docs = samples.with_conflicting_columns(
        create_documents_df(spark, [*texts.items(), *samples.make_edge_case_rows()])
    )
    model = ToxicityModel.fit(
        docs, docs.where("doc_id >= 1000 AND doc_id % 50 = 0"), prior=0.2
    )

    flagged = to_row_multiset(docs.where(model.score("text") >= 0.7), "doc_id")
    assert flagged == Counter((n,) for n in texts if n % 5 == 0)
    unseen_df = create_documents_df(spark, {1: "you GROBNIKISH lot", 2: None, 3: ""})
    inflected_score, null_score, empty_score = (
        score for (score,) in unseen_df.select(model.score("text")).collect()
    )
    assert inflected_score >= 0.7 and 0 < null_score == empty_score < 0.3


def test_heavily_duplicated_toxic_text_does_not_mask_others(spark, tmp_path):
    # "Grobnik" and "snarvnik" are synthetic insults.
    texts = {n: generate_text(n, 40) + " grobnik" * (n % 5 == 0) for n in range(1500)}
    duplicates = dict.fromkeys(
        range(1500, 3000), f"{generate_text('copied', 1500)} snarvnik"
    )
    docs = create_documents_df(spark, texts | duplicates)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.selectExpr("doc_id", "1 AS quality", "int(text LIKE '%nik') AS toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    scored_df = queries.toxicity_scores(spark, str(tmp_path)).where(
        "held_out AND doc_id < 1500"
    )
    confusion_matrix = Counter(
        (row.doc_id % 5 == 0, row.predicted) for row in scored_df.collect()
    )
    assert confusion_matrix.keys() == {(True, 1), (False, 0)}


def test_driver_and_distributed_training_learn_all_predictive_stems(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_STEPS", 5)
    words = " ".join(f"x{i}" for i in range(10_000, 30_000))
    docs = create_documents_df(
        spark,
        {n: f"{words} {n}" if n < 10 else generate_text(n, 20) for n in range(100)},
    )
    positives_df = docs.where("doc_id < 10")
    driver_model = ToxicityModel.fit(docs, positives_df, prior=0.1)
    assert len(driver_model.stems) > 40_000 and (driver_model.weights > 0).all()
    distributed_model = ToxicityModel.fit(
        docs, positives_df, prior=0.1, collect_cells=0
    )
    assert np.allclose(
        [*distributed_model.weights, distributed_model.bias],
        [*driver_model.weights, driver_model.bias],
    )


def test_risk_correction_prevents_overfitting():
    # Each of the 200 rows has a unique feature, so the uncorrected risk is unbounded below.
    feature_indices = RaggedArray(np.arange(200), np.arange(201))
    is_positive = np.arange(200) < 20
    weights, bias = minimise_risk(
        feature_indices, np.ones(200), 200, is_positive, ~is_positive, prior=0.4
    )
    negative_class_loss = np.logaddexp(0, weights + bias)
    assert (
        negative_class_loss[~is_positive].mean()
        - 0.4 * negative_class_loss[is_positive].mean()
        > -0.05
    )


def test_toxicity_is_zero_without_positive_examples(spark):
    docs = create_documents_df(spark, {1: "some text", 2: None})
    model = ToxicityModel.fit(docs, docs.limit(0), prior=0.1)
    assert to_row_multiset(docs, model.score("text")) == {(0.0,): 2}


def test_resampling_filters_held_out_documents_by_quality(spark, medium_folder):
    tables = TableDirectory(spark, medium_folder)
    docs = tables["documents"]
    labels = tables["labels"]
    model = ImportanceModel.fit(docs, labels.where("quality = 1 AND doc_id % 2 = 0"))
    held_out_df = resample(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    confusion_matrix = to_row_multiset(held_out_df, "quality", "kept")
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 15 * confusion_matrix[0, True]


def test_samples_documents_in_proportion_to_weight(spark, as_if_large):
    docs = create_documents_df(
        spark, {n: "likely" if n % 2 else "OTHER" for n in range(40_000)}
    )
    model = ImportanceModel.fit(docs, docs.where("doc_id % 2 = 1 OR doc_id % 6 = 0"))
    counts_by_weight = to_row_multiset(
        resample(docs, model, size=1000).where("kept"), "log_weight"
    )
    ((low,), low_count), ((high,), high_count) = sorted(counts_by_weight.items())
    # The word and its word shape count as two n-grams, each with a probability ratio of 1.5 or 0.5.
    assert (high, low) == pytest.approx(
        (2 * math.log(1.5), 2 * math.log(0.5)), abs=0.02
    )
    assert low_count + high_count == 1000 and 70 < low_count < 135


def test_resampling_edge_case_rows_is_deterministic_and_preserves_columns(spark):
    docs = samples.with_conflicting_columns(
        create_documents_df(spark, samples.make_edge_case_rows())
    )
    model = ImportanceModel.fit(
        docs, docs.where("doc_id >= 99 OR doc_id IS NULL"), max_targets=2
    )
    resampled_df = resample(docs, model, size=9)
    assert to_row_multiset(resampled_df.where("doc_id < 3"), "log_weight") == {
        (0.0,): 3
    }
    assert len(to_row_multiset(resampled_df.where("doc_id = 100"), "kept")) == 1
    assert resampled_df.where("kept").count() in (9, 10)

    filtered_df = keep_resampled(docs.repartition(3), model, size=9)
    assert filtered_df.columns == docs.columns
    assert to_row_multiset(filtered_df, "doc_id") == to_row_multiset(
        resampled_df.where("kept"), "doc_id"
    )
    assert keep_resampled(docs, model, size=0).count() == 0
    assert (
        keep_resampled(docs, ImportanceModel.fit(docs, docs.limit(0))).count()
        == docs.count()
    )
