from __future__ import annotations

from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from portledger.llm import queries
from portledger.llm.chain_crf import forward_backward, compute_potentials
from portledger.llm.language import (
    fit_language_model,
    filter_by_language_confidence,
    train_on_passages,
    with_language_spans,
)
from portledger.llm.quality import STATISTICS, QualityModel
from portledger.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    TOXIC_WORD,
    SYLLABLES,
    make_edge_case_labels,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, frame, sample_dir

CLASSIFIERS = [
    queries.toxicity_scores,
    queries.quality_scores,
    queries.document_languages,
]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 3 == 1


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@pytest.mark.parametrize(
    "query, column, rare",
    [(queries.toxicity_scores, 2, 1), (queries.quality_scores, 1, 0)],
)
def test_held_out_precision_and_recall_for_minority_class(spark, query, column, rare):
    labels = {row[0]: row[column] for row in read_rows(sample_dir("sf0.1"), "labels")}
    rows = [
        row
        for row in query(spark, sample_dir("sf0.1")).collect()
        if row.held_out and row.doc_id in labels
    ]
    y_pred, y_true = np.array(
        [(row.predicted == rare, labels[row.doc_id] == rare) for row in rows]
    ).T
    assert y_true[y_pred].mean() >= 0.93 and y_pred[y_true].mean() >= 0.9


def test_held_out_language_detection_accuracy(spark):
    labels = {row[0]: row[2] for row in read_rows(sample_dir("sf0.01"), "documents")}
    rows = (
        queries.document_languages(spark, sample_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) >= 0.99


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_scores_edge_cases_without_leaking_held_out_labels(
    spark, odd_corpus, odd_rows, tmp_path, query
):
    rows = query(spark, odd_corpus).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(row[0], is_held_out(row[0])) for row in odd_rows]
    )
    assert all(0 <= row.score <= 1 for row in rows)
    documents = [
        (doc_id, text, "xc" if is_held_out(doc_id) else lang, "other", 0)
        for doc_id, text, lang, *_ in odd_rows
    ]
    labels = [
        (row[0], 1, 1) if is_held_out(row[0]) else row
        for row in make_edge_case_labels()
    ]
    assert_rows_equal(query(spark, write_corpus(tmp_path, documents, labels)), rows)


def test_default_predictions_without_training_data(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(0, "some words"), (1, ""), (2, None)])
    toxicity, quality, languages = (
        [row[2:] for row in sorted(query(spark, data_dir).collect())]
        for query in CLASSIFIERS
    )
    assert toxicity == [(0.5, 0)] * 3
    assert quality == [(0.5, 1), (0, 0), (0, 0)]
    assert languages == [("und", 1), ("und", 0), ("und", 0)]


def test_flags_trailing_toxic_words_but_not_long_clean_texts(spark):
    # The toxic word is synthetic.
    texts = [
        generate_text("xa", 30 + 2 * n, n) + f" {TOXIC_WORD}" * (n % 4 == 0)
        for n in range(160)
    ]
    labels = frame(
        spark, "doc_id bigint, toxic int", [(n, int(n % 4 == 0)) for n in range(160)]
    )
    model = fit_toxicity_model(
        frame(spark, "doc_id bigint, text", enumerate(texts)),
        labels,
        examples_per_class=100,
    )
    long_text = generate_text("xa", 200_000, "long")
    test_texts = [
        long_text,
        None,
        "",
        long_text + f" {TOXIC_WORD}" * 40,
        f"{generate_text('xb', 50, 0)} {TOXIC_WORD.upper()}!",
    ]
    scored_rows = (
        score_toxicity(frame(spark, "text", zip(test_texts)), model)
        .select("score")
        .collect()
    )
    assert [row.score >= 0.7 for row in scored_rows] == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_quality_scores_match_reference_formula():
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    class_samples = [
        5 + rng.standard_normal((size, num_features)) * std
        for size, std in ((40, 1.2), (160, 0.7))
    ]
    moments = np.array(
        [
            (x := np.column_stack([np.ones(len(samples)), samples])).T @ x
            for samples in class_samples
        ]
    )
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    all_samples = np.vstack(class_samples)
    densities = []
    for samples, covariance in zip(class_samples, covariances):
        blended_cov = 0.7 * covariance + 0.3 * (
            0.2 * covariances[0] + 0.8 * covariances[1]
        )
        shrunk_cov = 0.9 * blended_cov + 0.1 * np.diag(all_samples.var(axis=0))
        centered = all_samples - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = QualityModel(moments, pooling=0.3, shrinkage=0.1)(
        pa.array(all_samples.tolist())
    )
    assert scores.to_pylist() == pytest.approx(densities[1] / sum(densities))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    scores = 2 * rng.standard_normal((12, 3))
    transitions = rng.standard_normal((3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    starts = np.cumsum(lengths) - lengths
    for start, length in zip(starts, lengths):
        paths = np.array(list(product(range(3), repeat=length)))
        positions = start + np.arange(length)
        weights = np.exp(
            scores[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = forward_backward(compute_potentials(scores), lengths, transitions)
    assert posterior.marginals == pytest.approx(marginals, abs=1e-5)
    non_start_positions = np.setdiff1d(range(12), starts)
    assert posterior.expected_transitions(
        transitions, non_start_positions
    ) == pytest.approx(transition_counts, abs=1e-4)


def test_detects_code_switching_at_word_level_in_long_text(spark):
    model = train_on_passages(
        [
            (lang, generate_text(lang, 80, seed))
            for lang in SYLLABLES
            for seed in range(20)
        ]
    )
    assert (np.diag(model.transitions) > np.diag(model.transitions[::-1])).all()
    segments = [
        generate_text(lang, num_words, 99).rstrip(".,")
        for lang, num_words in (("xa", 9000), ("xb", 12), ("xa", 20))
    ]
    texts_df = frame(spark, "text", [("12 ?",), (" ".join(segments),), (None,)])
    no_letters_row, mixed_row, null_row = with_language_spans(texts_df, model).collect()
    assert no_letters_row.language_spans == null_row.language_spans == []
    actual = [
        (mixed_row.text[span.start : span.stop], span.lang)
        for span in mixed_row.language_spans
    ]
    assert actual == list(zip(segments, ["xa", "xb", "xa"]))


def test_only_texts_without_letters_are_undetermined(
    spark, odd_corpus, odd_docs, odd_rows
):
    undetermined_df = (
        queries.document_languages(spark, odd_corpus)
        .filter("lang_pred NOT IN ('xa', 'xb')")
        .drop("held_out")
    )
    assert_rows_equal(
        undetermined_df,
        [(row[0], "und", 0.0) for row in odd_rows if not has_letter(row[1])],
    )
    filtered_df = filter_by_language_confidence(odd_docs, fit_language_model(odd_docs))
    assert_rows_equal(
        filtered_df, [row for row in odd_docs.collect() if has_letter(row.text)]
    )
