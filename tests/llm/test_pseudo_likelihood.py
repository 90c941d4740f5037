import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakegraph.llm import queries
from stakegraph.llm.corpus import read_table
from stakegraph.llm.pseudo_likelihood import (
    SMOOTHING,
    Lexicon,
    MaskedLanguageModel,
    TrainingConfig,
)
from stakegraph.llm.window_network import WindowNetwork
from tests.llm import samples

SMALL_NETWORK = WindowNetwork(radius=2, inputs=12, dimensions=3, hidden=5, classes=4)


def random_weights(rng):
    return rng.normal(
        0,
        0.5,
        len(SMALL_NETWORK.initial_weights(np.zeros(SMALL_NETWORK.classes), seed=0)),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = random_weights(rng)
    examples = (rng.integers(12, size=(9, 4)), rng.integers(4, size=9))

    def loss(params):
        return -SMALL_NETWORK.log_probabilities(params, *examples).sum()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert SMALL_NETWORK.gradient(weights, *examples) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_word_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    lexicon = Lexicon.from_counts(rng.zipf(1.5, 256) - 1.0, SMALL_NETWORK)
    class_log_probs = SMALL_NETWORK.log_probabilities(
        random_weights(rng), np.tile([3, 0, 7, 11], (256, 1)), lexicon.classes
    )
    assert np.exp(class_log_probs + lexicon.log_shares).sum() == pytest.approx(1)


def test_large_vocabulary_preserves_per_word_counts(spark):
    rows = [
        (doc_id, " ".join(f"w{doc_id}x{i}" for i in range(1000)))
        for doc_id in range(1100)
    ]
    model = MaskedLanguageModel.fit(
        samples.documents(spark, rows), TrainingConfig(epochs=0)
    )
    unseen_row = (-1, " ".join(f"new{i}" for i in range(1000)))
    actual = samples.collect_by_id(
        model.score(samples.documents(spark, [rows[0], unseen_row])),
        "pseudo_perplexity",
    )
    assert actual == pytest.approx(
        {0: 1_100_000, -1: 1_100_000 * (1 + SMOOTHING) / SMOOTHING}, rel=1e-4
    )


def test_joined_and_broadcast_vocabularies_give_equal_scores(spark):
    rows = samples.with_edge_case_texts(
        [(seed, samples.prose(seed)) for seed in range(50)]
    )
    documents = samples.documents(spark, rows)
    counts = Counter(word for _, text in rows for word in samples.split_words(text))
    total = counts.total() + SMOOTHING * (len(counts) + 1)
    unigram_scores = {
        doc_id: sum(
            math.log((counts[word] + SMOOTHING) / total)
            for word in samples.split_words(text)
        )
        for doc_id, text in rows
    }
    untrained_scores = MaskedLanguageModel.fit_and_score(
        documents, TrainingConfig(SMALL_NETWORK, head_words=100, epochs=0)
    )
    assert samples.collect_by_id(untrained_scores, "log_likelihood") == pytest.approx(
        unigram_scores, rel=1e-5
    )

    def score_with_context(head_words):
        model = MaskedLanguageModel.fit(
            documents, TrainingConfig(SMALL_NETWORK, head_words=head_words, epochs=0)
        )
        model = replace(model, weights=random_weights(np.random.default_rng(2)))
        return samples.collect_by_id(model.score(documents), "log_likelihood")

    assert score_with_context(0) == pytest.approx(score_with_context(len(counts)))


def test_model_uses_bidirectional_context(spark):
    def make_paired_text(seed):
        return " ".join(
            f"open{i} close{i}" for i in random.Random(seed).choices(range(8), k=200)
        )

    model = MaskedLanguageModel.fit(
        samples.documents(
            spark, [(seed, make_paired_text(seed)) for seed in range(1500)]
        ).coalesce(2)
    )
    shuffled = " ".join(random.Random(0).sample(make_paired_text("new").split(), 400))
    scored = model.score(
        samples.documents(
            spark, [(1, make_paired_text("new")), (2, shuffled), (3, None)]
        ).coalesce(1)
    )
    actual = samples.collect_by_id(
        scored, "n_tokens", "log_likelihood", "pseudo_perplexity"
    )
    # With unidirectional context, every second word would have eight equally likely candidates.
    assert (
        actual[1][2] < math.sqrt(8) / 2
        and actual[2][2] > 16
        and actual[3] == (0, 0, None)
    )
    standalone_row = model.score(samples.documents(spark, [(2, shuffled)])).first()
    assert standalone_row.log_likelihood == pytest.approx(actual[2][1], rel=1e-5)


def test_model_is_independent_of_partitioning(spark):
    rows = [(seed, samples.prose(seed, 300)) for seed in range(400)]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    other_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    input_dfs = samples.documents(spark, rows).coalesce(1), samples.documents(
        other_session, rows[::-1]
    ).repartition(64)
    coalesced_model, repartitioned_model = (
        MaskedLanguageModel.fit(df, TrainingConfig(group_tokens=8000))
        for df in input_dfs
    )
    assert np.array_equal(coalesced_model.weights, repartitioned_model.weights)
    scores = [
        samples.collect_by_id(model.score(df), "pseudo_perplexity")
        for model, df in zip((coalesced_model, repartitioned_model), input_dfs)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_trained_score_equals_sum_of_token_log_probabilities(spark):
    # Word counts are all distinct, so each word's lexicon index equals its frequency rank.
    words = [f"w{rank}" for rank in range(6) for _ in range(300 - 40 * rank)]
    rows = [
        (seed, " ".join(random.Random(seed).sample(words[:900], 900) + words[900:]))
        for seed in range(30)
    ]
    model = MaskedLanguageModel.fit(
        samples.documents(spark, rows), TrainingConfig(SMALL_NETWORK, learning_rate=0.1)
    )
    lexicon = model.vocabulary.head.value.lexicon
    word_ids = [5, 5, 4, 0, 2, 4, 4, 1]
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
        SMALL_NETWORK._layers(model.weights)
    )
    expected = 0
    inputs = [0, 0, *lexicon.inputs[word_ids], 0, 0]
    for position, word_id in enumerate(word_ids):
        window = np.concatenate(
            [embeddings[inputs[position + offset]] for offset in (0, 1, 3, 4)]
        )
        exp_logits = np.exp(
            output_weights @ np.maximum(hidden_weights @ window + hidden_bias[:, 0], 0)
            + output_bias[:, 0]
        )
        expected += (
            math.log(exp_logits[lexicon.classes[word_id]] / exp_logits.sum())
            + lexicon.log_shares[word_id]
        )
    scored = model.score(
        samples.documents(spark, [(1, " ".join(f"w{word_id}" for word_id in word_ids))])
    ).first()
    assert output_weights.any() and scored.log_likelihood == pytest.approx(
        expected, rel=1e-5
    )


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    documents = read_table(spark, str(data_root / "sf0.01"), "documents")

    def compute_held_out_log_likelihood(config):
        model = MaskedLanguageModel.fit(documents.where("doc_id % 5 > 0"), config)
        scored = model.score(documents.where("doc_id % 5 = 0"))
        return scored.agg(F.sum("log_likelihood") / F.sum("n_tokens")).first()[0]

    assert (
        compute_held_out_log_likelihood(TrainingConfig())
        > compute_held_out_log_likelihood(TrainingConfig(epochs=0)) + 0.05
    )


def test_report_scores_every_word(spark, data_root):
    report = samples.collect_by_id(
        queries.pseudo_likelihood_scores(spark, str(data_root / "sf0.001")), "n_tokens"
    )
    assert report == {
        doc_id: len(samples.split_words(text))
        for doc_id, text in samples.load_sample_rows(data_root)
    }
