import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pacelake.llm import queries, toxicity
from pacelake.session import create_local_df
from tests.builders import read_table_rows
from tests.comparing import records, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words

VOCABULARY = words(0, 3000)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


def make_synthetic_text(doc_id):
    """Generate text with two marker words: a toxic skip-gram in every fourth document, farther apart in the rest."""
    rng = random.Random(doc_id)
    tokens = rng.choices(VOCABULARY, k=rng.choice([30, 300]))
    pos = rng.randrange(15)
    tokens[pos], tokens[pos + (2 if doc_id % 4 == 0 else 9)] = "utter", "Grumblefink"
    return " ".join(tokens)


def test_held_out_accuracy(spark, large_data_dir):
    true_labels = dict(
        values(read_table_rows(large_data_dir, "labels"), "doc_id", "toxic")
    )
    scored = records(queries.toxicity_scores(spark, large_data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scored
    )
    predictions = defaultdict(list)
    for row in scored:
        predictions[row["held_out"], true_labels.get(row["doc_id"])].append(
            row["predicted"]
        )
    assert np.mean(predictions[True, 1]) > 0.88
    assert np.mean(predictions[True, 0]) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [
        (doc_id, 1) for doc_id in range(30) if zlib.crc32(b"%d" % doc_id) % 3 == 1
    ]
    labels(spark, held_out).write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(
        spark, [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(30)]
    )
    model = queries.train_toxicity(docs, str(tmp_path))
    assert values(toxicity.with_scores(docs, model), "score") == [0.5] * 30


def test_sharded_training_learns_sparse_model_from_skip_gram(spark, tmp_path):
    rows = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(1200)]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1000)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (5000, 1),
    ]
    config = toxicity.TrainingConfig(max_examples=900, shard_examples=300)
    model = toxicity.train(
        documents(spark, [*rows, rows[0], (None, None)]),
        labels(spark, label_rows),
        training=config,
    )
    assert len(model.weights.values) < 500
    retrained_model = toxicity.train(
        documents(spark, rows[::-1]), labels(spark, label_rows), training=config
    )
    assert np.array_equal(retrained_model.weights.values, model.weights.values)

    model.save(spark, str(tmp_path / "model"))
    model = toxicity.ToxicityModel.load(spark, str(tmp_path / "model"))
    non_toxic_rows = [
        *(row for row in rows[1000:] if row[0] % 4),
        rows[1],
        rows[1],
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(
        spark, [*non_toxic_rows, *rows[1000::4], (-1, "filler " * 200_000 + rows[0][1])]
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id", "text", "score") == values(
        documents(spark, non_toxic_rows), "doc_id", "text", "score"
    )


def test_fit_matches_reference_ftrl_proximal():
    rng = random.Random(2)
    config = toxicity.TrainingConfig(alpha=0.5, l1=0.7, l2=0.2, epochs=2)
    rows = [
        (
            {i: rng.random() for i in sorted(rng.sample(range(1, 30), 6))},
            rng.randrange(2),
        )
        for _ in range(80)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 0.7
            else -(z[i] - math.copysign(0.7, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
        )

    for epoch in range(2):
        for x, label in (
            rows[index] for index in np.random.default_rng(epoch).permutation(80)
        ):
            error = (
                1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x))) - label
            )
            for i in x:
                gradient = error * (1, config.toxic_weight)[label] * x[i]
                z[i] += gradient - (
                    math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
                ) / 0.5 * compute_weight(i)
                n[i] += gradient**2
    expected = {i: pytest.approx(compute_weight(i)) for i in z if compute_weight(i)}
    assert 0 < len(expected) < len(z)
    examples = [
        (toxicity.SparseVector(np.array([*x]), np.array([*x.values()])), label)
        for x, label in rows
    ]
    fitted = toxicity.fit(examples, config)
    assert dict(zip(fitted.hashes, fitted.values, strict=True)) == expected


def test_features_ignore_case_and_punctuation():
    def extract_hashes(text):
        return set(
            toxicity.FeatureExtractor(ngrams=2, skips=1, stems=(3,)).of(text).hashes
        )

    assert extract_hashes("“Über”, the MOON…") == extract_hashes("über the moon")
    # The intercept, three words, two bigrams, one skip-gram and two stems.
    assert len(extract_hashes("über the moon")) == 9
    assert (
        len(extract_hashes("ab") & extract_hashes("ba")) == len(extract_hashes("")) == 1
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert toxicity.with_scores(docs, toxicity.train(docs, labels(spark, []))).isEmpty()
