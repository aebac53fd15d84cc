"""Toxicity classifier: logistic regression on hashed n-grams, trained with FTRL-proximal (McMahan et al., 2013).

Features are hashed to 64 bits and stored sparsely. With a fixed-size hash table, a long benign text would inevitably
collide with a toxic feature. L1 regularization keeps nearly all weights at exactly zero, so the model stays small.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from pacelake.llm.documents import sanitized_text
from pacelake.llm.hashing import combine_hashes, ngrams, prefix_sums, mix_hash
from pacelake.llm.steps import saved
from pacelake.llm.tasks import map_rows, with_batch_udf
from pacelake.operators.groups import top_n_per_group

THRESHOLD = 0.7

# Hash of the bias feature, which is present in every text. Its weight is the intercept.
_BIAS = 0
_SHORT_TEXT_WORDS = 30
_MODEL_SCHEMA = "features struct<ngrams: int, skips: int, stems: array<int>>, hashes array<long>, weights array<double>"


@dataclass(frozen=True)
class SparseVector:
    """The non-zero entries of a vector, sorted by ascending feature hash."""

    hashes: np.ndarray
    values: np.ndarray

    def among(self, sorted_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up this vector's features in `sorted_hashes`, returning the index and value of each match."""
        indices = sorted_hashes.searchsorted(self.hashes)
        num_in_bounds = indices.searchsorted(len(sorted_hashes))
        matches = np.flatnonzero(
            sorted_hashes[indices[:num_in_bounds]] == self.hashes[:num_in_bounds]
        )
        return indices[matches], self.values[matches]


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts n-grams of up to `ngrams` words, skip-grams that skip up to `skips` words, and word prefixes.

    `stems` lists the prefix lengths. Prefixes let the model generalize across inflections of a word.
    """

    ngrams: int = 2
    skips: int = 2
    stems: Sequence[int] = (3, 4, 5, 6, 7, 8)

    def of(self, text: str) -> SparseVector:
        """Return the log-scaled feature counts of the full text.

        Counts are boosted in texts under 270 words. Beyond that, extra benign text does not dilute a toxic feature.
        """
        characters = np.frombuffer(f" {text.casefold()} ".encode("utf-32-le"), "<U1")
        is_word_char = np.strings.isalnum(characters)
        starts, ends = (
            (np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1).reshape(-1, 2).T
        )
        # The hash of a word or stem is the sum of its character hashes, each including the position in the word.
        boundaries = np.concatenate([[0], starts, [len(characters)]])
        positions = np.arange(len(characters)) - boundaries[:-1].repeat(
            np.diff(boundaries)
        )
        hash_sums = prefix_sums(
            mix_hash(positions.view(np.uint64) << 32 | characters.view("<u4"))
        )

        word_hashes = hash_sums[ends] - hash_sums[starts]
        hash_arrays = [
            np.array([_BIAS], np.uint64),
            *(ngrams(word_hashes, n) for n in range(1, self.ngrams + 1)),
        ]
        hash_arrays += [
            ~combine_hashes(word_hashes[:-gap], word_hashes[gap:])
            for gap in range(2, self.skips + 2)
        ]
        for length in self.stems:
            stem_starts = starts[ends - starts > length]
            hash_arrays.append(
                ~(hash_sums[stem_starts + length] - hash_sums[stem_starts])
            )
        hashes, counts = np.unique(
            np.concatenate(hash_arrays).view(np.int64), return_counts=True
        )
        boost = max(1, 10 / (1 + len(word_hashes) / _SHORT_TEXT_WORDS))
        return SparseVector(
            hashes,
            np.where(hashes == _BIAS, 1, np.log1p(counts * boost, dtype=np.float32)),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. `alpha` and `beta` set the per-coordinate learning rate, `l1` and `l2` the regularization.

    At most `max_examples` labelled documents are sampled by id hash. They are partitioned into shards of about
    `shard_examples`, which are trained in parallel and averaged. The model keeps the `max_weights` weights with the
    largest magnitude. Toxic examples are rare, so they get a class weight of `toxic_weight`.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 0.01
    toxic_weight: float = 4.0
    epochs: int = 6
    max_examples: int = 18_000
    shard_examples: int = 3_000
    max_weights: int = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """A feature extractor and its learned sparse weights."""

    features: FeatureExtractor
    weights: SparseVector

    def score(self, text: str) -> float:
        indices, values = self.features.of(text).among(self.weights.hashes)
        return _sigmoid(self.weights.values[indices] @ values)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        row = {
            "features": [asdict(self.features)],
            "hashes": [self.weights.hashes],
            "weights": [self.weights.values],
        }
        spark.createDataFrame(pa.table(row), _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        config, hashes, weights = spark.read.parquet(path).first()
        return cls(
            FeatureExtractor(**config.asDict()),
            SparseVector(np.array(hashes, np.int64), np.array(weights, np.float64)),
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    extractor: FeatureExtractor = FeatureExtractor(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents that `labels` marks as `toxic` (1) or not (0), joined on `doc_id`.

    Labels with no id, value or matching document are skipped. Labels are deduplicated by id, as toxic if any of them
    is. With no training examples, the model has no weights and scores every text 0.5.
    """
    labels_by_doc = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    matched = labels_by_doc.agg(F.max(col("toxic").cast("int")).alias("toxic")).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sample = saved(
        matched.orderBy(xxhash64("doc_id"), "doc_id").limit(training.max_examples)
    )
    num_shards = max(math.ceil(sample.count() / training.shard_examples), 1)

    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = top_n_per_group(texts, ["doc_id"], ["text"]).repartitionById(
        num_shards, pmod(F.hash("doc_id"), lit(num_shards))
    )

    def fit_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        if shard := [(extractor.of(text), toxic) for _, text, toxic in rows]:
            weights = fit(shard, training)
            yield from zip(
                weights.hashes.tolist(), weights.values.tolist(), strict=True
            )

    shard_weights = map_rows(
        examples.sortWithinPartitions("doc_id"), fit_shard, "hash long, weight double"
    )
    # Decimal sums are order-independent, which keeps the model deterministic across reruns.
    mean_weight = (
        F.sum(col("weight").cast("decimal(24, 12)")).cast("double") / num_shards
    )
    averaged = shard_weights.groupBy("hash").agg(mean_weight.alias("weight"))
    top_weights = (
        averaged.orderBy(F.abs("weight").desc(), "hash")
        .limit(training.max_weights)
        .toArrow()
        .sort_by("hash")
    )
    return ToxicityModel(
        extractor,
        SparseVector(top_weights["hash"].to_numpy(), top_weights["weight"].to_numpy()),
    )


def with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a `score` column between 0 and 1, computed from the full text. The weights are broadcast.

    Null or empty text gets the intercept-only score. Rows are scored independently, and other columns are ignored.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.score, texts.to_pylist()), pa.float64())

    return with_batch_udf(
        docs, "score", "double", lambda: score_batch, sanitized_text()
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    scored = with_scores(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def fit(
    examples: Sequence[tuple[SparseVector, int]], training: TrainingConfig
) -> SparseVector:
    """Run FTRL-proximal on `(features, label)` pairs and return the non-zero weights."""
    hashes = _find_recurring_features([features.hashes for features, _ in examples])
    indexed_features = [features.among(hashes) for features, _ in examples]
    l1 = np.where(hashes == _BIAS, 0.0, training.l1)
    z = np.zeros(len(hashes))
    n = np.zeros(len(hashes))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        thresholded_z = z[indices] - z[indices].clip(-l1[indices], l1[indices])
        return -thresholded_z / (
            (training.beta + np.sqrt(n[indices])) / training.alpha + training.l2
        )

    for epoch in range(training.epochs):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            (indices, values), (_, label) = indexed_features[i], examples[i]
            weights = compute_weights(indices)
            n_old = n[indices]
            gradient = (
                (_sigmoid(weights @ values) - label)
                * (training.toxic_weight if label else 1)
                * values
            )
            n[indices] = n_new = n_old + gradient**2
            z[indices] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / training.alpha * weights
            )
    weights = compute_weights(slice(None))
    return SparseVector(hashes[weights != 0], weights[weights != 0])


def _find_recurring_features(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Return the sorted hashes found in at least two examples. Most features occur in only one and don't generalize."""
    hashes = np.concatenate(hash_sets)
    hashes.sort()
    is_duplicate = hashes[1:] == hashes[:-1]
    return hashes[1:][is_duplicate & ~np.append(is_duplicate[1:], False)]


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
