"""A quality classifier that feeds random-indexing word vectors, pooled per document, into a calibrated network."""

import io
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from sunledger.llm.arrays import to_binary_array, flatten_binary_array
from sunledger.llm.network import Network, fit_network
from sunledger.llm.texts import map_text_batches
from sunledger.llm.word_vectors import (
    FEATURE_BLOCKS,
    fit_word_vectors,
    pool_word_vectors,
)
from sunledger.sources.filesystem import Location

MAX_EXAMPLES = 50_000
MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size broadcast word vectors and the classifier network trained on them."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, based only on its full content. Null is treated as empty."""
        return map_text_batches(
            lambda texts: pa.array(self.probabilities(texts)), "double", text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(pool_word_vectors(texts, self.vectors.value))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: Broadcast, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for the ``limit`` labelled documents with the lowest id hashes."""
    n_features = sum(FEATURE_BLOCKS)

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            pool_word_vectors(texts, vectors.value).ravel(),
            np.arange(len(texts) + 1) * n_features,
        )

    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("min(int(quality)) > 0 AS good"))
    )
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64("doc_id").alias("turn"),
            map_text_batches(extract_features, "binary").alias("features"),
            "good",
        )
        .orderBy("turn", "features")
        .limit(limit)
        .toArrow()
    )
    data, _ = flatten_binary_array(examples["features"].combine_chunks())
    return data.view(np.float32).reshape(-1, n_features), examples["good"].to_numpy()


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit word vectors on all texts and the network on at most ``max_examples`` labelled texts.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Labels with a null in either column or no
    matching document are ignored, and conflicting labels resolve to bad. If all labels are the same, every text
    gets that label as its score. With no labels, every text scores 1.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(fit_word_vectors(docs))
    return QualityModel(
        vectors,
        fit_network(
            *_sample_training_examples(docs, labels, vectors, max_examples),
            FEATURE_BLOCKS,
        ),
    )


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save the model as a new 9 MB NumPy archive, so that later crawls can be scored consistently."""
    np.savez(
        archive := io.BytesIO(), vectors=model.vectors.value, **asdict(model.network)
    )
    Location(spark, path).publish(archive.getvalue())


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by ``save_quality_model``."""
    arrays = dict(np.load(io.BytesIO(Location(spark, path).read())))
    vectors = arrays.pop("vectors")
    temperature = float(arrays.pop("temperature"))
    return QualityModel(
        spark.sparkContext.broadcast(vectors),
        Network(**arrays, temperature=temperature),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, keeping all columns, without a shuffle.

    Identical texts are kept or dropped together, including null, empty and very long texts and duplicate rows.
    Empty input produces empty output.
    """
    return docs.filter(model.score() >= min_score)
