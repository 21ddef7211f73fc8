"""MLlib LDA interoperability: import its models, or train one as a baseline for comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from topicloom.config import RunConfig
from topicloom.model import TopicModel, Vocabulary, check_model_size
from topicloom.operators.features import PreparedCorpus


def to_feature_vectors(corpus: PreparedCorpus) -> DataFrame:
    """Return each document's key and its ``features`` as an MLlib vector."""
    vocabulary = corpus.vocabulary
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary.terms.to_pylist(), "tokens", "counts"
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(vocabulary.idf),
        inputCol="counts",
        outputCol="features",
    )
    return idf_scaler.transform(vectorizer.transform(corpus.documents)).select(
        corpus.key, "features"
    )


def fit_mllib(corpus: PreparedCorpus, config: RunConfig) -> LDAModel:
    """Train MLlib's online LDA using ``config``. The result depends on the partitioning."""
    check_model_size(len(corpus.vocabulary), config.num_topics)
    estimator = LDA(
        k=config.num_topics,
        maxIter=config.max_iterations,
        subsamplingRate=config.subsampling_rate,
        learningOffset=config.learning_offset,
        learningDecay=config.learning_decay,
        optimizeDocConcentration=config.learn_doc_prior,
        seed=config.seed,
    )
    return estimator.fit(to_feature_vectors(corpus))


def from_mllib(
    lda: LDAModel, terms: list[str], idf: np.ndarray | None = None
) -> TopicModel:
    """Convert an MLlib model, given its vocabulary in id order and optional IDF weights."""
    weights = np.ones(len(terms)) if idf is None else np.asarray(idf, dtype=float)
    has_topic_prior = lda.isSet(lda.topicConcentration)
    return TopicModel(
        Vocabulary(pa.array(terms, pa.string()), weights),
        np.ascontiguousarray(lda.topicsMatrix().toArray()),
        lda.estimatedDocConcentration().toArray(),
        lda.getTopicConcentration() if has_topic_prior else 1.0 / lda.getK(),
    )
