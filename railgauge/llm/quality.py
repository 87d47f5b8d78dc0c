"""Document quality scoring with k-nearest neighbours over labelled examples.

Each text is represented as a bag of terms: hashed words, character-class trigrams, word lengths and
word repeat distances. The terms are weighted by TF-IDF and projected onto the leading singular
vectors of the labelled examples, as in latent semantic analysis. The examples are then broadcast,
and every document is compared with all of them, one batch of documents at a time.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.llm.arrays import RaggedArray, sizes_to_offsets, slice_batches
from railgauge.llm.columns import select_id_and_text, sanitize_text
from railgauge.llm.hashing import TokenizedTexts
from railgauge.llm.runtime import prepare_session

# Character classes. Lowercase letters and non-ASCII bytes fall into an additional default class.
_CHAR_CLASSES = (
    " \t",
    "\n\v\f\r",
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next((n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars), 0)
    for byte in range(256)
)

# Terms per group: hashed words, character-class trigrams, word lengths, repeat distances.
_TERM_GROUP_SIZES = (512, _N_CHAR_CLASSES**3, 24, 8)
_N_TERMS = sum(_TERM_GROUP_SIZES)

# Quantizing to this step makes dot products exact, so scores do not depend on summation order.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class QualityModel:
    """Term weights, the latent directions, and the labelled examples as unit vectors."""

    idf: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as latent unit vectors, or zero if they share no term with the examples."""
        return _project_to_latent(term_frequencies(texts), self.idf, self.directions)

    def vote(
        self, vectors: np.ndarray, n_neighbours: int, sharpness: float
    ) -> np.ndarray:
        """Return the weighted mean label of each vector's nearest examples, including ties."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - n_neighbours, 0)
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]], _QUANTIZATION_STEP
        )
        rows, neighbour_indices = np.nonzero(similarities >= cutoffs)
        weights = similarities[rows, neighbour_indices] ** sharpness
        total_weight = np.bincount(rows, weights, len(vectors))
        weighted_sum = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(vectors)
        )
        prior = np.full(len(vectors), self.labels.mean())
        return np.divide(weighted_sum, total_weight, out=prior, where=total_weight > 0)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 32,
) -> QualityModel:
    """Fit a model on ``labels``, which has a ``doc_id`` and a ``quality`` of 0 or 1.

    Document frequencies are computed over all documents. The latent directions and k-NN examples
    come from a hash-based sample of at most ``max_examples`` labelled documents, which bounds the
    size of the broadcast model.

    Null labels and labels with no id or matching document are ignored. Multiple labels for an id
    are averaged. If several texts share an id, the first in sort order is used.
    """
    prepare_session(documents.sparkSession)
    texts = select_id_and_text(documents)
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double"))
        .filter(F.col("doc_id").isNotNull() & F.col("quality").between(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .mapInArrow(_with_term_frequencies, "doc_id long, quality double, terms binary")
        .toArrow()
        .sort_by("doc_id")
    )
    idf = _inverse_document_frequencies(texts)
    term_freqs = RaggedArray.from_binary(examples["terms"], "<f2").values.reshape(
        -1, _N_TERMS
    )
    # Process the examples in chunks so that only one chunk at a time is held in double precision.
    chunks = np.array_split(term_freqs, len(term_freqs) // 512 + 1)
    gram = sum(
        rows.T @ rows for rows in (_l2_normalize(chunk * idf) for chunk in chunks)
    )
    directions = _compute_leading_subspace(gram, min(dimensions, len(term_freqs)))
    vectors = np.concatenate(
        [_project_to_latent(chunk, idf, directions) for chunk in chunks]
    )
    return QualityModel(idf, directions, vectors, examples["quality"].to_numpy().copy())


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    n_neighbours: int = 15,
    sharpness: float = 32.0,
) -> DataFrame:
    """Add a ``score`` column ranging from 0 to 1, replacing any existing column of that name.

    The score depends only on the full text. It is the weighted mean label of the ``n_neighbours``
    examples with the highest cosine similarity, including ties at the cutoff. Each weight is the
    similarity raised to the power of ``sharpness``.

    Null, empty and blank texts score 0. A text with no similar example gets the mean label, or 0.5
    if the model has no examples. Rows are scored regardless of id, and other columns pass through.
    """
    return documents.withColumn(
        "score", _build_score_column(documents, model, n_neighbours, sharpness)
    )


def keep_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    n_neighbours: int = 15,
    sharpness: float = 32.0,
) -> DataFrame:
    """Return the unmodified rows whose `score_quality` score is at least ``threshold``."""
    return documents.filter(
        _build_score_column(documents, model, n_neighbours, sharpness) >= threshold
    )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's relative frequency within its group, per text."""
    words = TokenizedTexts(texts)
    doc_indices = np.repeat(np.arange(len(texts)), words.counts)
    hashes = words.hashes()
    lengths = pc.utf8_length(words.strings).to_numpy()
    term_groups = (
        (doc_indices, (hashes % np.uint64(_TERM_GROUP_SIZES[0])).view(np.int64)),
        _char_class_trigrams(texts),
        (doc_indices, np.minimum(lengths, _TERM_GROUP_SIZES[2]) - 1),
        (
            doc_indices,
            np.minimum(
                _repeat_distance_buckets(hashes, doc_indices), _TERM_GROUP_SIZES[3] - 1
            ),
        ),
    )
    freqs = np.empty((len(texts), _N_TERMS), np.float32)
    for (rows, terms), size, start in zip(
        term_groups, _TERM_GROUP_SIZES, sizes_to_offsets(_TERM_GROUP_SIZES)
    ):
        counts = np.bincount(rows * size + terms, minlength=len(texts) * size).reshape(
            -1, size
        )
        freqs[:, start : start + size] = counts / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        )
    return np.sqrt(freqs).astype(np.float16)


def _build_score_column(
    documents: DataFrame, model: QualityModel, n_neighbours: int, sharpness: float
) -> Column:
    broadcast_model = prepare_session(documents.sparkSession).sparkContext.broadcast(
        model
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for batch in _split_batches([pa.record_batch({"text": texts})]):
            vectors = broadcast_model.value.embed(batch["text"])
            scores.append(broadcast_model.value.vote(vectors, n_neighbours, sharpness))
        is_blank = pc.equal(pc.ascii_ltrim_whitespace(texts), "")
        return pc.if_else(is_blank, 0.0, np.concatenate(scores))

    return score(sanitize_text())


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most about 1 MiB or 256 documents."""
    return slice_batches(batches, "text", 1 << 20, row_cost=4096)


def _char_class_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's document index and centred class trigram, padding texts with spaces."""
    data = RaggedArray.from_binary(texts)
    classes = np.frombuffer(
        data.values.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    prev_classes = np.roll(classes, 1)
    next_classes = np.roll(classes, -1)
    non_empty = data.sizes > 0
    prev_classes[data.offsets[:-1][non_empty]] = next_classes[
        data.offsets[1:][non_empty] - 1
    ] = _BYTE_TO_CHAR_CLASS[0x20]
    return (
        data.owners,
        (prev_classes * _N_CHAR_CLASSES + classes).astype(np.int16) * _N_CHAR_CLASSES
        + next_classes,
    )


def _repeat_distance_buckets(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its prior use in the text, or 0 if none."""
    position_bits = np.uint64(len(doc_indices).bit_length())
    keys = np.sort(
        hashes << position_bits | np.arange(len(doc_indices), dtype=np.uint64)
    )
    word_hashes = keys >> position_bits
    positions = (keys - (word_hashes << position_bits)).view(np.int64)
    is_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
        np.diff(doc_indices[positions]) == 0
    )
    buckets = np.zeros(len(doc_indices), np.int64)
    buckets[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return buckets


def _with_term_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        term_freqs = [row.tobytes() for row in term_frequencies(batch["text"])]
        yield batch.drop_columns("text").append_column("terms", pa.array(term_freqs))


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_N_TERMS, np.int64)
        n_docs = np.zeros(_N_TERMS, np.int64)
        for batch in _split_batches(batches):
            doc_freqs += np.count_nonzero(term_frequencies(batch["text"]), axis=0)
            n_docs += len(batch)
        yield pa.record_batch(
            {"term": np.arange(_N_TERMS), "holders": doc_freqs, "seen": n_docs}
        )

    weights = (
        texts.select("text")
        .mapInArrow(count_doc_frequencies, "term long, holders long, seen long")
        .groupBy("term")
        .agg((1 + F.log((1 + F.sum("seen")) / (1 + F.sum("holders")))).alias("idf"))
        .toArrow()
    )
    idf = np.ones(_N_TERMS)
    idf[weights["term"].to_numpy()] = weights["idf"].to_numpy()
    return idf


def _compute_leading_subspace(
    gram: np.ndarray, rank: int, n_iterations: int = 8
) -> np.ndarray:
    """Compute a basis spanning a Gram matrix's leading eigenvectors using subspace iteration."""
    basis = np.random.default_rng(0).standard_normal((_N_TERMS, rank))
    for _ in range(n_iterations):
        basis, _ = np.linalg.qr(gram @ basis)
    return _quantize(basis)


def _project_to_latent(
    term_freqs: np.ndarray, idf: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    return _l2_normalize(_l2_normalize(term_freqs * idf) @ directions)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return _quantize(
        rows
        / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), _QUANTIZATION_STEP)
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
