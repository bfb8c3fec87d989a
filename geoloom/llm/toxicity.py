"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model whose features are the terms of a text and the
predicted probabilities of all earlier categories.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, xxhash64

from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.llm.arrays import sizes_to_offsets, ranges
from geoloom.llm.expressions import with_struct_fields
from geoloom.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from geoloom.llm.samples import labelled_sample
from geoloom.llm.tasks import map_text_batches
from geoloom.llm.terms import TermStream
from geoloom.llm.text import rebatch
from geoloom.session import limit_arrow_batch_size
from geoloom.storage.scratch import materialize

MAX_EXAMPLES = 30_000
PASSAGE_TOKENS = 400

# Minimum chi-square statistic for a term to be selected as a feature.
_CHI_SQUARE_THRESHOLD = 20.0
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain with per-category weights for ``terms``, intercept and earlier categories."""

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: tuple[np.ndarray, ...]

    def predict(
        self, texts: pa.Array, passage_tokens: int = PASSAGE_TOKENS
    ) -> np.ndarray:
        """Return each category's maximum probability over each full text and its passages."""
        stream = TermStream(texts, self.terms)
        passage_counts = np.maximum(1, -(-stream.lengths // passage_tokens))
        passage_indices = ranges(np.zeros_like(passage_counts), passage_counts)
        passage_lengths = (
            np.repeat(stream.lengths, passage_counts) + passage_indices
        ) // np.repeat(passage_counts, passage_counts)
        passage_probs = self._probabilities(stream.matrix(passage_lengths))
        max_probs = np.maximum.reduceat(
            passage_probs, sizes_to_offsets(passage_counts)[:-1], axis=1
        )
        return np.maximum(max_probs, self._probabilities(stream.matrix()))

    def _probabilities(self, matrix: SparseMatrix) -> np.ndarray:
        inputs = [np.ones(matrix.shape[0])]
        for weights in self.weights:
            inputs.append(_predict_probabilities(matrix, np.transpose(inputs), weights))
        return np.array(inputs[1:])


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 5,
    penalty: float = 0.01,
    max_examples: int = MAX_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> ClassifierChain:
    """Fit one model for each 0/1 column of ``labels`` listed in ``categories``, in that order.

    Spark counts terms in at most ``max_examples`` labelled documents and selects those associated
    with a category; only these features are collected to the driver. Later models train on the
    out-of-fold probabilities of earlier ones, so they do not overestimate their accuracy on unseen
    text. Duplicate texts are assigned to the same fold.

    A null label excludes the row from that category's model. A category without positive examples
    is never predicted.
    """
    if folds < 2:
        raise ValueError("out-of-fold predictions need two folds or more")
    limit_arrow_batch_size(documents.sparkSession)
    examples = materialize(
        labelled_sample(documents, labels, categories, max_examples, seed)
    )
    examples = examples.select(
        "doc_id",
        "text",
        pmod(xxhash64(lit(seed), "text"), folds).alias("fold"),
        array(*(coalesce(name, lit(-1)) for name in categories)).alias("labels"),
    )
    terms = _select_significant_terms(examples, len(categories))
    features = map_text_batches(
        examples,
        partial(_extract_term_features, terms),
        "array<struct<term: int, value: float>>",
        "text",
    )
    training_data = examples.select("doc_id", "fold", "labels", features.alias("cells"))
    matrix, targets, fold_ids = _build_training_set(
        training_data.toArrow(), len(terms), len(categories)
    )
    pa.default_memory_pool().release_unused()
    weights, _ = fit_chain_models(matrix, targets, fold_ids, penalty)
    return ClassifierChain(tuple(categories), terms, weights)


def classify(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``<category>_probability`` columns and ``<category>`` flags, true above ``threshold``.

    Each text is scored both in full and per passage, and the maximum probability is used so that a
    short toxic passage is not diluted by a long, otherwise clean text.

    Rows are scored independently, without a shuffle, so duplicates are preserved and null ids are
    allowed. A null text is treated as empty, and a text without terms gets the baseline prediction
    from the intercepts. Output columns overwrite those of the same name; all others pass through.
    """
    column_names = [f"{category}_probability" for category in chain.categories]

    def predict(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(chain.predict(texts)), column_names)

    schema = ", ".join(f"`{name}` double" for name in column_names)
    probabilities = map_text_batches(
        documents, predict, schema, "text", slice_bytes=_SLICE_BYTES
    )
    predictions = {
        category: col(name) > threshold
        for category, name in zip(chain.categories, column_names)
    }
    return with_struct_fields(documents, probabilities).withColumns(predictions)


def fit_chain_models(
    matrix: SparseMatrix, labels: np.ndarray, fold_ids: np.ndarray, penalty: float
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Fit one model per column of ``labels`` (1, 0, or -1 for unknown).

    Returns the weights of each model and the last model's non-term features: an intercept column
    and the out-of-fold probabilities of the earlier models.
    """
    inputs, weights = np.ones((len(labels), 1)), []
    for target in labels.T:
        fit = partial(_fit_binary_classifier, matrix, inputs, target > 0, penalty)
        weights.append(fit(target >= 0))
        if len(weights) < labels.shape[1]:
            oof_probs = np.zeros(len(labels))
            for holdout in (fold_ids == fold for fold in np.unique(fold_ids)):
                oof_probs[holdout] = _predict_probabilities(
                    matrix, inputs, fit((target >= 0) & ~holdout)
                )[holdout]
            inputs = np.column_stack([inputs, oof_probs])
    return tuple(weights), inputs


def _build_training_set(
    table: pa.Table, term_count: int, category_count: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Return the sparse matrix (12 bytes per entry), labels and fold ids, sorted by ``doc_id``."""
    table = table.sort_by("doc_id")
    features = table["cells"].combine_chunks()
    row_indices = np.repeat(
        np.arange(len(table), dtype=np.int32), features.value_lengths().to_numpy()
    )
    column_indices, values = (
        field.to_numpy() for field in features.flatten().flatten()
    )
    labels = _to_label_matrix(table["labels"].combine_chunks(), category_count)
    matrix = SparseMatrix(row_indices, column_indices, values, (len(table), term_count))
    return matrix, labels, table["fold"].to_numpy()


def _to_label_matrix(labels: pa.ListArray, category_count: int) -> np.ndarray:
    return labels.flatten().to_numpy().reshape(-1, category_count)


def _extract_term_features(terms: np.ndarray, texts: pa.Array) -> pa.Array:
    matrix = TermStream(texts, terms).matrix()
    fields = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
    offsets = sizes_to_offsets(np.bincount(matrix.rows, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["term", "value"])
    )


def _signed_chi_square(hits, misses, positives, negatives):
    """Compute a term's chi-square statistic, signed by the direction of the association.

    ``hits`` and ``misses`` count the positive and negative examples that contain the term. The
    counts may be NumPy arrays or Spark columns.
    """
    determinant = hits * negatives - misses * positives
    doc_freq = hits + misses
    total = positives + negatives
    magnitude = (determinant**2) ** 0.5
    return (
        total
        * determinant
        * magnitude
        / (doc_freq * (total - doc_freq) * positives * negatives + 1)
    )


def _select_significant_terms(examples: DataFrame, category_count: int) -> np.ndarray:
    """Return the terms that are significantly associated with at least one category."""
    groups = [
        (category, label) for category in range(category_count) for label in (1, 0)
    ]
    count_columns = [f"count_{category}_{label}" for category, label in groups]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _SLICE_BYTES):
            stream = TermStream(batch["text"])
            matrix, terms = stream.matrix(), stream.terms
            labels = np.sign(_to_label_matrix(batch["labels"], category_count))[
                matrix.rows
            ]
            term_indices = (
                matrix.columns[labels[:, category] == label]
                for category, label in groups
            )
            counts = (
                np.bincount(indices, minlength=len(terms)) for indices in term_indices
            )
            yield pa.record_batch([terms, *counts], ["term", *count_columns])

    class_sizes = examples.selectExpr(
        *(
            f"double(count_if(sign(labels[{category}]) = {label}))"
            for category, label in groups
        )
    ).first()
    term_counts = examples.mapInArrow(
        count_terms, ", ".join(f"{n} bigint" for n in ["term", *count_columns])
    )
    sums = [F.sum(name).cast("double") for name in count_columns]
    scores = map(
        _signed_chi_square, sums[::2], sums[1::2], class_sizes[::2], class_sizes[1::2]
    )
    term_scores = term_counts.groupBy("term").agg(array(*scores).alias("scores"))
    # Use a lower threshold here, because each fold runs its own feature selection on these terms.
    candidates = term_scores.filter(
        f"array_max(scores) >= {_CHI_SQUARE_THRESHOLD / 2}"
    ).select("term")
    return np.sort(candidates.toArrow()["term"].to_numpy())


def _predict_probabilities(
    matrix: SparseMatrix, inputs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    term_weights, input_weights = np.split(weights, [matrix.shape[1]])
    return sigmoid(matrix.times(term_weights) + inputs @ input_weights)


def _fit_binary_classifier(
    matrix: SparseMatrix,
    inputs: np.ndarray,
    positive: np.ndarray,
    penalty: float,
    used: np.ndarray,
) -> np.ndarray:
    """Fit one model on the ``used`` rows. Terms are scaled by their log-count ratio in those rows
    (Wang and Manning, 2012), so that a rare but predictive term can receive a large weight.
    """
    presence = matrix._replace(values=np.broadcast_to(1.0, len(matrix.values)))
    hits = presence.column_sums(used & positive)
    misses = presence.column_sums(used & ~positive)
    positives = float((used & positive).sum())
    negatives = float((used & ~positive).sum())
    log_ratios = np.log(
        (hits + 0.5) / (positives + 1) * (negatives + 1) / (misses + 0.5)
    )
    is_significant = (
        _signed_chi_square(hits, misses, positives, negatives) >= _CHI_SQUARE_THRESHOLD
    )
    scales = np.where(is_significant, log_ratios, 0)
    weights = fit_logistic(
        matrix.scaled(scales).with_columns(inputs), positive, used, penalty
    )
    return np.append(scales, np.ones(inputs.shape[1])) * weights
