"""Token alignment between two tokenizers over a corpus, for cross-tokenizer distillation.

Tokenizer A is a byte-level ``tokenizers`` file and B is a SentencePiece model. Neither adds special
tokens, and special-token strings in the input are treated as plain text. Two tokens are *linked* if
their byte spans overlap. An id pair is counted once per document in which it is linked.

The first pass computes partial pair counts, which :mod:`geoloom.llm.pair_counts` aggregates. The
second pass realigns the documents and looks up their pairs, so neither text nor tokens are ever
shuffled or stored.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from geoloom.llm.arrays import sizes_to_offsets, row_sums
from geoloom.llm.expressions import sanitise_utf8, with_struct_fields
from geoloom.llm.pair_counts import PAIRS_PER_SLICE, count_pairs
from geoloom.llm.tasks import map_text_batches, cache_per_worker
from geoloom.llm.text import rebatch
from geoloom.llm.token_aligner import Alignments, TokenAligner
from geoloom.operators.versions import union_all
from geoloom.session import limit_arrow_batch_size
from geoloom.storage.scratch import materialize, materialize_as_parquet

_SLICE_BYTES = 2 << 20
_PAIR_COUNTS_PER_FLUSH = 2_000_000

_SIZE_FIELDS = ("n_a", "n_b", "n_groups", "n_links")
_SUM_FIELDS = ("n_best", "count_sum")
_ALIGNMENT_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in (*_SIZE_FIELDS, *_SUM_FIELDS)), "groups string"]
)

type _Aligner = Callable[[], TokenAligner]


def align_tokens(
    documents: DataFrame,
    a_path: str | Path,
    b_path: str | Path,
    *,
    pairs_per_slice: int = PAIRS_PER_SLICE,
) -> DataFrame:
    """Add the token alignment of each full ``text`` and corpus-wide frequency stats for its links.

    ``groups`` lists both tokenizers' ids as ``a1,a2|b1;a3|b2,b3``, split at shared token
    boundaries. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are the token, group and link counts.
    ``count_sum`` is the sum of the pair counts over all links, and ``n_best`` is the number of
    links whose pair is the most frequent for its A id, including ties.

    Text that is null, empty or does not round-trip byte for byte through both tokenizers gets empty
    ``groups`` and zero counts. Duplicate rows count as separate documents. Existing columns with
    the same names are overwritten. With more than ``pairs_per_slice`` distinct pairs, the second
    pass runs once per slice of pairs, with the same result.
    """
    spark = documents.sparkSession
    aligner = _make_worker_aligner(spark, a_path, b_path)
    df = documents
    sums = [lit(0)] * len(_SUM_FIELDS)
    for slice_index, counts in enumerate(
        count_pairs(_materialize_pair_counts(documents, aligner), pairs_per_slice)
    ):
        if slice_index:
            df = materialize(df.drop("groups"))
            sums = map(col, _SUM_FIELDS)
        kernel = partial(
            _compute_alignment_stats, aligner, spark.sparkContext.broadcast(counts)
        )
        fields = map_text_batches(
            df, kernel, _ALIGNMENT_SCHEMA, "text", *sums, slice_bytes=_SLICE_BYTES
        )
        df = with_struct_fields(df, fields)
    return df


def build_token_mapping(
    documents: DataFrame, a_path: str | Path, b_path: str | Path
) -> DataFrame:
    """Build the id mapping table, with one row per linked ``a_id`` and ``b_id``. ``documents`` is
    the document frequency, and ``is_best`` flags each A id's most frequent pair, including ties.
    """
    spark = documents.sparkSession
    slices = count_pairs(
        _materialize_pair_counts(documents, _make_worker_aligner(spark, a_path, b_path))
    )
    return union_all(
        materialize(spark.createDataFrame(counts.to_table())) for counts in slices
    )


def _make_worker_aligner(
    spark: SparkSession, a_path: str | Path, b_path: str | Path
) -> _Aligner:
    tokenizer_json = Path(a_path).read_text("utf-8")
    sp_model = Path(b_path).read_bytes()
    return cache_per_worker(spark, TokenAligner, tokenizer_json, sp_model)


def _materialize_pair_counts(documents: DataFrame, aligner: _Aligner) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(sanitise_utf8("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_partition_pairs, aligner), "pair bigint, count bigint"
    )
    return materialize_as_parquet(partial_counts, "pairs")


def _count_partition_pairs(
    aligner: _Aligner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in rebatch(batches, _SLICE_BYTES):
        buffer.append(_count_documents_per_pair(aligner().align(batch["text"])))
        if sum(len(pairs) for pairs, _ in buffer) >= _PAIR_COUNTS_PER_FLUSH:
            yield _merge_pair_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_pair_counts(buffer)


def _count_documents_per_pair(alignments: Alignments) -> tuple[np.ndarray, np.ndarray]:
    """Return the linked pairs and the document frequency of each."""
    (pairs, links), sizes = alignments.links(), alignments.totals("n_links")
    doc_pair_keys = np.sort(
        np.repeat(np.arange(len(sizes)) * len(pairs), sizes) + links
    )
    distinct_keys = doc_pair_keys[np.diff(doc_pair_keys, prepend=-1) > 0]
    counts = np.bincount(distinct_keys % max(len(pairs), 1), minlength=len(pairs))
    return pairs[counts > 0], counts[counts > 0]


def _merge_pair_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    pairs, counts = map(np.concatenate, zip(*partial_counts))
    encoded = pa.array(pairs).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), counts)
    return pa.record_batch({"pair": encoded.dictionary, "count": totals}).sort_by(
        "pair"
    )


def _compute_alignment_stats(
    aligner: _Aligner,
    pair_counts: Broadcast,
    texts: pa.Array,
    n_best: pa.Array,
    total: pa.Array,
) -> pa.Array:
    alignments = aligner().align(texts)
    pairs, links = alignments.links()
    counts, is_best = pair_counts.value.look_up(pairs)
    fields = {name: alignments.totals(name) for name in _SIZE_FIELDS}
    offsets = sizes_to_offsets(fields["n_links"])
    fields["n_best"] = n_best.to_numpy() + row_sums(is_best[links], offsets)
    fields["count_sum"] = total.to_numpy() + row_sums(counts[links], offsets)
    fields["groups"] = alignments.groups().cast(pa.string())
    return pa.record_batch(fields).to_struct_array()
