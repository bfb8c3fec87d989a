"""SentencePiece encoding with seeded sampling, and lossless decoding."""

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8

from geoloom.functions.sampling import DEFAULT_SEED, random_rank
from geoloom.llm.expressions import with_struct_fields
from geoloom.llm.groups import with_copy_number
from geoloom.llm.piece_lattice import PieceLattice
from geoloom.llm.tasks import map_text_batches, cache_per_worker
from geoloom.session import limit_arrow_batch_size


def sample_pieces(
    documents: DataFrame,
    model_file: str | Path,
    *,
    key: Sequence[str] = ("doc_id",),
    alpha: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a sampled segmentation of each row's full ``text``, without a shuffle.

    Adds ``piece_ids``, ``n_pieces`` and ``lossless`` (whether decoding restores the text).
    Segmentations are sampled in proportion to ``probability ** alpha``, so 0 samples uniformly and
    a large value nearly always gives the most probable one. The sample depends only on the text,
    the ``key`` columns and ``seed``, so use a different seed for each epoch.

    Null text gives null ids and 0 pieces; empty text gives an empty array. Null keys are valid,
    and duplicate rows get the same ids. Added columns replace existing columns of the same name.
    """
    get_lattice = cache_per_worker(
        documents.sparkSession, PieceLattice, Path(model_file).read_bytes(), alpha
    )

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = get_lattice().sample(texts, seeds.to_numpy())
        counts = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
        lossless = pc.equal(
            get_lattice().decode(ids), texts.cast(pa.binary())
        ).fill_null(True)
        return pa.StructArray.from_arrays(
            [ids, counts, lossless], ["piece_ids", "n_pieces", "lossless"]
        )

    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    row_seed = expr(random_rank(key, "pieces", seed))
    return with_struct_fields(
        documents, map_text_batches(documents, encode, schema, "text", row_seed)
    )


def sample_each_copy(
    documents: DataFrame, model_file: str | Path, **options
) -> DataFrame:
    """Like :func:`sample_pieces`, but sample each copy of a duplicate row independently.

    Sampling is seeded by ``doc_id`` and the copy number, so a document upsampled in a mix gets
    varied segmentations while reruns stay deterministic.
    """
    copies = with_copy_number(documents, "doc_id").select("*", "row.doc_id", "row.text")
    sampled = sample_pieces(copies, model_file, key=("doc_id", "copy_no"), **options)
    added_columns = ("piece_ids", "n_pieces", "lossless")
    passthrough_columns = (
        name for name in documents.columns if name.lower() not in added_columns
    )
    return sampled.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *added_columns
    )


def decode_pieces(
    df: DataFrame, model_file: str | Path, output_column: str = "text"
) -> DataFrame:
    """Decode ``piece_ids`` into ``output_column``, replacing it if present. Null decodes to null.

    Byte pieces that form invalid UTF-8 become U+FFFD. An out-of-vocabulary id raises an error.
    """
    limit_arrow_batch_size(df.sparkSession)
    get_lattice = cache_per_worker(
        df.sparkSession, PieceLattice, Path(model_file).read_bytes(), 1.0
    )

    def decode(ids: pa.Array) -> pa.Array:
        return get_lattice().decode(ids)

    decoded = arrow_udf(decode, "binary")("piece_ids")
    return df.withColumn(output_column, make_valid_utf8(decoded.cast("string")))
