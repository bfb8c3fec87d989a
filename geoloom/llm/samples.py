"""Deterministic, size-limited samples for training small classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from geoloom.functions.sampling import random_fraction
from geoloom.llm.expressions import sanitise_utf8


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest seeded random values derived from ``key``.

    Rows well above the expected cutoff are filtered out first, so the final top-k step does not
    have to merge ``max_rows`` rows from every task.
    """
    random_value = expr(random_fraction([key], "sample", seed))
    candidates = df.filter(random_value < (2 * max_rows + 100) / max(1, df.count()))
    return candidates.orderBy(random_value, key).limit(max_rows)


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``doc_id``, ``text`` and 0/1 ``label_cols``.

    Label rows with a null id or all-null labels are ignored. Duplicate ids are merged into one row
    by taking the maximum of each label and of the text.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL").dropna(
        how="all", subset=list(label_cols)
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        *(F.max(col(c).cast("int")).alias(c) for c in label_cols)
    )
    sampled_labels = broadcast(bounded_sample(deduped_labels, "doc_id", max_rows, seed))
    examples = documents.select("doc_id", sanitise_utf8("text")).join(
        sampled_labels, "doc_id"
    )
    return examples.groupBy("doc_id", *label_cols).agg(F.max("text").alias("text"))
