"""Main-text extraction from HTML by minimum-cut labelling of a page's blocks.

A logistic classifier scores each block on its text and markup features. The log-odds of being
content alone determine the block's source or sink capacity. Edges between adjacent blocks and
between DOM siblings penalise labelling them differently. Blocks on the source side of the cut are
the content.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, posexplode, xxhash64

from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.llm.logistic import fit_logistic, to_sparse
from geoloom.llm.min_cut import find_source_side
from geoloom.llm.page_blocks import (
    HEADINGS,
    Block,
    Element,
    Page,
    parse_page,
    replace_semantic_tags,
)
from geoloom.llm.samples import bounded_sample
from geoloom.llm.story import score_markup
from geoloom.llm.tasks import map_text_batches

# Feature weights before training, in the order produced by ``_extract_block_features``.
PRIOR_WEIGHTS = {
    "constant": -5.5,
    "length": 2.5,
    "link_share": -4.0,
    "ends_sentence": 0.5,
    "paragraph": 0.5,
    "heading": 0.5,
    "in_story": 6.0,
    "in_article": 4.0,
    "leads_story": 10.0,
    "furniture_tag": -15.0,
    "furniture_name": -13.0,
    "furniture_anchor": -1.0,
    "furniture_announcement": -15.0,
}

# Penalty, in log-odds, for giving neighbouring blocks different labels.
SMOOTHNESS = 0.8

_CAPACITY_UNITS = 100
_FARTHEST = 8
_PRIOR_STRENGTH = 500.0
# Word count at which the length feature, which rises from 0 towards 1, equals 0.5.
_HALF_LENGTH = 20


def fit_block_weights(
    pages: DataFrame,
    *,
    max_pages: int = 500,
    max_blocks: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> dict[str, float]:
    """Train the block classifier on pages with semantic tags, for use on pages without them.

    Tags such as ``article`` provide the labels and are masked during feature extraction. Training
    uses at most ``max_blocks`` blocks from at most ``max_pages`` of ``pages (page_id, html)``. If no
    page has such tags, the prior weights are returned.
    """
    sampled_ids = bounded_sample(pages.select("page_id"), "page_id", max_pages, seed)
    sample = pages.select("page_id", "html").join(
        broadcast(sampled_ids), "page_id", "left_semi"
    )
    labelled = map_text_batches(
        sample, _extract_labelled_blocks, "array<array<double>>", "html"
    )
    blocks = sample.select("page_id", posexplode(labelled).alias("block_no", "example"))
    randomised_blocks = blocks.orderBy(
        xxhash64(lit(seed), "page_id", "block_no"), "example"
    )
    rows = [row.example for row in randomised_blocks.limit(max_blocks).collect()]
    examples = np.array(rows).reshape(-1, len(PRIOR_WEIGHTS) + 1)
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    sample_weights = np.ones(len(examples))
    weights = fit_logistic(
        to_sparse(examples[:, :-1]),
        examples[:, -1],
        sample_weights,
        _PRIOR_STRENGTH,
        prior,
    )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = PRIOR_WEIGHTS,
    smoothness: float = SMOOTHNESS,
) -> DataFrame:
    """Add or replace ``text`` with the space-joined content blocks of each full ``html`` document.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are removed. Null or empty HTML, or a page without content, gives empty text; malformed
    markup is parsed on a best-effort basis. Rows are processed independently, without a shuffle, so
    duplicates are preserved and all other columns pass through.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        htmls = documents.fill_null("").to_pylist()
        return pa.array(
            [main_text(html, weights, smoothness) for html in htmls], pa.string()
        )

    return pages.withColumn(
        "text", map_text_batches(pages, extract_batch, "string", "html")
    )


def main_text(
    html: str,
    weights: Mapping[str, float] = PRIOR_WEIGHTS,
    smoothness: float = SMOOTHNESS,
) -> str:
    """Extract the main text of a single HTML page."""
    page = parse_page(html)
    coefficients = [weights[name] for name in PRIOR_WEIGHTS]
    blocks = page.blocks
    capacities = [
        round(_CAPACITY_UNITS * math.sumprod(coefficients, row))
        for row in _extract_block_features(page)
    ]
    edge_scale = _CAPACITY_UNITS * smoothness
    edges = (
        (a, b, round(edge_scale * affinity))
        for a, b, affinity in _find_adjacent_blocks(blocks)
    )
    return " ".join(
        block.text for block in compress(blocks, find_source_side(capacities, edges))
    )


def _extract_block_features(page: Page) -> Iterator[tuple[float, ...]]:
    for block, (*content_features, boilerplate_features) in zip(
        page.blocks, score_markup(page)
    ):
        word_count = 1 + block.text.count(" ")
        yield (
            1.0,
            word_count / (word_count + _HALF_LENGTH),
            block.link_share,
            float(block.ends_sentence),
            float(block.box.tag in ("p", "pre", "blockquote")),
            float(block.box.tag in HEADINGS),
            *content_features,
            *boilerplate_features,
        )


def _find_adjacent_blocks(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges between blocks that are consecutive on the page or among siblings."""
    for index, (block, next_block) in enumerate(pairwise(blocks)):
        yield index, index + 1, 2 / max(2, _tree_distance(block.box, next_block.box))
    last_child = {}
    for index, block in enumerate(blocks):
        if block.box.parent in last_child:
            yield last_child[block.box.parent], index, 1.0
        last_child[block.box.parent] = index


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _FARTHEST:
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
        distance += 1
    return distance


def _extract_labelled_blocks(documents: pa.Array) -> pa.Array:
    """Return, per page, the features followed by the 0/1 label of each block labelled by its tags."""
    examples = []
    for html in documents.fill_null("").to_pylist():
        labels = _infer_labels_from_tags(parse_page(html))
        masked_page = parse_page(replace_semantic_tags(html))
        rows = (
            zip(_extract_block_features(masked_page), labels)
            if len(labels) == len(masked_page.blocks)
            else ()
        )
        examples.append(
            [(*features, label) for features, label in rows if label is not None]
        )
    return pa.array(examples, pa.list_(pa.list_(pa.float64())))


def _infer_labels_from_tags(page: Page) -> list[float | None]:
    """Label the blocks of a page that has exactly one ``article`` element.

    The label is 1 inside the article, 0 outside it or in boilerplate tags, and None if ambiguous.
    """
    if sum(element.tag == "article" for element in page.elements) != 1:
        return []
    labels = {None: 0.0}
    for element in page.elements:
        label = 1.0 if element.tag == "article" else labels[element.parent]
        is_ambiguous = label and any(element.furniture)
        labels[element] = (
            0.0 if element.furniture.tag else None if is_ambiguous else label
        )
    return [labels[block.box] for block in page.blocks]
