"""Hash MinHash signatures into LSH band buckets and split the buckets into bounded-size tiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from geoloom.functions.expressions import columns
from geoloom.llm import minhash
from geoloom.llm.minhash import SimilarityConfig
from geoloom.operators.joins import look_up
from geoloom.storage.scratch import materialize

# Approximate maximum number of texts and shingles per bucket part.
PART_TEXTS = 1_000
PART_SHINGLES = 500_000


def find_shared_buckets(
    texts: DataFrame, config: SimilarityConfig, part_texts: int
) -> DataFrame:
    """Return one row per text and non-singleton bucket, with the ``load`` the text contributes.

    ``is_crowded`` flags oversized buckets, which do not fit in a single part.
    """
    band_bytes = config.band_size * minhash.SIGNATURE_DTYPE.itemsize
    band_expr = f"explode(sequence(0, {config.bands - 1})) AS band"
    banded_df = texts.selectExpr("*", band_expr).selectExpr(
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "band",
        "doc_id",
        f"least(greatest(shingle_count, {PART_SHINGLES // part_texts}), {PART_SHINGLES}) AS load",
    )
    buckets = (
        banded_df.groupBy("bucket")
        .agg(
            *columns("count(*) AS texts", f"sum(load) > {PART_SHINGLES} AS is_crowded")
        )
        .filter("texts > 1")
    )
    return look_up(banded_df, buckets.drop("texts"), ["bucket"], "inner")


def select_pivots(oversized_df: DataFrame) -> DataFrame:
    """Assign each text a ``pivot``: the most representative text across its oversized buckets.

    Texts are ranked by how many oversized buckets they appear in, since a higher count means a text
    is closer to the content its near duplicates share.
    """
    bucket_counts = oversized_df.groupBy("doc_id").agg(expr("count(*) AS crowds"))
    candidate_expr = expr("max(struct(crowds, doc_id)) AS leader")
    candidates = (
        oversized_df.join(bucket_counts, "doc_id").groupBy("bucket").agg(candidate_expr)
    )
    pivot_expr = expr("max(leader).doc_id AS pivot")
    return (
        look_up(oversized_df, candidates, ["bucket"]).groupBy("doc_id").agg(pivot_expr)
    )


def tile_members(shared: DataFrame, pivots: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return one row per tile and member text, with the text's ``part``. A tile is a pair of parts.

    Texts with the same ``clique`` are not compared within a tile. A dense group would collide in
    nearly every band, so it is tiled once as its own bucket and treated as a clique in all other
    buckets. Otherwise, ``cliques (doc_id, clique)`` identifies texts already known to be connected.

    A regular bucket has a single part. In an oversized bucket, the largest clique (the core) gets
    dedicated parts, which are paired only with non-core parts.
    """
    dense_groups = materialize(_find_dense_groups(shared.filter("is_crowded"), pivots))
    memberships = dense_groups.join(cliques, "doc_id", "full")
    dense_buckets = memberships.filter("crowd IS NOT NULL").selectExpr(
        "xxhash64(crowd) AS bucket",
        "0 AS band",
        "doc_id",
        "load",
        "true AS is_crowded",
        "clique",
    )
    clique_ids = memberships.selectExpr("doc_id", "coalesce(crowd, clique) AS clique")
    labelled_df = materialize(
        shared.join(clique_ids, "doc_id", "left").unionByName(dense_buckets)
    )
    single_part_df = labelled_df.filter("NOT is_crowded").selectExpr(
        "bucket",
        "band",
        "0 AS low_part",
        "0 AS high_part",
        "0 AS part",
        "doc_id",
        "clique",
    )
    members = single_part_df.unionByName(
        _split_into_tiles(labelled_df.filter("is_crowded"))
    )
    return members.withColumn("clique", coalesce("clique", "doc_id"))


def _find_dense_groups(oversized_df: DataFrame, pivots: DataFrame) -> DataFrame:
    """Find pivot groups that produce fewer pairs when compared all-to-all than bucket by bucket.

    Returns each member text with its ``load`` and the group's smallest id as ``crowd``.
    """
    with_pivots = oversized_df.join(pivots, "doc_id")
    members = with_pivots.select("doc_id", "pivot", "load").distinct()
    counts_per_bucket = with_pivots.groupBy("pivot", "bucket").count()
    dense_groups = (
        members.groupBy("pivot")
        .agg(*columns("min(doc_id) AS crowd", "pow(count(*), 2) AS pairs"))
        .join(
            counts_per_bucket.groupBy("pivot").agg(
                expr("sum(pow(count, 2)) AS meetings")
            ),
            "pivot",
        )
        .filter("pairs < meetings")
    )
    return look_up(members, dense_groups, ["pivot"], "inner").select(
        "doc_id", "load", "crowd"
    )


def _split_into_tiles(oversized_df: DataFrame) -> DataFrame:
    layouts = (
        oversized_df.groupBy("bucket", "clique")
        .agg(expr("sum(load) AS load"))
        .groupBy("bucket")
        .agg(
            *columns(
                "sum(load) AS load",
                "max(nvl2(clique, struct(load, clique), NULL)) AS core",
            )
        )
        .selectExpr(
            "bucket",
            "core.clique AS core",
            f"int(ceil(coalesce(core.load, 0) / {PART_SHINGLES})) AS core_parts",
            f"int(ceil((load - coalesce(core.load, 0)) / {PART_SHINGLES})) AS loose_parts",
        )
        .filter("loose_parts > 0")
    )
    doc_hash = "xxhash64(doc_id)"
    part = f"if(clique = core, loose_parts + pmod({doc_hash}, core_parts), pmod({doc_hash}, loose_parts))"
    paired_parts = "sequence(0, loose_parts + if(clique = core, 0, core_parts) - 1)"
    return (
        look_up(oversized_df, layouts, ["bucket"], "inner")
        .selectExpr("*", f"int({part}) AS part", f"explode({paired_parts}) AS other")
        .selectExpr(
            "bucket",
            "band",
            "least(part, other) AS low_part",
            "greatest(part, other) AS high_part",
            "part",
            "doc_id",
            "clique",
        )
    )
