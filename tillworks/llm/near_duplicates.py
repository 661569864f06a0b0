"""Cluster near-duplicate documents by their bags (multisets) of word shingles.

Two documents share an edge if their weighted Jaccard similarity reaches a threshold, and clusters
are the connected components. LSH banding of BagMinHash signatures groups candidates into buckets,
and every edge is verified on the full bags. Buckets are never capped or expanded into all pairs:

1. Documents with identical bags are collapsed into one node.
2. Each bucket's members are compared with its most central member, the pivot. This resolves a group
   of near-duplicates of any size in linear time.
3. In buckets that still span several clusters, members with too many unique shingles are pruned.
   This eliminates documents that only share a passage.
4. The few remaining members outside the bucket's largest cluster are compared with all the others,
   in tiles of bounded size. Only edges that merge two clusters are emitted.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.arrays import sizes_to_offsets
from tillworks.llm.bag_minhash import (
    compute_minhash_signatures,
    compute_band_keys,
    build_shingle_bags,
)
from tillworks.llm.frames import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    select_keyed_texts,
    document_key_columns,
    make_text_udf,
    get_temp_column_name,
    enrich_with_lookup,
    with_struct_fields,
    workspace,
)
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import splittable_join
from tillworks.sources.scratch import materialize

# A tile compares two blocks of about this many shingles each.
BLOCK_SHINGLES = 100_000

# Signatures use far more memory than their texts and are fastest to compute within the CPU cache.
_SIGNATURE_CHUNK_BYTES = 256 << 10


def _compute_lsh_keys(
    shingle_words: int, bands: int, band_size: int, texts: pa.Array
) -> pa.Array:
    bags = build_shingle_bags(texts, shingle_words)
    keys = compute_band_keys(compute_minhash_signatures(bags, bands * band_size), bands)
    fingerprints = [
        xxhash.xxh3_128_digest(bags.elements[start:end])
        for start, end in pairwise(bags.bounds)
    ]
    buckets = pa.ListArray.from_arrays(np.arange(len(keys) + 1) * bands, keys.ravel())
    return pa.StructArray.from_arrays(
        [fingerprints, np.diff(bags.bounds), buckets],
        ["fingerprint", "size", "buckets"],
    )


def _compute_shingle_sets(shingle_words: int, texts: pa.Array) -> pa.Array:
    bags = build_shingle_bags(texts, shingle_words)
    return pa.ListArray.from_arrays(bags.bounds, bags.as_sets().view(np.int64))


def _jaccard_similarity(overlap: Column, size: Column, other_size: Column) -> Column:
    return overlap / (size + other_size - overlap)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, with the bucket's `pivot` and `pivot_size`.

    The pivot is the member whose buckets have the largest total size. Its own row is excluded.
    """
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().where("count > 1")
    members = materialize(splittable_join(members, shared_buckets, "bucket"))
    centrality = members.groupBy("node").agg(F.sum("count").alias("company"))
    pivots = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node", "size")).alias("best"))
        .selectExpr("bucket", "best.node AS pivot", "best.size AS pivot_size")
    )
    return splittable_join(members.drop("count"), pivots, "bucket").where(
        "node != pivot"
    )


def _find_pivot_edges(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    sizes = F.col("size"), F.col("pivot_size")
    pairs = members.where(
        _jaccard_similarity(F.least(*sizes), *sizes) >= threshold
    ).drop("bucket")
    pairs = splittable_join(pairs.distinct(), bags.toDF("pivot", "pivot_bag"), "pivot")
    overlap = F.size(F.array_intersect("bag", "pivot_bag"))
    verified = pairs.join(bags, "node").where(
        _jaccard_similarity(overlap, *sizes) >= threshold
    )
    return verified.select("node", "pivot")


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the connected component `label` of each `node`. Isolated nodes use their own id."""
    joined = splittable_join(rows, components.toDF("node", "label"), "node", "left")
    return joined.withColumn("label", F.coalesce("label", "node"))


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters.

    Buckets with the same largest cluster form one comparison group, keyed by that cluster's label
    in the `arena` column.
    """
    members = _with_component_labels(
        members.select("bucket", "node", "size"), components
    )
    clusters_by_bucket = members.groupBy("bucket", "label").count().groupBy("bucket")
    largest_cluster = F.max(F.struct("count", "label"))["label"].alias("arena")
    unresolved = clusters_by_bucket.agg(
        largest_cluster, F.count("*").alias("classes")
    ).where("classes > 1")
    candidates = splittable_join(members, unresolved, "bucket")
    return candidates.select("arena", "node", "label", "size").distinct()


def _prune_candidates(seats: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Keep the candidates in `seats` whose similarity upper bound reaches the threshold.

    The bound assumes that one other node contains every shingle shared with any other candidate.
    """
    shingles = bags.join(seats, "node", "left_semi").selectExpr(
        "node", "explode(bag) AS shingle"
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unique_counts = (
        frequencies.where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    min_sizes = seats.groupBy("arena").agg(F.min("size").alias("smallest"))
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    upper_bound = _jaccard_similarity(
        max_overlap, F.col("size"), F.greatest("smallest", max_overlap)
    )
    with_stats = splittable_join(
        seats.join(unique_counts, "node", "left"), min_sizes, "arena"
    )
    return with_stats.where(upper_bound >= threshold).select(*seats.columns)


def _find_tile_edges(threshold: float, tile: pa.Table) -> pa.Table:
    """Compare all pairs of bags across a tile's two blocks and return the edges that merge clusters."""
    labels, sizes, block = (
        tile[name].to_numpy() for name in ("label", "size", "block")
    )
    shingles = tile["bag"].combine_chunks().flatten().dictionary_encode()
    codes = shingles.indices.to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    in_second = block == tile["second"].to_numpy()
    second_rows = np.flatnonzero(in_second)
    second_codes = codes[np.repeat(in_second, sizes)]
    second_starts = sizes_to_offsets(sizes[second_rows])[:-1]
    shingle_mask = np.zeros(len(shingles.dictionary), np.int32)
    merged_labels = labels.copy()
    edges = []
    for row in np.flatnonzero(block == tile["first"].to_numpy()):
        if (merged_labels[second_rows] == merged_labels[row]).all():
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        shingle_mask[row_codes] = 1
        overlaps = np.add.reduceat(shingle_mask[second_codes], second_starts)
        shingle_mask[row_codes] = 0
        matches = second_rows[
            _jaccard_similarity(overlaps, sizes[row], sizes[second_rows]) >= threshold
        ]
        labels_to_merge = np.setdiff1d(merged_labels[matches], merged_labels[row])
        edges += [
            {"node": merged_labels[row], "other": other} for other in labels_to_merge
        ]
        merged_labels[np.isin(merged_labels, labels_to_merge)] = merged_labels[row]
    return pa.Table.from_pylist(
        edges, pa.schema({"node": pa.int64(), "other": pa.int64()})
    )


def _remaining_links(
    seats: DataFrame, bags: DataFrame, threshold: float, block_shingles: int
) -> DataFrame:
    """Find the remaining edges between clusters of the candidates in `seats`.

    In each comparison group (`arena`), the minority nodes, those outside the largest cluster, are
    compared with all nodes. Minority blocks are numbered from 0 to `up - 1`, and the largest
    cluster's blocks from -1 to `-down`.
    """
    is_minority = F.col("label") != F.col("arena")
    capped_size = F.least("size", F.lit(block_shingles))

    def count_blocks(condition: Column, name: str) -> Column:
        return F.ceil(
            F.sum(capped_size * condition.cast("int")) / block_shingles
        ).alias(name)

    block_counts = seats.groupBy("arena").agg(
        count_blocks(is_minority, "up"), count_blocks(~is_minority, "down")
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_minority, F.pmod(node_hash, "up")).otherwise(
        -1 - F.pmod(node_hash, "down")
    )
    paired_blocks = F.sequence(
        F.when(is_minority, -F.col("down")).otherwise(0), F.col("up") - 1
    )
    tiles = (
        splittable_join(seats, block_counts.where("up > 0"), "arena")
        .join(bags, "node")
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("partner"))
        .selectExpr(
            "arena",
            "greatest(block, partner) AS first",
            "least(block, partner) AS second",
            "block",
            "label",
            "size",
            "bag",
        )
    )
    return tiles.groupBy("arena", "first", "second").applyInArrow(
        lambda tile: _find_tile_edges(threshold, tile), "node long, other long"
    )


def _find_duplicate_components(
    texts: DataFrame,
    nodes: DataFrame,
    threshold: float,
    shingle_words: int,
    block_shingles: int,
) -> DataFrame:
    """Map each node that has an edge to the smallest node id in its connected component."""
    members = materialize(_find_candidate_buckets(nodes))
    candidate_nodes = members.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_keys = nodes.select("node", *DOCUMENT_KEY).join(candidate_nodes, "node")
    shingle_udf = make_text_udf(
        partial(_compute_shingle_sets, shingle_words), "array<long>"
    )
    bags = materialize(
        splittable_join(texts, candidate_keys, DOCUMENT_KEY)
        .dropDuplicates(["node"])
        .select("node", shingle_udf("text").alias("bag"))
    )
    components = connected_components(_find_pivot_edges(members, bags, threshold))
    unresolved = materialize(_find_unresolved_buckets(members, components))
    if not unresolved.isEmpty():
        unresolved = materialize(_prune_candidates(unresolved, bags, threshold))
        edges = materialize(
            _remaining_links(unresolved, bags, threshold, block_shingles)
        )
        if not edges.isEmpty():
            return connected_components(components.union(edges))
    return components


def find_duplicate_clusters(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 4,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Map each distinct document key to `first`, the smallest document key in its cluster.

    A pair with similarity s shares a bucket with probability 1 - (1 - s^band_size)^bands; the
    defaults miss one pair in twenty million at 0.8. `block_shingles` only bounds per-task memory.

    Words are compared exactly, and shingles are weighted by frequency. A text with fewer than
    `shingle_words` words matches only texts with the same words. Null and blank texts form one
    cluster.
    """
    texts = select_keyed_texts(docs)
    lsh_udf = make_text_udf(
        partial(_compute_lsh_keys, shingle_words, bands, band_size),
        "fingerprint binary, size long, buckets array<long>",
        _SIGNATURE_CHUNK_BYTES,
    )
    with workspace(docs.sparkSession) as materialize_result:
        hashed_docs = materialize(
            with_struct_fields(texts, lsh_udf("text")).drop("text")
        )
        representative = F.min(F.struct(*DOCUMENT_KEY, "size", "buckets")).alias(
            "earliest"
        )
        nodes = materialize(
            hashed_docs.groupBy("fingerprint")
            .agg(representative)
            .select(
                "fingerprint",
                "earliest.*",
                F.monotonically_increasing_id().alias("node"),
            )
        )
        components = _find_duplicate_components(
            texts, nodes, threshold, shingle_words, block_shingles
        )
        labelled = _with_component_labels(
            nodes.select("node", "fingerprint", *DOCUMENT_KEY), components
        )
        canonical_keys = labelled.groupBy("label").agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("first")
        )
        clusters = splittable_join(
            labelled.select("fingerprint", "label"), canonical_keys, "label"
        )
        distinct_docs = hashed_docs.select(*DOCUMENT_KEY, "fingerprint").distinct()
        return materialize_result(
            splittable_join(distinct_docs, clusters, "fingerprint").select(
                *DOCUMENT_KEY, "first"
            )
        )


def label_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Add `class_id`, the cluster's smallest `doc_id`, and `is_first`, which flags its first document.

    `options` are passed to `find_duplicate_clusters`. Null ids sort last, so `class_id` is null only
    if every id in the cluster is null. Documents with the same id are ordered by text hash, and
    duplicate rows get the same values.
    """

    def build_cluster_fields(match: Column) -> Column:
        canonical = match["first"]
        is_first = (canonical["id"] == match["id"]) & (
            canonical["digest"] == match["digest"]
        )
        class_id = F.nullif(canonical["id"], F.lit(NULL_ID_SENTINEL))
        return F.struct(class_id.alias("class_id"), is_first.alias("is_first"))

    return enrich_with_lookup(
        docs,
        find_duplicate_clusters(docs, **options),
        document_key_columns(),
        build_cluster_fields,
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep exactly one row per cluster, that of its first document, preserving the input columns.

    `options` are passed to `find_duplicate_clusters`. If the first document has several rows, the
    one with the lowest hash is kept.
    """
    key_col = get_temp_column_name(docs)
    keyed_docs = docs.withColumn(
        key_col,
        F.struct(*(expr.alias(name) for name, expr in document_key_columns().items())),
    )
    rank_col = get_temp_column_name(keyed_docs)
    window = Window.partitionBy(key_col).orderBy(rank_col)
    distinct_docs = (
        keyed_docs.withColumn(rank_col, F.xxhash64(F.struct("*").cast("string")))
        .withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
    )
    canonical_keys = find_duplicate_clusters(docs, **options).where(
        F.col("first") == F.struct(*DOCUMENT_KEY)
    )
    return distinct_docs.join(
        canonical_keys.select(F.col("first").alias(key_col)), key_col
    ).drop(key_col, rank_col)
