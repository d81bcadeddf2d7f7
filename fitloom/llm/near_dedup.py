"""Cluster near-duplicate documents using BagMinHash signatures, LSH banding and exact candidate verification.

Identical texts are collapsed into one node. Nodes that share a band hash are bucketed under their smallest node id,
the *hub*, and compared in blocks. This fully resolves small buckets and links a large bucket of near-duplicates in
linear time. Only large buckets that remain disconnected need further tiled comparisons, so no candidate is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from fitloom.llm.bag_minhash import (
    ShingleBags,
    compute_minhash_signatures,
    weighted_jaccard_matrix,
)
from fitloom.llm.components import (
    assign_class_ids,
    connected_components,
    find_local_roots,
    with_component,
)
from fitloom.llm.frames import map_text_chunks, settled, text_digest
from fitloom.llm.texts import mix64
from fitloom.llm.tiles import TileComparator, compare_in_tiles
from fitloom.operators.matrices import to_lists

TEXTS_PER_BLOCK = 512
BYTES_PER_BLOCK = 4 << 20

_EDGE_SCHEMA = "node bigint, root bigint"


def cluster_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, the smallest id in its cluster (``class_id``) and a ``kept`` flag for each input row.

    ``options`` are passed to :func:`cluster_texts`. Each null text forms its own cluster. Null ids sort last, so
    ``class_id`` is null only if no member has an id. Duplicate rows get identical results, and empty input produces
    empty output.
    """
    hashed_docs = docs.select("doc_id", text_digest(col("text")).alias("digest"))
    clustered = hashed_docs.join(cluster_texts(docs, **options), "digest", "left")
    class_id = coalesce("class_id", "doc_id")
    return clustered.select(
        "doc_id",
        class_id.alias("class_id"),
        class_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one unchanged row with the smallest id per :func:`cluster_texts` cluster, plus all rows with null text."""
    min_id_texts = cluster_texts(docs, **options).filter(
        col("first_id").eqNullSafe(col("class_id"))
    )
    representatives = min_id_texts.groupBy("component").agg(
        F.min(struct("digest", "first_id", "n_first")).alias("winner")
    )
    hashed_docs = docs.select(
        struct("*").alias("doc"), text_digest(col("text")).alias("digest")
    )
    joined = hashed_docs.join(
        settled(representatives.select("winner.*")).hint("shuffle_hash"), "digest"
    )
    canonical_docs = joined.filter(col("doc.doc_id").eqNullSafe(col("first_id")))
    # Only rows with the same id and text need a second shuffle.
    unique = canonical_docs.filter("n_first = 1")
    deduplicated = canonical_docs.filter("n_first > 1").dropDuplicates(["digest"])
    return (
        unique.select("doc.*")
        .union(deduplicated.select("doc.*"))
        .union(docs.filter(col("text").isNull()))
    )


def cluster_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 32,
    band_size: int = 5,
) -> DataFrame:
    """Cluster distinct texts into connected components, linking pairs with weighted Jaccard >= ``threshold``.

    Similarity is computed over each full text's multiset of ``shingle_words``-word shingles, ignoring case and
    punctuation. A shorter text is a single shingle, and a text with no words matches only exact duplicates. There
    are no false positives. With the defaults, the LSH false negative rate is 3 in a million at the threshold and
    under 1 in 100 million at a similarity of 0.85.

    Returns each text's ``digest``, its smallest id (``first_id``), the number of rows with that text and id
    (``n_first``), its ``component``, and the smallest id in that component (``class_id``).
    """
    if not 0 < threshold <= 1 or min(shingle_words, n_bands, band_size) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and the sizes at least 1"
        )

    def hash_bands(texts: pa.Array) -> pa.Array:
        bags = ShingleBags.of(texts, shingle_words)
        has_words = bags.sizes > 0
        n_hashes = n_bands * band_size
        salted_hashes = mix64(
            compute_minhash_signatures(bags, n_hashes)[has_words]
            | np.arange(n_hashes, dtype=np.uint64) << 32
        )
        return to_lists(
            salted_hashes.reshape(-1, band_size).sum(axis=1).view(np.int64),
            n_bands * has_words,
        )

    def find_edges(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        nodes = tile["node"].to_numpy()
        bags = ShingleBags.of(tile["text"].combine_chunks(), shingle_words)
        rows, columns = np.nonzero(
            weighted_jaccard_matrix(bags, left, right) >= threshold
        )
        roots = find_local_roots(nodes, left[rows], right[columns])
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    texts = docs.filter(col("text").isNotNull()).select(
        "doc_id", text_digest(col("text")).alias("digest"), "text"
    )
    nodes = _build_nodes(
        texts.withColumn(
            "bands", map_text_chunks(col("text"), hash_bands, "array<bigint>")
        )
    )
    buckets = _build_lsh_buckets(nodes)
    candidates = _join_candidate_texts(texts, nodes.join(buckets, "node", "left_semi"))

    bucket_loads = (
        buckets.join(candidates, "node").groupBy("hub").agg(F.sum("load").alias("load"))
    )
    # Split oversized buckets into small blocks, since in this pass members only need to be compared with the hub.
    large_buckets = settled(
        bucket_loads.filter("load > 1").select(
            "hub", ceil(4 * col("load")).alias("n_blocks")
        )
    )
    components = connected_components(
        _find_edges_in_blocks(
            buckets.join(large_buckets, "hub", "left"), candidates, find_edges
        )
    )
    unresolved = settled(
        _find_unresolved_members(
            buckets.join(large_buckets, "hub", "left_semi"), components
        )
    )
    if not unresolved.isEmpty():
        viable_candidates = _prune_candidates(
            candidates.join(unresolved, "node", "left_semi"), shingle_words, threshold
        )
        extra_edges = compare_in_tiles(
            unresolved.join(viable_candidates, "node"),
            ["hub"],
            find_edges,
            _EDGE_SCHEMA,
        )
        components = connected_components(components.union(extra_edges))
    return assign_class_ids(nodes.drop("bands"), components).drop("node")


def _build_nodes(banded_docs: DataFrame) -> DataFrame:
    """Assign a node id to each distinct text. Duplicates are combined before the shuffle, by id and then by text."""
    id_counts = banded_docs.groupBy("digest", "doc_id").agg(
        count("*").alias("n_rows"), first("bands").alias("bands")
    )
    first_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "n_rows"))
    texts = id_counts.groupBy("digest").agg(
        first_doc["doc_id"].alias("first_id"),
        first_doc["n_rows"].alias("n_first"),
        first("bands").alias("bands"),
    )
    return settled(texts.withColumn("node", monotonically_increasing_id()))


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(hub, node)`` for all nodes that share a band hash with another. Each bucket includes its hub."""
    postings = nodes.select("node", explode("bands").alias("band"))
    bands = postings.groupBy("band").agg(
        F.min("node").alias("hub"), count("*").alias("n_nodes")
    )
    shared_bands = settled(bands.filter("n_nodes > 1"))
    return settled(
        postings.join(shared_bands.hint("shuffle_hash"), "band")
        .select("hub", "node")
        .distinct()
    )


def _join_candidate_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(node, text, load)`` for the given nodes. This is the only shuffle of the full corpus."""
    joined = texts.join(
        settled(nodes.select("digest", "first_id", "node")).hint("shuffle_hash"),
        "digest",
    )
    deduplicated = joined.filter(
        col("doc_id").eqNullSafe(col("first_id"))
    ).dropDuplicates(["node"])
    load = least(
        greatest(lit(1 / TEXTS_PER_BLOCK), octet_length("text") / BYTES_PER_BLOCK),
        lit(1.0),
    )
    return settled(deduplicated.select("node", "text", load.alias("load")))


def _find_edges_in_blocks(
    buckets: DataFrame, candidates: DataFrame, comparator: TileComparator
) -> DataFrame:
    """Find the edges within each block of a bucket. The hub is replicated to every block."""
    n_blocks = coalesce("n_blocks", lit(1))
    hashed_block = array(pmod(xxhash64("hub", "node"), n_blocks))
    blocks = when(col("node") == col("hub"), sequence(lit(0), n_blocks - 1)).otherwise(
        hashed_block
    )
    block_members = buckets.select("hub", "node", explode(blocks).alias("block")).join(
        candidates.drop("load"), "node"
    )

    def compare_all_pairs(block: pa.Table) -> pa.Table:
        return comparator(block, np.arange(len(block)), np.arange(len(block)))

    return block_members.groupBy("hub", "block").applyInArrow(
        compare_all_pairs, _EDGE_SCHEMA
    )


def _find_unresolved_members(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets spanning multiple components, flagging each bucket's largest as ``is_passive``."""
    members = with_component(buckets, components)
    component_sizes = members.groupBy("hub", "component").count()
    largest = F.max(struct("count", "component"))["component"]
    split_buckets = (
        component_sizes.groupBy("hub")
        .agg(largest.alias("largest"), count("*").alias("n_parts"))
        .filter("n_parts > 1")
    )
    return members.join(settled(split_buckets), "hub").selectExpr(
        "hub", "node", "component = largest AS is_passive"
    )


def _prune_candidates(
    candidates: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Drop texts that have too many unshared shingles to reach the threshold with any other candidate.

    This keeps the cost linear when many documents overlap only in one common passage.
    """

    def hash_occurrences(texts: pa.Array) -> pa.Array:
        bags = ShingleBags.of(texts, shingle_words)
        return to_lists(
            bags.occurrences()[1].view(np.int64), bags.sizes.astype(np.int64)
        )

    bags = candidates.select(
        "node",
        map_text_chunks(col("text"), hash_occurrences, "array<bigint>").alias("bag"),
    )
    elements = bags.select(
        "node", size("bag").alias("size"), explode_outer("bag").alias("element")
    )
    doc_frequencies = elements.groupBy("element").agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in ("node", "size"))
    )
    unshared_counts = doc_frequencies.filter("n = 1").groupBy("node", "size").count()
    below_threshold = unshared_counts.filter(
        (col("size") - col("count")) / col("size") < threshold
    )
    return settled(candidates.join(below_threshold, "node", "left_anti"))
