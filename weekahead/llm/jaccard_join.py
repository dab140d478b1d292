"""Near-duplicate clustering using an exact Jaccard self-join on word shingles, with PartEnum signatures.

1. Deduplicate identical texts. Texts that share no prefix signature with another have no links (pairs that meet the
   similarity threshold) and are filtered out. In most corpora, that is nearly all of them.
2. Recompute the remaining prefixes, rarest signatures first, so that common passages do not generate candidates.
   Texts that share a prefix signature form a bucket.
3. Compare each text with the pivot (most typical text) of each of its buckets. This connects a cluster of near
   duplicates in a linear number of comparisons. Large clusters are salted across many tasks.
4. Exhaustively compare buckets that still span several clusters, in bounded-size tiles, without materializing pairs.
   Texts with too many unique shingles to be linked, such as pages from one template, never share a tile.

A pair is skipped only if it is already in the same cluster or cannot meet the threshold, so the result is exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from weekahead.llm.arrays import Ragged, group_values_by_key, run_start_mask
from weekahead.llm.batches import Columns, map_slices
from weekahead.llm.components import connected_components
from weekahead.llm.partenum import Signatures, SimilarityConfig
from weekahead.llm.staging import compute_num_groups, stage, with_group_aggregates
from weekahead.llm.tiles import count_links, link_components, list_links
from weekahead.llm.words import shingle_sets
from weekahead.sources.shared import scratch_folder

_SHINGLES_PER_GROUP = 2**21
# Approximate shingles per tile block, counting a fixed overhead for each text.
_SHINGLES_PER_BLOCK = 2**18
_SHINGLES_PER_TEXT = 2**10
_LEVELS = 512
_TEXTS_PER_SALT = 256


def cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Null texts and texts with no words have no links. Rows are linked by text, even if their id is null or duplicated;
    a cluster with only null ids has a null ``component_id``. Empty input returns no rows. Very long texts are compared
    without truncation, using eight bytes per shingle.
    """
    return _cluster_with_digests(docs, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def cluster_with_link_counts(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster like :func:`cluster_documents`, adding ``n_links``, the number of other rows linked to each row.

    Counts include identical texts and duplicate rows; a text with no words has no links. ``original_id`` is the
    smallest id with identical text, which identifies that text in :func:`find_similar_pairs`. Links are counted within
    tiles without being materialized, but all buckets are compared exhaustively.
    """
    with scratch_folder(docs.sparkSession) as folder:
        members, sets = _build_members_and_sets(docs, similarity, folder)
        buckets, components = _link_to_pivots(sets, similarity, folder)
        texts = members.groupBy("digest").agg(
            F.min("doc_id").alias("original_id"), count("*").alias("copies")
        )
        texts, nodes = stage(texts, folder), sets.select("node", "digest")
        blocks = _build_blocks(
            buckets, components, sets, similarity, folder, only_mixed=False
        )
        blocks = stage(
            blocks.join(nodes.join(texts, "digest").select("node", "copies"), "node"),
            folder,
        )

        link_counts = count_links(blocks, similarity, folder).join(nodes, "node")
        link_counts = stage(texts.join(link_counts, "digest", "left"), folder)
        clusters = _cluster_distinct_texts(sets, components, blocks, similarity, folder)
        clustered_docs = stage(
            _assign_cluster_ids(members, clusters, folder), folder
        ).join(link_counts, "digest")
        n_links_expr = (
            "if(n_shingles = 0, 0, copies - 1 + coalesce(n_links, 0)) AS n_links"
        )
        return stage(
            clustered_docs.selectExpr(
                "doc_id", "n_shingles", "component_id", "original_id", n_links_expr
            )
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for every similar pair of distinct texts.

    Each text is identified by its smallest id. All buckets are compared exhaustively, and the number of pairs is
    quadratic in cluster size. If only clusters are needed, :func:`cluster_documents` is far cheaper.
    """
    with scratch_folder(docs.sparkSession) as folder:
        members, sets = _build_members_and_sets(docs, similarity, folder)
        buckets, components = _link_to_pivots(sets, similarity, folder)
        blocks = stage(
            _build_blocks(
                buckets, components, sets, similarity, folder, only_mixed=False
            ),
            folder,
        )
        min_ids = members.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        node_doc_ids = stage(
            min_ids.join(sets, "digest").select("node", "doc_id"), folder
        )
        pairs = list_links(blocks, similarity, folder)
        pairs = pairs.join(node_doc_ids, "node").join(
            node_doc_ids.toDF("other", "other_id"), "other"
        )
        ids = sort_array(array("doc_id", "other_id"))
        return stage(
            pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster. Texts with no words are kept once per id."""
    canonical = _cluster_with_digests(docs, similarity).filter(
        "doc_id <=> component_id AND digest = first_digest"
    )
    rows = docs.select(
        struct("*").alias("row"),
        struct("doc_id", _text_digest().alias("digest")).alias("identity"),
    )
    canonical_rows = rows.join(
        canonical.select(struct("doc_id", "digest").alias("identity")),
        "identity",
        "left_semi",
    )
    return canonical_rows.dropDuplicates(["identity"]).select("row.*")


def _text_digest() -> Column:
    """Return the text's SHA-256 as a non-nullable column, so joins do not rehash every text for a null check."""
    return coalesce(unhex(sha2(coalesce("text", lit("")), 256)), lit(b""))


def _cluster_with_digests(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster like :func:`cluster_documents`, adding the text's ``digest`` and its cluster's ``first_digest``."""
    with scratch_folder(docs.sparkSession) as folder:
        members, sets = _build_members_and_sets(docs, similarity, folder)
        buckets, components = _link_to_pivots(sets, similarity, folder)
        buckets = buckets.filter("node != pivot")
        blocks = stage(
            _build_blocks(
                buckets, components, sets, similarity, folder, only_mixed=True
            ),
            folder,
        )
        return stage(
            _assign_cluster_ids(
                members,
                _cluster_distinct_texts(sets, components, blocks, similarity, folder),
                folder,
            )
        )


def _cluster_distinct_texts(
    sets: DataFrame,
    components: DataFrame,
    blocks: DataFrame,
    similarity: SimilarityConfig,
    folder: str,
) -> DataFrame:
    """Merge links found in the blocks into the known components and return each set's ``digest`` and ``component``."""
    components = connected_components(
        components.union(link_components(blocks, similarity, folder)), folder
    )
    return _with_component(sets.select("node", "digest"), components).select(
        "digest", "component"
    )


def _build_members_and_sets(
    docs: DataFrame, similarity: SimilarityConfig, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id``, ``digest`` and ``n_shingles``, and the result of :func:`_find_candidate_sets`."""

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        return {
            "n_shingles": shingle_sets(batch["text"], similarity.shingle_words).lengths
        }

    texts = docs.select("doc_id", "text", _text_digest().alias("digest"))
    members = stage(
        map_slices(texts, count_shingles, "n_shingles long", keep=["doc_id", "digest"]),
        folder,
    )
    return members, stage(_find_candidate_sets(texts, members, similarity), folder)


def _assign_cluster_ids(
    members: DataFrame, clusters: DataFrame, folder: str
) -> DataFrame:
    min_ids = members.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    clustered = min_ids.join(clusters, "digest")
    first_member = F.min(
        struct(F.col("first_id").isNull(), "first_id", "digest")
    ).alias("first")
    canonical = with_group_aggregates(
        clustered, ["component"], folder, first_member
    ).select("digest", "first")
    return members.join(
        stage(min_ids.join(canonical, "digest", "left"), folder), "digest"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, coalesce(first.first_id, first_id)) AS component_id",
        "digest",
        "coalesce(first.digest, digest) AS first_digest",
    )


def _with_component(
    df: DataFrame, components: DataFrame, node: str = "node", name: str = "component"
) -> DataFrame:
    return df.join(components.toDF(node, name), node, "left").withColumn(
        name, coalesce(name, node)
    )


def _find_candidate_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node``, ``digest`` and ``shingles`` for distinct texts that share a prefix signature with another."""
    num_groups = compute_num_groups(
        texts.sparkSession,
        members.agg(F.sum("n_shingles")).first()[0] or 0,
        _SHINGLES_PER_GROUP,
    )

    def emit_prefixes(batch: pa.RecordBatch) -> Columns:
        signatures = Signatures(
            shingle_sets(batch["text"], similarity.shingle_words), similarity
        )
        prefix = signatures.prefix()
        keys = batch["key"].to_numpy()[signatures.of_set[prefix]]
        # Emit each signature once per slice. Texts that collide within it are flagged and partitioned by their own key.
        values, text_keys, colliding_keys = _find_signature_collisions(
            signatures.values[prefix], keys
        )
        values = np.concatenate([values, colliding_keys])
        text_keys = np.concatenate([text_keys, colliding_keys])
        collided = np.arange(len(values)) >= len(values) - len(colliding_keys)
        return group_values_by_key(
            {"group": values % num_groups, "has_met": collided},
            {"signatures": values, "keys": text_keys},
        )

    def find_collisions(blocks: pa.Table) -> pa.Table:
        signatures = Ragged.from_arrow(blocks["signatures"])
        keys = Ragged.from_arrow(blocks["keys"]).values
        collided = np.repeat(blocks["has_met"].to_numpy(), signatures.lengths)
        colliding_keys = np.union1d(
            keys[collided],
            _find_signature_collisions(signatures.values[~collided], keys[~collided])[
                2
            ],
        )
        return pa.table(
            group_values_by_key(
                {"bucket": colliding_keys % num_groups}, {"keys": colliding_keys}
            )
        )

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        return {
            "shingles": shingle_sets(batch["text"], similarity.shingle_words).to_lists()
        }

    # A single shuffle of the texts is reused for both signature generation and the join back.
    distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
    key = xxhash64("digest").alias("key")
    # Sort so that a retried task produces the same slices.
    keyed_texts = distinct_texts.sortWithinPartitions("digest").select(key, "text")
    prefixes = map_slices(
        keyed_texts,
        emit_prefixes,
        "group long, has_met boolean, signatures array<long>, keys array<long>",
    )
    collisions = prefixes.groupBy("group").applyInArrow(
        find_collisions, "bucket long, keys array<long>"
    )
    collisions = collisions.groupBy("bucket").agg(
        array_distinct(flatten(collect_list("keys"))).alias("keys")
    )
    candidates = (
        members.select("digest", key)
        .distinct()
        .join(collisions.select(explode("keys").alias("key")), "key")
    )
    sets = map_slices(
        distinct_texts.join(candidates, "digest", "left_semi"),
        compute_shingles,
        "shingles array<long>",
        keep=["digest"],
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _find_signature_collisions(
    signatures: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct signatures, one representative key for each, and the keys that share a signature."""
    order = np.argsort(signatures)
    signatures, keys = signatures[order], keys[order]
    is_first = run_start_mask(signatures)
    return (
        signatures[is_first],
        keys[is_first],
        np.unique(keys[~(is_first & np.roll(is_first, -1))]),
    )


def _link_to_pivots(
    sets: DataFrame, similarity: SimilarityConfig, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the buckets (``signature``, ``node``, ``pivot``) and the connected components of node-pivot links."""
    prefixes = stage(_select_rarest_prefixes(sets, similarity, folder), folder)
    pivot = F.min(struct("oddness", "node"))["node"].alias("pivot")
    buckets = stage(
        with_group_aggregates(prefixes, ["signature"], folder, pivot).drop("oddness"),
        folder,
    )

    pairs = buckets.filter("node != pivot").select("node", "pivot").distinct()
    pairs = _join_pair_shingles(pairs, sets.select("node", "shingles"), folder)
    sizes = [
        size(col).cast("long")
        for col in (array_intersect("shingles", "other"), "shingles", "other")
    ]
    return buckets, connected_components(
        pairs.filter(similarity.holds(*sizes)).select("node", "pivot"), folder
    )


def _join_pair_shingles(
    pairs: DataFrame, shingles: DataFrame, folder: str
) -> DataFrame:
    """Join each pair to the shingles of its ``node`` (as ``shingles``) and its ``pivot`` (as ``other``).

    To avoid skew, each pivot is salted in proportion to its pair count, and its set is replicated once per salt.
    """
    pairs = stage(pairs, folder)
    salt_counts = stage(
        pairs.groupBy("pivot").agg(ceil(count("*") / _TEXTS_PER_SALT).alias("salts")),
        folder,
    )
    salted_pairs = pairs.join(salt_counts, "pivot").selectExpr(
        "node", "pivot", "pmod(xxhash64(node), salts) AS salt"
    )
    pivots = shingles.toDF("pivot", "other").join(salt_counts, "pivot")
    salted_pivots = pivots.selectExpr(
        "pivot", "other", "explode(sequence(0, salts - 1)) AS salt"
    )
    return (
        stage(salted_pairs, folder)
        .join(shingles, "node")
        .join(salted_pivots.hint("merge"), ["pivot", "salt"])
    )


def _select_rarest_prefixes(
    sets: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Return each shared prefix ``signature`` per ``node``, with ``oddness``, its fraction of unique signatures."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        signatures = Signatures(Ragged.from_arrow(batch["shingles"]), similarity)
        return {
            "node": batch["node"].to_numpy()[signatures.of_set],
            "signature": signatures.values,
        }

    def select_prefixes(batch: pa.RecordBatch) -> Columns:
        signatures = Signatures(Ragged.from_arrow(batch["shingles"]), similarity)
        shared = batch["shared"].flatten()
        shared_indices = pc.index_in(signatures.values, shared.field("signature"))
        frequencies = shared.field("count").take(shared_indices).fill_null(1).to_numpy()
        unique_ratio = np.bincount(signatures.of_set, frequencies == 1) / np.bincount(
            signatures.of_set
        )
        prefix = signatures.prefix(frequencies)
        prefix = prefix[frequencies[prefix] > 1]
        rows = signatures.of_set[prefix]
        return {
            "signature": signatures.values[prefix],
            "node": batch["node"].take(rows),
            "oddness": unique_ratio[rows],
        }

    sets = sets.select("node", "shingles")
    node_signatures = map_slices(
        sets, compute_signatures, "node long, signature long", by="shingles"
    )
    with_counts = node_signatures.join(
        stage(node_signatures.groupBy("signature").count().filter("count > 1"), folder),
        "signature",
    )
    shared = with_counts.groupBy("node").agg(
        collect_list(struct("signature", "count")).alias("shared")
    )
    return map_slices(
        sets.join(shared, "node"),
        select_prefixes,
        "signature long, node long, oddness double",
        by="shingles",
    )


def _build_blocks(
    buckets: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    folder: str,
    only_mixed: bool,
) -> DataFrame:
    """Build blocks for :mod:`weekahead.llm.tiles`. With ``only_mixed``, use only buckets spanning several components.

    Sets are grouped into blocks by ``home``, the component of the pivot of their largest bucket.
    Sets that already belong to that component are placed in separate blocks from those that do not.
    """
    bucket_members = _with_component(buckets, components)
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    bucket_stats = bucket_members.groupBy("signature").agg(
        is_mixed, count("*").alias("members")
    )
    bucket_stats = stage(
        bucket_stats.filter("is_mixed") if only_mixed else bucket_stats, folder
    )
    main_pivot = F.max(struct("members", "pivot"))["pivot"].alias("pivot")
    nodes = bucket_members.join(bucket_stats, "signature").groupBy("node", "component")
    nodes = nodes.agg(main_pivot, collect_list("signature").alias("signatures"))
    nodes = _with_component(nodes, components, "pivot", "home").join(
        sets.select("node", "shingles"), "node"
    )
    nodes = stage(
        nodes.selectExpr(
            "*", "component = home AS at_home", "bigint(size(shingles)) AS size"
        ),
        folder,
    )
    return nodes.join(
        stage(_assign_blocks(nodes, similarity, folder), folder), "node"
    ).select(
        when(F.col("at_home"), F.col("component")).alias("sole_component"),
        *("block", "node", "component", "size", "reach", "signatures", "shingles"),
    )


def _assign_blocks(
    nodes: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Compute each ``node``'s ``reach`` and ``block``, filling blocks by the fraction of shingles unique to a node."""
    by_shingle = nodes.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("holders")
    ).filter("holders = 1")
    unique_counts = unique_shingles.groupBy("node").agg(count("*").alias("own"))
    node_stats = (
        nodes.join(unique_counts, "node", "left")
        .fillna(0, "own")
        .select(
            *("node", "home", "at_home"),
            similarity.largest_partner(
                F.col("size"), F.col("size") - F.col("own")
            ).alias("reach"),
            floor(_LEVELS * F.col("own") / F.col("size")).alias("level"),
            (F.col("size") + _SHINGLES_PER_TEXT).alias("load"),
        )
    )
    node_stats = stage(node_stats, folder)
    level_keys = ["home", "at_home", "level"]
    loads = node_stats.groupBy(level_keys).agg(F.sum("load").alias("level_load"))
    loads = loads.withColumn(
        "end",
        F.sum("level_load").over(
            Window.partitionBy("home", "at_home").orderBy("level")
        ),
    )
    offset = F.col("end") - 1 - pmod(xxhash64("node"), "level_load")
    block = xxhash64("home", "at_home", floor(offset / _SHINGLES_PER_BLOCK)).alias(
        "block"
    )
    return node_stats.join(stage(loads, folder), level_keys).select(
        "node", "reach", block
    )
