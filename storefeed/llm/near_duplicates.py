"""Cluster near-duplicate documents using fast similarity sketches, LSH banding and exact verification.

1. Identical shingle sets are deduplicated, keeping one representative of each.
2. Sets that share a band form a bucket. Overlapping buckets are combined into candidate groups, so
   each text is shuffled roughly once rather than once per band.
3. Each candidate group is split into blocks of bounded size. A task receives two blocks, compares
   their full shingle sets, and returns one edge per merged document rather than all matching pairs.
4. In the first pass, each block is compared only with the first block, a random sample of its
   candidate group. This merges a duplicate cluster of any size at linear cost. In the second pass,
   documents outside their group's largest component are compared with all the rest, so no
   candidate pair is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from storefeed.llm.batches import (
    Batches,
    Columns,
    as_lists,
    map_batches,
    offsets_to_group_ids,
    slices,
)
from storefeed.llm.corpus import select_document_texts
from storefeed.llm.sketches import (
    SimilarityConfig,
    band_keys,
    fast_sketches,
    merge_similar,
    shingle_sets,
)
from storefeed.operators.clusters import find_connected_components, remap_vertices
from storefeed.operators.joins import (
    broadcast_if_small,
    join_lookup,
    prepare_for_skew_join,
)
from storefeed.storage.scratch import materialize

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>"


@dataclass(frozen=True)
class BlockingConfig:
    """Settings for splitting comparisons into tasks. They do not affect the result.

    A block holds about ``documents`` texts or ``text_bytes`` bytes, whichever limit is reached first.
    Candidate groups with more than ``sifted_from`` blocks are first pruned of texts that provably
    have no further matches, which is cheaper than replicating each of them to every block.
    """

    documents: int = 256
    text_bytes: int = 2 * 2**20
    sifted_from: int = 16

    def needed_for(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the rows matching ``condition``."""
        block_fraction = F.greatest(
            F.col("bytes") / self.text_bytes, F.lit(1 / self.documents)
        )
        return F.ceil(
            F.sum(
                F.when(
                    condition, F.least(block_fraction, F.lit(1)).cast("decimal(10,9)")
                ).otherwise(0)
            )
        ).cast("long")


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents are grouped into connected components of the similarity graph. A component is identified
    by its smallest document id, which is the one kept. Text shorter than the shingle width is one shingle.

    Text that is null or has no words has no shingles and matches nothing. Text is never
    truncated. Null and duplicate ids are handled as in ``deduplicate_by_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = select_document_texts(documents)
    sketches = materialize(
        map_batches(texts, partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )
    exact_duplicates = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    exact_duplicates = materialize(
        exact_duplicates.filter("copies > 1 AND digest IS NOT NULL").drop("copies")
    )
    labelled = join_lookup(sketches, exact_duplicates, "digest", "left").withColumn(
        "label", F.coalesce("first", "doc_id")
    )

    candidate_groups = _assign_candidate_groups(
        labelled.filter("label = doc_id AND n_shingles > 0")
    )
    members = texts.join(broadcast_if_small(candidate_groups), "doc_id").withColumn(
        "bytes", F.octet_length("text")
    )
    labelled = labelled.select("doc_id", "n_shingles", "label")
    for label_mapping in _iter_label_mappings(
        materialize(members), similarity, blocking
    ):
        labelled = remap_vertices(labelled, "label", label_mapping)

    labelled = materialize(labelled)
    min_ids = (
        labelled.groupBy("label")
        .agg(F.min("doc_id").alias("least"))
        .filter("least != label")
    )
    components = remap_vertices(
        labelled, "label", materialize(min_ids)
    ).withColumnRenamed("label", "component_id")
    return components.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Columns:
    for batch in slices(batches, limit=2**20):
        shingles, offsets = shingle_sets(batch["text"], similarity.width)
        keys = band_keys(
            fast_sketches(shingles, offsets, similarity.bands * similarity.rows),
            similarity.bands,
        )
        digests = [
            xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        bands = as_lists(np.arange(len(batch) + 1) * similarity.bands, keys.reshape(-1))
        yield batch["doc_id"], np.diff(offsets), digests, bands


def _assign_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return (``home``, ``doc_id``) pairs so that documents sharing a band share a candidate group (``home``).

    A bucket's leader is its smallest document id. Its group is the smallest leader of any bucket containing that document.
    """
    doc_bands = sketches.select("doc_id", F.explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = prepare_for_skew_join(buckets.filter("size > 1").drop("size"))
    doc_leaders = materialize(
        doc_bands.join(shared_buckets, "band").select("doc_id", "leader").distinct()
    )
    leader_groups = (
        doc_leaders.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "home")
    )
    return (
        doc_leaders.join(prepare_for_skew_join(leader_groups), "leader")
        .select("home", "doc_id")
        .distinct()
    )


def _iter_label_mappings(
    members: DataFrame, similarity: SimilarityConfig, blocking: BlockingConfig
) -> Iterator[DataFrame]:
    """Yield mappings from old labels to merged labels, which must be applied in order."""
    block_counts = materialize(
        members.groupBy("home")
        .agg(blocking.needed_for(F.lit(True)).alias("blocks"))
        .filter("blocks > 1")
    )
    members = join_lookup(members, block_counts, "home", "left").fillna({"blocks": 1})
    members = members.withColumns(
        {"label": F.col("doc_id"), "block": _assign_hash_block(F.col("blocks"))}
    )
    label_mapping = find_connected_components(
        _find_similarity_edges(members, F.lit(1), similarity)
    )
    yield label_mapping
    if block_counts.isEmpty():
        return

    remaining = remap_vertices(members.filter("block > 0"), "label", label_mapping)
    isolated = _find_isolated_members(
        remaining.filter(F.col("blocks") > blocking.sifted_from), similarity
    )
    remaining = materialize(
        remaining.join(broadcast_if_small(isolated), ["home", "doc_id"], "left_anti")
    )
    yield find_connected_components(
        _find_similarity_edges(
            _reblock_by_component(remaining, blocking), F.col("outside"), similarity
        )
    )


def _assign_hash_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", n_blocks), n_blocks)


def _reblock_by_component(members: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Reassign blocks so that members outside their group's largest component fill the first ``outside`` blocks."""
    component_sizes = members.groupBy("home", "label").count()
    largest = component_sizes.groupBy("home").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest")
    )
    with_largest = join_lookup(members, materialize(largest), "home")
    is_outside = F.col("label") != F.col("largest")
    block_counts = with_largest.groupBy("home").agg(
        blocking.needed_for(is_outside).alias("outside"),
        blocking.needed_for(~is_outside).alias("inside"),
    )
    n_outside = F.col("outside")
    n_inside = F.col("inside")
    return join_lookup(
        with_largest, materialize(block_counts.filter(n_outside > 0)), "home"
    ).withColumns(
        {
            "block": F.when(is_outside, _assign_hash_block(n_outside)).otherwise(
                n_outside + _assign_hash_block(n_inside)
            ),
            "blocks": n_outside + n_inside,
        }
    )


def _find_similarity_edges(
    members: DataFrame, n_probe_blocks: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between labels by comparing each candidate group's first ``n_probe_blocks`` blocks with all its blocks."""
    n_partners = F.when(F.col("block") < n_probe_blocks, F.col("blocks")).otherwise(
        n_probe_blocks
    )
    replicated = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    block_pairs = replicated.select(
        "home",
        F.least("block", "partner").alias("one"),
        F.greatest("block", "partner").alias("other"),
        "label",
        "text",
    )
    partition_keys = ["home", "one", "other"]
    sorted_pairs = block_pairs.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys
    )
    return map_batches(
        sorted_pairs, partial(_verify_candidates, similarity), "a long, b long"
    )


def _verify_candidates(similarity: SimilarityConfig, batches: Batches) -> Columns:
    def iter_members() -> Iterator[tuple[tuple[int, ...], int, np.ndarray]]:
        for batch in slices(batches):
            shingles, offsets = shingle_sets(batch["text"], similarity.width)
            pair_keys = zip(
                *(batch[name].tolist() for name in ("home", "one", "other"))
            )
            yield from zip(
                pair_keys, batch["label"].tolist(), np.split(shingles, offsets[1:-1])
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, pair_members in groupby(iter_members(), key=lambda member: member[0]):
            _, labels, sets = zip(*pair_members)
            merged_labels = merge_similar(
                list(sets), np.array(labels), similarity.percent
            )
            yield from {
                (old, new)
                for old, new in zip(labels, merged_labels.tolist())
                if old != new
            }

    for edges in batched(iter_edges(), 10_000):
        yield np.array(edges).T


def _find_isolated_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members that share too few shingles with their group's other components combined to match any of them.

    This covers documents that have only a passage in common, however many of them there are.
    """

    def explode_shingles(batches: Batches) -> Columns:
        for batch in slices(batches):
            shingles, offsets = shingle_sets(batch["text"], similarity.width)
            yield *batch.drop_columns("text").take(
                offsets_to_group_ids(offsets)
            ).columns, shingles.view(np.int64)

    schema = "home long, doc_id long, label long, shingle long"
    doc_shingles = map_batches(
        members.select("home", "doc_id", "label", "text"), explode_shingles, schema
    )
    shared_shingles = (
        doc_shingles.groupBy("home", "shingle")
        .agg((F.min("label") < F.max("label")).alias("shared"))
        .filter("shared")
    )
    by_member = doc_shingles.join(
        prepare_for_skew_join(shared_shingles), ["home", "shingle"], "left"
    ).groupBy("home", "doc_id")
    is_below_threshold = 100 * F.count("shared") < similarity.percent * F.count("*")
    return (
        by_member.agg(is_below_threshold.alias("alone")).filter("alone").drop("alone")
    )
