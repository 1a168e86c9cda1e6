"""Near deduplication: fast similarity sketches, LSH, exact verification and connected components.

Equivalent to verifying every pair of texts that share a bucket, without materialising the pairs.

1. Collapse identical texts into one node, and assign each node to one bucket per LSH band.
2. Compare each node with the most central node of its buckets (its leader) and with some of that
   leader's other followers. This connects most near-duplicate clusters, however large, while
   shuffling each text once.
3. Split buckets that still span several components into blocks and compare the blocks pairwise,
   skipping pairs within the largest component. Bitmaps prefilter the candidates, which are then
   verified against their texts.
4. Run connected components on the few edges between those partial components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.llm.arrays import run_bounds
from perkmill.llm.sketches import (
    SKETCH_SCHEMA,
    ComparisonGroup,
    SimilarityConfig,
    sketch_texts,
)
from perkmill.llm.tasks import (
    fingerprint,
    first_row_per_key,
    map_groups,
    materialize_with_row_ids,
    apply_text_udf,
    stored,
    to_utf8_bytes,
)
from perkmill.operators.components import connected_components
from perkmill.operators.joins import join_lookup

BLOCK_SIZE = 256

# A text's `load` is the number of block slots it occupies, at this many shingles per slot.
_SHINGLES_PER_SLOT = 512
_PAYLOAD_COLUMNS = ("n_shingles", "load", "parity", "text")
_TEXTS_SCHEMA = "node bigint, n_shingles bigint, load bigint, parity binary, text binary, component bigint"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle. `component_id` is the smallest id in the row's connected component, and `kept`
    is true if it equals `doc_id`. `block_size` bounds task memory and does not affect the result.

    A null or blank text has no shingles and no edges. Rows are matched on text alone, so duplicate
    rows get the same result. `component_id` is null only if the component has no non-null id.
    Other columns are ignored, and empty input gives empty output.
    """
    doc_digests = docs.select("doc_id", fingerprint(F.col("text")).alias("digest"))
    doc_id = F.col("doc_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("keeper.doc_id")).otherwise(
        doc_id
    )
    return join_lookup(
        doc_digests, _cluster_texts(docs, similarity, block_size), "digest"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `find_near_duplicates`.

    The retained row has the smallest id. Rows without words are only deduplicated by id and text.
    """
    clusters = _cluster_texts(docs, similarity, block_size)
    canonical_keys = stored(
        clusters.filter(F.col("digest") == F.col("keeper.digest")).select("keeper")
    )
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed_rows = docs.select(
        F.struct("*").alias("row"), _row_key(), has_words.alias("has_words")
    )
    joined = keyed_rows.join(canonical_keys, F.col("holder") == F.col("keeper"), "left")
    return first_row_per_key(
        joined.filter(F.col("keeper").isNotNull() | ~F.col("has_words")), "holder"
    )


def _row_key() -> Column:
    """Build an (id, text digest) key that distinguishes rows with null or duplicate ids."""
    return F.struct("doc_id", fingerprint(F.col("text")).alias("digest")).alias(
        "holder"
    )


def _min_row_key() -> Column:
    return F.min_by("holder", F.struct(F.col("holder.doc_id").isNull(), "holder"))


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return `n_shingles` and the component's canonical row key (`keeper`) per text `digest`."""
    sketch = apply_text_udf(
        partial(sketch_texts, similarity), F.col("text"), SKETCH_SCHEMA
    )
    nodes = materialize_with_row_ids(
        docs.select(_row_key(), sketch.alias("sketch"))
        .groupBy("holder.digest")
        .agg(_min_row_key().alias("holder"), F.first("sketch").alias("sketch"))
        .select("holder", "sketch.*"),
        "node",
    )
    members = _get_bucket_members(nodes)
    texts = _cluster_by_leader(
        docs, nodes, _assign_leaders(members), similarity, block_size
    )
    edges = _find_cross_component_edges(members, texts, similarity, block_size)
    roots = connected_components(edges, "one", "other")
    labelled = nodes.join(texts.select("node", "component"), "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    with_roots = join_lookup(labelled, roots.toDF("component", "root"), "component")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "component"))
    canonical_keys = with_roots.groupBy("root").agg(_min_row_key().alias("keeper"))
    return join_lookup(with_roots, canonical_keys, "root").select(
        "holder.digest", "n_shingles", "keeper"
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `node`, `load`, `bucket` and bucket `size` for each member of a multi-node bucket.

    Near duplicates collide in many bands, so buckets with identical members are deduplicated.
    """
    load = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("load")
    non_empty_nodes = nodes.filter(F.col("n_shingles") > 0)
    memberships = non_empty_nodes.select(
        "node", load, F.explode("buckets").alias("bucket")
    )
    member_signature = F.struct(F.min("node"), F.bit_xor(F.xxhash64("node")))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(F.count("*").alias("size"), member_signature.alias("roll"))
        .filter(F.col("size") > 1)
        .groupBy("size", "roll")
        .agg(F.min("bucket").alias("bucket"))
    )
    return stored(
        join_lookup(memberships, shared_buckets.drop("roll"), "bucket", "inner")
    )


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Assign each node a `leader` by a vote among its buckets, weighted by bucket size.

    A bucket's leader is its member with the highest degree (the total size of its buckets).
    """
    degree = F.sum("size").over(Window.partitionBy("node"))
    leaders = (
        members.withColumn("mates", degree)
        .groupBy("bucket")
        .agg(F.max(F.struct("mates", "node"))["node"].alias("leader"))
    )
    return stored(
        join_lookup(members, leaders, "bucket", "inner")
        .repartition("node")
        .groupBy("node", "load", "leader")
        .agg(F.sum("size").alias("mates"))
        .groupBy("node", "load")
        .agg(F.max(F.struct("mates", "leader"))["leader"].alias("leader"))
    )


def _cluster_by_leader(
    docs: DataFrame,
    nodes: DataFrame,
    followers: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return each follower's text, with `component` set to a node it is verified to connect to.

    Each follower is assigned to one of its leader's blocks. The leader is replicated to all of them.
    """
    is_leader = F.col("node") == F.col("leader")
    block = F.col("block")
    leader_stats = followers.groupBy("leader").agg(
        F.ceil(F.sum("load") / block_size).alias("blocks"),
        F.max(is_leader).alias("follows_itself"),
    )
    follower_blocks = join_lookup(
        followers.filter(~is_leader), leader_stats, "leader", "inner"
    ).withColumns({"block": _assign_block("blocks"), "sits": F.lit(True)})
    leader_replicas = leader_stats.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    leader_replicas = leader_replicas.select(
        "leader", "leader", block, F.col("follows_itself") & (block == 0)
    )
    texts = (
        docs.select(_row_key(), to_utf8_bytes(F.col("text")).alias("text"))
        .join(nodes.join(followers.drop("leader"), "node"), "holder")
        .select("node", *_PAYLOAD_COLUMNS)
        .dropDuplicates(["node"])
    )
    groups = (
        follower_blocks.select("leader", "node", block, "sits")
        .union(leader_replicas)
        .join(texts, "node")
    )
    groups = groups.withColumn("meeting", F.xxhash64("leader", block))
    groups = groups.withColumn("component", F.col("node"))
    return stored(
        map_groups(
            groups,
            "meeting",
            partial(_assign_leader_components, similarity),
            _TEXTS_SCHEMA,
        )
    )


def _find_cross_component_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Find edges between components that share a bucket.

    A component's id is a node that may itself follow another leader, so each component also gets an
    edge to that node's component.
    """
    labels = texts.select("node", "component")
    block_pairs = _build_block_pairs(members.join(labels, "node"), block_size)
    bitmaps = block_pairs.join(texts.drop("text"), "node")
    schema = "bucket bigint, node bigint, component bigint, load bigint"
    candidates = map_groups(
        bitmaps, "meeting", partial(_prefilter_candidates, similarity), schema
    )
    block_pairs = _build_block_pairs(stored(candidates.distinct()), block_size).join(
        texts, "node"
    )
    edges = map_groups(
        block_pairs,
        "meeting",
        partial(_emit_component_edges, similarity),
        "one bigint, other bigint",
    )
    component_ids = labels.select(F.col("component").alias("node")).distinct()
    return edges.union(labels.join(component_ids, "node", "left_semi"))


def _build_block_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Pair blocks so that any two bucket members in different components share a comparison group.

    The largest component fills the main blocks, which are numbered after the side blocks that
    hold the remaining members. Each side block is paired with every other block.
    """
    main = F.col("main")
    side_blocks = F.col("side_blocks")
    block = F.col("block")
    layout = (
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("load", "component")).alias("main"),
            F.sum("load").alias("load"),
        )
        .select(
            "bucket",
            main["component"].alias("main"),
            F.ceil(main["load"] / block_size).alias("main_blocks"),
            F.ceil((F.col("load") - main["load"]) / block_size).alias("side_blocks"),
        )
        .filter(side_blocks > 0)
    )
    in_main = F.col("component") == main
    main_block = side_blocks + _assign_block("main_blocks")
    n_partners = F.when(in_main, side_blocks).otherwise(
        side_blocks + F.col("main_blocks")
    )
    pair_key = F.xxhash64(
        "bucket", F.least(block, "partner"), F.greatest(block, "partner")
    )
    return (
        join_lookup(members, layout, "bucket", "inner")
        .withColumn(
            "block", F.when(in_main, main_block).otherwise(_assign_block("side_blocks"))
        )
        .withColumn(
            "partner",
            F.explode(F.array_remove(F.sequence(F.lit(0), n_partners - 1), block)),
        )
        .select(pair_key.alias("meeting"), "bucket", "node")
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _iter_comparison_groups(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[ComparisonGroup]:
    for start, end in pairwise(run_bounds(batch["meeting"].to_numpy())):
        yield ComparisonGroup(batch[start:end], similarity)


def _prefilter_candidates(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    is_candidate = np.concatenate(
        [group.could_link() for group in _iter_comparison_groups(similarity, batch)]
    )
    return batch.select(["bucket", "node", "component", "load"]).filter(is_candidate)


def _merged(similarity: SimilarityConfig, batch: pa.RecordBatch) -> np.ndarray:
    return np.concatenate(
        [
            group.merged_components()
            for group in _iter_comparison_groups(similarity, batch)
        ]
    )


def _assign_leader_components(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Label nodes connected to a leader with its id, so labels are consistent across its blocks."""
    nodes, leaders, group_ids = (
        batch[name].to_numpy() for name in ("node", "leader", "meeting")
    )
    component_keys = list(zip(group_ids.tolist(), _merged(similarity, batch).tolist()))
    leader_by_key = {
        component_keys[row]: nodes[row] for row in np.flatnonzero(nodes == leaders)
    }
    components = pa.array(
        [leader_by_key.get(key, key[1]) for key in component_keys], pa.int64()
    )
    labelled = batch.select(["node", *_PAYLOAD_COLUMNS]).append_column(
        "component", components
    )
    return labelled.filter(batch["sits"])


def _emit_component_edges(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    old_labels = batch["component"].to_numpy()
    new_labels = _merged(similarity, batch)
    return pa.record_batch({"one": old_labels, "other": new_labels}).filter(
        old_labels != new_labels
    )
