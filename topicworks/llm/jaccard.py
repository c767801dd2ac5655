"""An exact Jaccard self-join on word shingles, returning links or connected components.

1. Sketch each text in its size bands (see `parity_sketch`). If matching sketches can differ in at
   most `t` segments, then by the pigeonhole principle they share one of their `t + 1` rarest.
2. Count segments across the corpus. Most texts have more than `t` segments unique to them and are
   pruned here. Deduplicate identical sets.
3. Join the remaining sets on their rarest segments. Segments with the same pivot (the minimum hash
   of the texts containing them) form one neighbourhood, so a set is shuffled there only once,
   regardless of how many of those segments it has.
4. Split neighbourhoods into bounded blocks, filter pairs by Hamming distance and verify them. When
   computing components, each block emits a spanning forest instead of all its links.
5. In neighbourhoods with several blocks, compare the sets outside the largest component with all
   other sets in the neighbourhood. This finds every remaining link that could change a component.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicworks.llm.arrays import lengths_to_offsets, to_binary_array, to_list_array
from topicworks.llm.frames import (
    ROW_STRUCT_COLUMN,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from topicworks.llm.parity_sketch import (
    BandVisits,
    ComparisonBlock,
    ShingleSets,
    SimilarityConfig,
)
from topicworks.llm.tasks import map_texts
from topicworks.operators.components import connected_components
from topicworks.operators.lookup import lookup_join, skew_join
from topicworks.sources.scratch import materialize

# Approximate limits per block. The shingle limit reduces the set count when sets are large.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 21
# One in this many sets is replicated to a second block to connect components across blocks.
REPRESENTATIVE_RATIO = 8

_SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, shingles binary, "
    "probes array<struct<band bigint, shared_needed bigint, keys array<bigint>>>"
)
# A node is a distinct shingle set, identified by its minimum document id and its digest.
_EDGE_SCHEMA = (
    "node struct<id bigint, digest binary>, least struct<id bigint, digest binary>"
)


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the component's minimum id).

    Letters A to Z are lowercased and words are split on ASCII whitespace. A text with fewer words
    than the shingle size has one shingle; blank and null texts have none and match nothing. Rows
    with duplicate ids are each evaluated on their own text. A row with a null id matches nothing
    and gets a null component. Other columns are ignored. Empty input produces empty output.
    """
    sets, members, shingles = _build_candidates(docs, similarity, block_sets)
    by_digest = _relabel(
        _distinct_sets(sets), _find_components(members, shingles, similarity)
    )
    component = F.when(F.isnotnull("doc_id"), F.coalesce("node.id", "doc_id"))
    return skew_join(sets, by_digest, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id")
    )


def jaccard_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return all matching pairs of distinct sets as `doc_id`, a higher `other_id`, and `jaccard`.

    Each set is represented by its minimum document id. Other documents with the same set link only
    to that id, with similarity 1.0. Edge cases are handled as in `jaccard_components`. Prefer that
    function for corpora with large near-duplicate clusters, which produce very many links.
    """

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("id", "ascending"), ("digest", "ascending")])
        links = ComparisonBlock(
            ShingleSets.of_bytes(block["shingles"].to_pylist()), similarity
        ).links()
        pairs = np.fromiter(links, [("one", int), ("other", int), ("jaccard", float)])
        columns = [block["id"].take(pairs["one"]), block["id"].take(pairs["other"])]
        return pa.table(
            [*columns, pairs["jaccard"]], names=["doc_id", "other_id", "jaccard"]
        )

    sets, members, shingles = _build_candidates(docs, similarity, block_sets)
    set_links = (
        _replicate_to_block_pairs(
            members, _hash_bucket(F.col("blocks")), F.col("blocks")
        )
        .join(shingles, "digest")
        .select("pivot", "block", "node.*", "shingles")
        .groupBy("pivot", "block")
        .applyInArrow(verify_block, "doc_id bigint, other_id bigint, jaccard double")
    )
    duplicates = skew_join(sets, _distinct_sets(sets), "digest").where(
        "doc_id != node.id"
    )
    return set_links.union(
        duplicates.select("node.id", "doc_id", F.lit(1.0))
    ).distinct()


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Texts without words and rows with a null id are kept. Rows with the same id and text are
    deduplicated. An id with several texts keeps all of them if it is the minimum of any component.
    """
    duplicate_ids = materialize(
        jaccard_components(docs, similarity)
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
            F.count("*"),
        )
        .toDF("doc_id", "stays", "rows")
        .where(~F.col("stays") | (F.col("rows") > 1))
    )
    flagged = lookup_join(pack_columns(docs, "doc_id"), duplicate_ids, "doc_id", "left")
    deduplicated = (
        flagged.where("stays")
        .groupBy("doc_id", f"{ROW_STRUCT_COLUMN}.text")
        .agg(F.first(ROW_STRUCT_COLUMN).alias(ROW_STRUCT_COLUMN))
    )
    return unpack_columns(
        flagged.where(F.isnull("stays"))
        .select(ROW_STRUCT_COLUMN)
        .union(deduplicated.select(ROW_STRUCT_COLUMN))
    )


def _build_candidates(
    docs: DataFrame, similarity: SimilarityConfig, block_sets: int
) -> tuple[DataFrame, ...]:
    """Return each row's set features, the neighbourhood members, and their shingles by digest."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty())
    texts = texts.withColumn("owner", F.xxhash64("text"))
    unique_counts, shared_segments = _count_segments(texts, similarity)
    with_counts = skew_join(texts, unique_counts, "owner", "left")
    sets = materialize(
        map_texts(with_counts, partial(_compute_set_features, similarity), _SET_SCHEMA)
    )
    with_probes = sets.where(F.size("probes") > 0)
    candidates = materialize(
        _distinct_sets(with_probes, "n_shingles", "shingles", "probes")
    )
    members = _build_neighbourhoods(candidates, shared_segments, block_sets)
    return sets, members, candidates.select("digest", "shingles")


def _distinct_sets(sets: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate non-empty sets with a non-null id, returning `digest`, `node` and `columns`.

    Each of `columns` must have the same value in all rows that share a digest.
    """
    node = F.struct(F.min("doc_id").alias("id"), "digest").alias("node")
    eligible = sets.where(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    return eligible.groupBy("digest").agg(
        node, *[F.first(name).alias(name) for name in columns]
    )


def _count_segments(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-band counts of the segments unique to each text, and the shared segments."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of_texts(batch["text"], similarity.shingle_words)
        visits = BandVisits.of(sets.sizes, similarity)
        keys = to_list_array(
            sets.segment_keys(visits), lengths_to_offsets(visits.segments)
        )
        return {
            "owner": batch["owner"].take(visits.sets),
            "band": visits.bands,
            "keys": keys,
        }

    is_shared = F.min("owner") != F.max("owner")
    segment_counts = materialize(
        map_texts(texts, sketch_batch, "owner bigint, band bigint, keys array<bigint>")
        .select("owner", "band", F.explode("keys").alias("key"))
        .groupBy("key", "band")
        .agg(
            F.min("owner").alias("pivot"),
            F.when(is_shared, F.count("*")).alias("frequency"),
        )
        .groupBy(
            "pivot", "band", "frequency", F.when(F.isnotnull("frequency"), F.col("key"))
        )
        .count()
        .toDF("pivot", "band", "frequency", "key", "segments")
    )
    unique_counts = (
        segment_counts.where(F.isnull("key"))
        .groupBy(F.col("pivot").alias("owner"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "segments"))).alias(
                "private"
            )
        )
    )
    return unique_counts, segment_counts.where(F.isnotnull("key")).drop("segments")


def _compute_set_features(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    """Compute each set's size and digest, plus shingles and probe keys for candidate sets."""
    sets = ShingleSets.of_texts(batch["text"], similarity.shingle_words)
    visits = BandVisits.of(sets.sizes, similarity)
    by_band = [dict(counts or ()) for counts in batch["private"].to_pylist()]
    unique_counts = [
        by_band[n].get(band, 0)
        for n, band in zip(visits.sets, visits.bands, strict=True)
    ]
    shared_needed = visits.tolerances + 1 - np.array(unique_counts, np.int64)
    visits, shared_needed = (
        visits.where(shared_needed > 0),
        shared_needed[shared_needed > 0],
    )

    keys = to_list_array(sets.segment_keys(visits), lengths_to_offsets(visits.segments))
    probes = pa.record_batch(
        {"band": visits.bands, "shared_needed": shared_needed, "keys": keys}
    )
    probe_counts = np.bincount(visits.sets, minlength=len(batch))
    candidates = sets.take(np.flatnonzero(probe_counts))
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sets.sizes,
        "digest": sets.digests(),
        "shingles": to_binary_array(
            candidates.hashes, lengths_to_offsets(sets.sizes * (probe_counts > 0))
        ),
        "probes": to_list_array(
            probes.to_struct_array(), lengths_to_offsets(probe_counts)
        ),
    }


def _build_neighbourhoods(
    candidates: DataFrame, shared_segments: DataFrame, block_sets: int
) -> DataFrame:
    """Assign sets to neighbourhoods by `pivot`, drop singletons and add the number of `blocks`."""
    member_cols = ("digest", "node", "n_shingles")
    segments = candidates.select(*member_cols, F.inline("probes")).select(
        *member_cols, "band", "shared_needed", F.explode("keys").alias("key")
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("digest", "band").orderBy("frequency", "key")
    )
    members = materialize(
        segments.join(shared_segments, ["key", "band"])
        .withColumn("rarity", rarity_rank)
        .where(F.col("rarity") <= F.col("shared_needed"))
        .select("pivot", *member_cols)
        .distinct()
    )
    n_blocks = F.ceil(
        F.greatest(F.count("*") / block_sets, F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    sizes = members.groupBy("pivot").agg(
        F.count("*").alias("sets"), n_blocks.alias("blocks")
    )
    return materialize(skew_join(members, sizes.where(F.col("sets") > 1), "pivot"))


def _find_components(
    members: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each linked `node` to its `component`, identified by the component's minimum node."""
    block = _hash_bucket(F.col("blocks"))
    sample_bucket = F.pmod(F.hash("digest", "pivot"), F.lit(REPRESENTATIVE_RATIO))
    target_blocks = F.array(
        block, F.when(sample_bucket == 0, F.shiftright(block, 1)).otherwise(block)
    )
    blocks = members.withColumn("block", F.explode(F.array_distinct(target_blocks)))
    components = _verify_candidates(blocks, shingles, similarity)

    multi_block_members = members.where(F.col("blocks") > 1)
    if multi_block_members.isEmpty():
        return components
    merged = _verify_candidates(
        _block_pairs(materialize(_relabel(multi_block_members, components))),
        shingles,
        similarity,
    )
    relabelled = _relabel(components.toDF("member", "node"), merged).select(
        "member", "node"
    )
    return merged.union(relabelled)


def _block_pairs(members: DataFrame) -> DataFrame:
    """Within each neighbourhood, pair the blocks outside the largest component with all blocks."""
    largest = (
        members.groupBy("pivot", "node")
        .count()
        .groupBy("pivot")
        .agg(F.max(F.struct("count", "node")).alias("largest"))
    )
    largest_share = F.col("largest.count") / F.col("sets")
    largest_blocks, other_blocks = (
        F.ceil(F.col("blocks") * share) for share in (largest_share, 1 - largest_share)
    )
    in_largest = F.col("node") == F.col("largest.node")
    block_id = F.when(
        in_largest, other_blocks + _hash_bucket(largest_blocks)
    ).otherwise(_hash_bucket(other_blocks))
    unresolved = skew_join(members, largest, "pivot").where(largest_share < 1)
    return _replicate_to_block_pairs(
        unresolved,
        block_id,
        F.when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks),
    )


def _replicate_to_block_pairs(
    members: DataFrame, block_id: Column, n_blocks: Column
) -> DataFrame:
    """Replicate each member for the first `n_blocks` blocks, encoding the block pair in `block`."""
    paired = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    lower = F.least(block_id, "partner")
    higher = F.greatest(block_id, "partner")
    return paired.withColumn("block", F.shiftleft(lower, 32) + higher)


def _verify_candidates(
    blocks: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs within each block and return the resulting connected components."""

    def build_spanning_forest(block: pa.Table) -> pa.Table:
        nodes = block["node"].combine_chunks()
        node_keys = [(node["id"], node["digest"]) for node in nodes.to_pylist()]
        distinct_keys = sorted(set(node_keys))
        label_by_key = {key: label for label, key in enumerate(distinct_keys)}
        labels = np.array([label_by_key[key] for key in node_keys])
        sets = ShingleSets.of_bytes(block["shingles"].to_pylist())
        merged_labels = ComparisonBlock(sets, similarity).merge(labels)
        roots = pa.array(distinct_keys, nodes.type).take(merged_labels)
        return pa.table({"node": nodes, "least": roots}).filter(merged_labels != labels)

    edges = (
        blocks.join(shingles, "digest")
        .select("pivot", "block", "node", "shingles")
        .groupBy("pivot", "block")
        .applyInArrow(build_spanning_forest, _EDGE_SCHEMA)
    )
    return connected_components(edges, "node", "least")


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("node", F.coalesce("component", "node")).drop("component")


def _hash_bucket(n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), n_buckets)
