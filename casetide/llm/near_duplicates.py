"""Near-duplicate document detection using SuperMinHash, LSH banding, verification and union-find.

1. Compute a signature per document, and collapse documents with the same shingle set into one *node*.
2. Bucket nodes by band. Verify each node against only its bucket's first node, using the full shingle
   sets, so the work stays linear under skew, even if one bucket holds a third of the corpus.
3. Run union-find on the verified links. This resolves every bucket whose members are in one component.
4. Search the remaining buckets exactly for links between components (``find_component_links``).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.arrays import Batches, chunks, matrix_to_lists
from casetide.llm.bridges import SimilarityConfig, find_component_links
from casetide.llm.documents import (
    KEY,
    KEY_SCHEMA,
    key_columns,
    unwrap_documents,
    wrap_documents,
)
from casetide.llm.superminhash import band_keys, compute_signatures
from casetide.llm.union_find import components
from casetide.operators.groups import look_up
from casetide.workspace import materialise


@dataclass(frozen=True)
class LSHConfig:
    """Banding parameters for locality-sensitive hashing.

    Two sets with similarity ``s`` share no bucket with a probability of about ``(1 - s**width)**bands``.
    With the defaults, this false negative rate is 3e-6 at 0.8 and below 1e-8 at 0.85.
    """

    bands: int = 32
    width: int = 5


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: LSHConfig = LSHConfig(),
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest id in the row's connected component, and rows with that id are
    flagged as ``kept``. Every link is verified on the full shingle sets of the complete texts.

    Null, empty and blank texts have no shingles and no links. Each row is compared by its own text, even
    if ids are duplicated. Null ids sort last. Other columns are ignored. Empty input produces empty output.
    """
    component_id = F.col("first.doc_id")
    return _with_group_representative(docs, similarity, banding).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: LSHConfig = LSHConfig(),
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id, with all columns."""
    representative_keys = (
        _with_group_representative(docs, similarity, banding)
        .filter(F.col("row") == F.col("first.row"))
        .select(KEY)
    )
    return unwrap_documents(
        wrap_documents(docs).join(representative_keys, KEY, "semi").dropDuplicates(KEY),
        docs.columns,
    )


def _with_group_representative(
    docs: DataFrame, similarity: SimilarityConfig, banding: LSHConfig
) -> DataFrame:
    """Return each row's sketch, with its group's representative row in the ``first`` column."""
    sketches = materialise(
        _compute_sketches(docs, similarity, banding).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    row_key = F.struct(*KEY, "row", "doc_id")
    distinct_sets = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(row_key).alias("first"))
    )
    nodes = materialise(distinct_sets.withColumn("node", F.col("first.row")))

    bands = sketches.select(F.col("row").alias("node"), "bands").join(
        nodes.select("node"), "node", "semi"
    )
    bucket_pairs = materialise(_pair_with_bucket_leaders(bands))
    pairs = bucket_pairs.select("leader", "node").distinct()
    candidates = nodes.join(
        pairs.select(F.explode(F.array("leader", "node")).alias("node")).distinct(),
        "node",
    )
    texts = docs.select(*key_columns(), "text").join(
        candidates.select("node", "first.doc", "first.version"), KEY
    )
    texts = materialise(texts.dropDuplicates(KEY).select("node", "text"))

    initial_labels = components(_verify_pairs(pairs, texts, similarity))
    merged_labels = components(
        find_component_links(
            _find_unresolved_members(bucket_pairs, initial_labels).join(texts, "node"),
            similarity,
        )
    )
    labelled = materialise(
        _relabel_components(
            _relabel_components(nodes, F.col("node"), initial_labels),
            F.col("component"),
            merged_labels,
        )
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    digest_lookup = look_up(
        labelled.select("digest", "component"), representatives, ["component"]
    ).select("digest", "first")
    return look_up(sketches, digest_lookup, ["digest"]).withColumn(
        "first", F.coalesce("first", row_key)
    )


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, banding: LSHConfig
) -> DataFrame:
    def sketch_partition(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            shingle_sets = similarity.sets(chunk["text"])
            bucket_keys = band_keys(
                compute_signatures(shingle_sets, banding.bands * banding.width),
                banding.bands,
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in (*KEY, "doc_id")},
                    "n_shingles": shingle_sets.sizes,
                    "digest": [digest.tobytes() for digest in shingle_sets.digests()],
                    "bands": matrix_to_lists(bucket_keys.view(np.int64)),
                }
            )

    schema = f"{KEY_SCHEMA}, doc_id BIGINT, n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>"
    return docs.select(
        *key_columns(), F.col("doc_id").cast("long").alias("doc_id"), "text"
    ).mapInArrow(sketch_partition, schema)


def _pair_with_bucket_leaders(bands: DataFrame) -> DataFrame:
    """Pair the ``leader`` (smallest node) of each ``bucket`` with every other ``node`` in that bucket."""
    members = bands.select("node", F.explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = leaders.filter(F.col("size") > 1).drop("size")
    return look_up(members, shared_buckets, ["bucket"], "inner").filter(
        F.col("node") != F.col("leader")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold."""

    def verify_partition(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            is_similar = similarity.pairwise(chunk["leader_text"], chunk["text"])
            yield chunk.select(["leader", "node"]).filter(is_similar).rename_columns(
                ["a", "b"]
            )

    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("leader", "leader_text"), "leader"
    )
    return text_pairs.mapInArrow(verify_partition, "a BIGINT, b BIGINT")


def _find_unresolved_members(bucket_pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return non-leaders in buckets where they span multiple components, with their smallest leader as ``family``."""
    labelled = _relabel_components(bucket_pairs, F.col("node"), labels)
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = look_up(labelled, mixed_buckets, ["bucket"], "inner")
    return unresolved.groupBy("node", "component").agg(F.min("leader").alias("family"))


def _relabel_components(df: DataFrame, current: Column, labels: DataFrame) -> DataFrame:
    """Set ``component`` to the label of node ``current``, falling back to the node id if it has no links."""
    joined = look_up(df.withColumn("old", current), labels.toDF("old", "new"), ["old"])
    return joined.withColumn("component", F.coalesce("new", "old")).drop("old", "new")
