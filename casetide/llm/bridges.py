"""Exact set-similarity join that finds links between components without enumerating document pairs.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with shingles sorted by ascending frequency, two
sets can match only if they share a shingle early enough to still reach the threshold. The filter runs
on *packs*, each either one large component or a group of similar small ones. A large family of texts is
therefore treated as one candidate, whether its members are linked or fall just below the threshold.
Candidate packs are then verified on their full shingle sets, in tiles of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.arrays import Batches, chunks, segment_sums, to_lists
from casetide.llm.superminhash import ShingleSets, shingle_sets
from casetide.operators.groups import look_up
from casetide.workspace import materialise

TILE_BYTES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in ``words``, and the minimum Jaccard similarity in ``percent`` for linking two texts."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def sets(self, texts: pa.Array) -> ShingleSets:
        return shingle_sets(texts, self.words)

    def holds(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether set pairs meet the Jaccard threshold, given their intersection size and summed sizes."""
        return (overlap > 0) & (100 * overlap >= self.percent * (size_sum - overlap))

    def pairwise(self, texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        """Return whether each row's pair of texts meets the Jaccard threshold."""
        left = self.sets(texts)
        right = self.sets(other_texts)
        overlap = [
            len(np.intersect1d(left[row], right[row], assume_unique=True))
            for row in range(len(texts))
        ]
        return self.holds(np.array(overlap), left.sizes + right.sizes)


def find_component_links(
    members: DataFrame, similarity: SimilarityConfig, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return component pairs ``a``, ``b`` with a link between their ``members`` (``node``, ``component``, ``text``).

    Members also have a ``family``, a numeric key that similar texts tend to share. It only affects performance.
    """
    members = materialise(members)
    prefixes = materialise(_build_prefix_index(members, similarity))
    packs = materialise(_assign_packs(members, prefixes, tile_bytes))
    pairs = materialise(
        _plan_tiles(
            _find_candidate_pairs(look_up(prefixes, packs, ["component"], "inner")),
            tile_bytes,
        )
    )

    # Hash each text to one block on its side of the join and replicate it across all blocks of the other side.
    hosts = pairs.selectExpr(
        "host AS pack",
        "host",
        "true AS at_home",
        "host_blocks AS own",
        "guest_blocks AS other",
    )
    guests = pairs.selectExpr("guest", "host", "false", "guest_blocks", "host_blocks")
    block_id = F.pmod(F.xxhash64("node"), "own")
    tile = F.when(F.col("at_home"), F.array(block_id, "met")).otherwise(
        F.array("met", block_id)
    )

    def compare_group(table: pa.Table) -> pa.Table:
        return _compare_tile(table.combine_chunks().to_batches()[0], similarity)

    return (
        members.join(packs.join(hosts.distinct().union(guests), "pack"), "component")
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("other") - 1)))
        .select("host", tile.alias("tile"), "at_home", "component", "text")
        .groupBy("host", "tile")
        .applyInArrow(compare_group, "a BIGINT, b BIGINT")
    )


def _build_prefix_index(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each component's prefix shingles: those that could be the first shared with a matching set.

    ``smallest`` is the minimum size of a set with that prefix shingle; ``accepts`` is the maximum size of a match.
    """

    def extract_shingles(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            sets = similarity.sets(chunk["text"])
            elements = to_lists(sets.elements.view(np.int64), sets.bounds)
            yield chunk.select(["node", "component"]).append_column(
                "shingles", elements
            )

    shingles = members.mapInArrow(
        extract_shingles, "node BIGINT, component BIGINT, shingles ARRAY<BIGINT>"
    ).select(
        "node",
        "component",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    # Shingles unique to one component cannot produce a link; drop them and treat them as first in the sort order.
    frequencies = (
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("component") < F.max("component")).alias("shared"),
        )
        .filter("shared")
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle")), asc=False
    )["shingle"]
    max_overlap = F.col("place").cast("long") + 1
    max_match_size = F.floor(
        max_overlap * (100 + similarity.percent) / similarity.percent
    ) - F.col("size")
    return (
        look_up(shingles, frequencies, ["shingle"], "inner")
        .groupBy("node", "component", "size")
        .agg(by_frequency_desc.alias("ordered"))
        .select("component", "size", F.posexplode("ordered").alias("place", "shingle"))
        .filter(100 * max_overlap >= similarity.percent * F.col("size"))
        .groupBy("shingle", "component")
        .agg(F.min("size").alias("smallest"), F.max(max_match_size).alias("accepts"))
    )


def _in_short_prefix() -> Column:
    """Return the shorter-prefix filter for a pair's smaller set, which must match a set at least its own size."""
    return F.col("smallest") <= F.col("accepts")


def _assign_packs(
    members: DataFrame, prefixes: DataFrame, tile_bytes: int
) -> DataFrame:
    """Assign each component in the prefix index to a ``pack`` and attach the pack's total ``bytes``."""
    short_prefix_flags = prefixes.groupBy("component").agg(
        F.max(_in_short_prefix()).alias("role")
    )
    pack_id = F.xxhash64(
        "family", "role", F.when(F.col("bytes") > tile_bytes, F.col("component"))
    )
    assignments = (
        members.groupBy("component")
        .agg(
            F.sum(F.octet_length("text")).alias("bytes"),
            F.min("family").alias("family"),
        )
        .join(short_prefix_flags, "component")
        .select("component", pack_id.alias("pack"), "bytes")
    )
    return look_up(
        assignments.drop("bytes"),
        assignments.groupBy("pack").agg(F.sum("bytes").alias("bytes")),
        ["pack"],
    )


def _find_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return pack pairs that pass the prefix filter, including self-pairs, with the larger pack as ``host``."""
    pack_prefixes = prefixes.groupBy(
        "shingle", F.struct("bytes", "pack").alias("side")
    ).agg(
        F.min("smallest").alias("smallest"),
        F.max("accepts").alias("accepts"),
        F.count("*").alias("components"),
    )
    short_prefixes = pack_prefixes.filter(_in_short_prefix()).select(
        "shingle", F.struct("*").alias("other")
    )
    return (
        pack_prefixes.join(short_prefixes, "shingle")
        .filter((F.col("side") != F.col("other.side")) | (F.col("components") > 1))
        .filter(
            (F.col("smallest") <= F.col("other.accepts"))
            & (F.col("other.smallest") <= F.col("accepts"))
        )
        .select(
            F.greatest("side", "other.side").alias("host"),
            F.least("side", "other.side").alias("guest"),
        )
        .distinct()
    )


def _plan_tiles(pairs: DataFrame, tile_bytes: int) -> DataFrame:
    """Add block counts to each pair: one for the ``host`` pack and one for all its ``guest`` packs combined."""
    guest_block_counts = pairs.groupBy("host").agg(
        F.ceil(F.sum("guest.bytes") / tile_bytes).alias("guest_blocks")
    )
    return look_up(pairs, guest_block_counts, ["host"]).select(
        F.col("host.pack").alias("host"),
        F.col("guest.pack").alias("guest"),
        F.ceil(F.col("host.bytes") / tile_bytes).alias("host_blocks"),
        "guest_blocks",
    )


def _compare_tile(batch: pa.RecordBatch, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's host and guest texts and return the linked component pairs, excluding self-links."""
    labels = batch["component"].to_numpy()
    is_host = batch["at_home"].to_numpy(zero_copy_only=False)
    links = set()
    if is_host.any() and not is_host.all():
        host_sets, guest_sets = (
            similarity.sets(batch["text"].filter(mask)) for mask in (is_host, ~is_host)
        )
        vocab, inverse = np.unique(host_sets.elements, return_inverse=True)
        for row, label in enumerate(labels[~is_host].tolist()):
            overlap = segment_sums(
                np.isin(vocab, guest_sets[row], assume_unique=True).take(inverse),
                host_sets.bounds,
            )
            linked = labels[is_host][
                similarity.holds(overlap, host_sets.sizes + len(guest_sets[row]))
            ]
            links.update((other, label) for other in linked.tolist() if other != label)
    a, b = np.array(sorted(links), np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
