"""Near-duplicate clustering using an exact, grouped prefix join on word shingles.

Follows GroupJoin in Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). Two sets can meet the threshold
only if their prefixes (their rarest few shingles) overlap. Documents with the same size and prefix form a group. Group
pairs are filtered first, and only the members of the remaining candidate pairs are verified.

Document pairs are never shuffled. Groups are keyed by one prefix shingle (their anchor) and split into blocks of
bounded size. A Spark join on prefix shingles finds candidate anchor pairs; each pair of their blocks is then filtered,
expanded and verified in one call, which returns at most one link per document. For skewed anchors, a linear
preclustering pass connects near-duplicates first so that they are not compared with each other again.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ienami.llm.links import (
    compute_weighted_degrees,
    find_component_roots,
    find_connected_components,
)
from ienami.llm.ragged import from_list_array, parent_indices, local_indices
from ienami.llm.shingles import build_ordered_shingle_sets
from ienami.llm.tables import materialize_and_free_shuffle
from ienami.operators.components import connected_components
from ienami.operators.frames import prefix_columns
from ienami.operators.joins import skew_aware_join

BLOCK_ROWS = 256
BLOCK_SHINGLES = 400_000
# Minimum number of documents under one anchor for a precluster (`clan`) to justify dedicated blocks.
MIN_CLAN_ROWS = 16

_MEMBER_COLUMNS = ["node", "copies", "n_shingles", "shingles", "n_prefix", "group"]


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component) for each row.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text's shingles are its distinct n-grams of `width`
    words; a shorter text forms a single shingle. Two texts are linked if the Jaccard similarity of their shingle sets
    is greater than or equal to `threshold`, with no false negatives. `count_links` adds `n_links`, the number of other
    rows linked directly. This requires block-by-block comparison even of near-duplicates that are already connected.

    Null or blank texts have no shingles and no links. Rows with a null id have no links and a null component.
    Duplicate rows are all returned, with the same component. Other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    shingle_sets = materialize_and_free_shuffle(
        build_ordered_shingle_sets(docs, width, ratio).withColumn(
            "twins", _equivalence_key(ratio)
        )
    )
    candidates = shingle_sets.dropna(subset="twins")
    shared_columns = ("n_shingles", "shingles", "n_prefix", "anchor")
    members = materialize_and_free_shuffle(
        candidates.groupBy("twins")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(c).alias(c) for c in shared_columns),
        )
        .withColumn("group", F.xxhash64("n_shingles", _prefix_shingles()))
    )
    anchor_pairs = materialize_and_free_shuffle(
        _find_candidate_anchor_pairs(members, ratio)
    )
    members = members.withColumn("clan", F.lit(None).cast("long"))
    links = _verify_block_pairs(
        (
            members
            if count_links
            else _precluster_skewed_anchors(members, anchor_pairs, ratio)
        ),
        anchor_pairs,
        ratio,
    )

    output_columns = {"component_id": F.coalesce("component_id", "node")}
    if count_links:
        links = materialize_and_free_shuffle(links)
        degrees = links.groupBy(F.col("a").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        members = members.join(degrees, "node", "left")
        output_columns["n_links"] = (
            F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        )
    clusters = (
        members.join(find_connected_components(links), "node", "left")
        .withColumns(output_columns)
        .select("twins", *output_columns)
    )
    clustered = skew_aware_join(
        candidates.select("doc_id", "n_shingles", "twins"),
        clusters,
        ["twins"],
        spread_by=["doc_id"],
    )
    singletons = shingle_sets.filter(F.col("twins").isNull()).withColumns(
        {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
    )
    return clustered.union(singletons.select(*clustered.columns)).drop("twins")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from `cluster_near_duplicates`, with all its columns.

    Texts without words are never treated as near-duplicates. Rows with the same id and text are deduplicated.
    """
    clusters = materialize_and_free_shuffle(
        cluster_near_duplicates(docs, width, threshold)
    )
    duplicate_ids = materialize_and_free_shuffle(
        clusters.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    representatives = docs.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    if clusters.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return representatives.select("row.*")
    dedup_window = Window.partitionBy("doc_id", F.xxhash64("row.text")).orderBy(
        "doc_id"
    )
    return (
        representatives.withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .select("row.*")
    )


def meets_jaccard_threshold[T: (np.ndarray, Column)](
    overlap: T, size: T, other_size: T, threshold: Fraction
) -> T:
    """Check whether the set sizes and overlap give a Jaccard similarity >= `threshold`, using integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (size + other_size) * threshold.numerator
    )


def _prefix_shingles() -> Column:
    return F.slice("shingles", 1, F.col("n_prefix").cast("int"))


def _equivalence_key(threshold: Fraction) -> Column:
    """Build a key shared by linked, equal-sized sets that differ only in shingles unique to each.

    Only one representative per key needs to be compared.
    """
    size = F.col("n_shingles")
    singleton_id = F.when(
        ~meets_jaccard_threshold(
            F.size("shingles").cast("long"), size, size, threshold
        ),
        F.col("doc_id"),
    )
    key = F.struct(
        *(F.xxhash64(F.lit(seed), size, "shingles", singleton_id) for seed in range(2))
    )
    return F.when((F.col("n_prefix") > 0) & F.col("doc_id").isNotNull(), key)


def _find_candidate_anchor_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs `a_anchor` <= `b_anchor` whose groups share a prefix shingle and pass the positional filter."""
    groups = members.select(
        "group",
        "anchor",
        "n_shingles",
        F.size("shingles").alias("listed"),
        _prefix_shingles().alias("prefix"),
    )
    n_remaining = (F.col("listed") - F.col("position")).cast("long")
    # Maximum size of a matching set, scaled by the threshold's numerator, if this is the first shared shingle.
    size_bound = (
        n_remaining * (threshold.numerator + threshold.denominator)
        - F.col("n_shingles") * threshold.numerator
    )
    postings = (
        groups.dropDuplicates(["group"])
        .select("*", F.posexplode("prefix").alias("position", "shingle"))
        .groupBy("shingle", "anchor")
        .agg(
            (F.min("n_shingles") * threshold.numerator).alias("need"),
            F.max(size_bound).alias("room"),
        )
    )
    return (
        prefix_columns(postings, "a_", keep=["shingle"])
        .join(prefix_columns(postings, "b_", keep=["shingle"]), "shingle")
        .filter("a_anchor <= b_anchor AND a_need <= b_room AND b_need <= a_room")
        .select("a_anchor", "b_anchor")
        .distinct()
    )


def _assign_blocks(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members with their `block`, plus row and block counts (`n_rows`, `parts`) per `anchor` and `clan`."""
    n_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    sizes = materialize_and_free_shuffle(
        members.groupBy("anchor", "clan").agg(
            F.count("*").alias("n_rows"), n_blocks.alias("parts")
        )
    )
    skewed_keys = sizes.filter(F.col("parts") > 1)
    with_sizes = skew_aware_join(
        members,
        skewed_keys,
        ["anchor", "clan"],
        "left",
        spread_by=["node"],
        nulls_match=True,
    )
    salt = F.pmod(F.xxhash64("twins"), F.coalesce("parts", F.lit(1)))
    return with_sizes.withColumn("block", F.xxhash64("anchor", "clan", salt)), sizes


def _explode_blocks(sizes: DataFrame, side: str) -> DataFrame:
    """Explode into one row per block of `<side>_anchor` and `<side>_clan`, with the block id in column `<side>`."""
    exploded = sizes.withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{side}_parts") - 1))
    )
    return exploded.withColumn(
        side, F.xxhash64(f"{side}_anchor", f"{side}_clan", "part")
    )


def _precluster_skewed_anchors(
    members: DataFrame, anchor_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign a precluster id (`clan`) to the members of large connected components under skewed anchors.

    Members of each block are compared with each other and with the hubs of their anchor and its skewed neighbours.
    An anchor's hub is the member with the smallest proportion of shingles unique to it.
    """
    blocked_members, sizes = _assign_blocks(members)
    skewed_anchors = sizes.filter(F.col("parts") > 2)
    if skewed_anchors.isEmpty():
        return members

    skewed_members = skew_aware_join(
        blocked_members,
        skewed_anchors.select("anchor"),
        ["anchor"],
        "left_semi",
        spread_by=["node"],
    )
    centrality = F.struct(F.size("shingles") / F.col("n_shingles"), "n_prefix", "twins")
    hubs = skewed_members.groupBy("anchor").agg(
        F.max_by(F.struct(*_MEMBER_COLUMNS), centrality).alias("hub")
    )
    neighbours = anchor_pairs.union(
        anchor_pairs.select("b_anchor", "a_anchor")
    ).distinct()
    anchor_hub_pairs = neighbours.join(
        prefix_columns(skewed_anchors, "a_"), "a_anchor"
    ).join(prefix_columns(hubs, "b_"), "b_anchor")
    block_rows = skewed_members.select("block", *_MEMBER_COLUMNS).union(
        _explode_blocks(anchor_hub_pairs, "a").select("a", "b_hub.*")
    )
    links = _verify(
        block_rows.withColumns({"a": F.col("block"), "b": F.col("block")}), threshold
    )

    labels = materialize_and_free_shuffle(
        members.select("node", "anchor")
        .distinct()
        .join(connected_components(links), "node")
    )
    large_components = (
        labels.groupBy("anchor", "component")
        .count()
        .filter(F.col("count") >= MIN_CLAN_ROWS)
    )
    preclusters = skew_aware_join(
        labels,
        large_components,
        ["anchor", "component"],
        "left_semi",
        spread_by=["node"],
    )
    return members.drop("clan").join(
        materialize_and_free_shuffle(
            preclusters.withColumnRenamed("component", "clan")
        ),
        ["node", "anchor"],
        "left",
    )


def _verify_block_pairs(
    members: DataFrame, anchor_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return links connecting all similar members. Candidate block pairs within one precluster skip verification."""
    blocked_members, sizes = _assign_blocks(members)
    candidate_pairs = (
        anchor_pairs.join(prefix_columns(sizes, "a_"), "a_anchor")
        .join(prefix_columns(sizes, "b_"), "b_anchor")
        .filter(F.coalesce(F.col("a_clan") != F.col("b_clan"), F.lit(True)))
    )
    block_pairs = _explode_blocks(
        _explode_blocks(candidate_pairs, "a").hint("rebalance"), "b"
    ).filter("a_anchor < b_anchor OR a < b OR a = b AND a_n_rows > 1")
    pairs_by_block = block_pairs.select(
        "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block")
    )
    links = _verify(
        blocked_members.select("block", *_MEMBER_COLUMNS).join(pairs_by_block, "block"),
        threshold,
    )
    return links.union(members.dropna(subset="clan").select("node", "clan", F.lit(0)))


def _verify(seats: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare the members of each block pair and return a spanning forest of their links as edges (`a`, `b`).

    `seats` has one row per member per block pair. `n_links` is the weighted degree of node `a` within that pair.
    """

    def verify_block_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        columns = ("node", "copies", "block", "n_shingles", "n_prefix", "group")
        node, copies, block, size, n_prefix, group = (
            np.asarray(table[name]) for name in columns
        )
        shingles, lengths = from_list_array(table["shingles"])

        _, first_indices, group = np.unique(
            group, return_index=True, return_inverse=True
        )
        prefixes = _build_bitsets(
            shingles[local_indices(lengths) < np.repeat(n_prefix, lengths)], n_prefix
        )
        group_pair_mask = _filter_group_pairs(
            prefixes[first_indices],
            size[first_indices],
            (lengths - n_prefix)[first_indices],
            threshold,
        )

        left, right = (np.flatnonzero(block == side.as_py()) for side in key)
        candidate_mask = group_pair_mask[np.ix_(group[left], group[right])]
        a, b = np.nonzero(
            np.triu(candidate_mask, 1) if key[0] == key[1] else candidate_mask
        )
        a, b = left[a], right[b]
        if len(a):
            is_match = meets_jaccard_threshold(
                _intersection_sizes(_build_bitsets(shingles, lengths), a, b),
                size[a],
                size[b],
                threshold,
            )
            a, b = a[is_match], b[is_match]
        n_links = compute_weighted_degrees(a, b, copies)
        return pa.table(
            {
                "a": node,
                "b": node[find_component_roots(a, b, len(node))],
                "n_links": n_links,
            }
        ).filter(n_links > 0)

    return seats.groupBy("a", "b").applyInArrow(
        verify_block_pair, "a bigint, b bigint, n_links bigint"
    )


def _filter_group_pairs(
    prefixes: np.ndarray,
    sizes: np.ndarray,
    suffix_lengths: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of group pairs that pass the size filter and the overlap bound (shared prefix + longer suffix)."""
    a, b = np.nonzero(
        np.triu(
            meets_jaccard_threshold(
                np.minimum.outer(sizes, sizes), sizes[:, None], sizes, threshold
            )
        )
    )
    prefix_overlap = _intersection_sizes(prefixes, a, b)
    max_overlap = prefix_overlap + np.maximum(suffix_lengths[a], suffix_lengths[b])
    mask = np.zeros((len(sizes), len(sizes)), bool)
    mask[a, b] = mask[b, a] = (prefix_overlap > 0) & meets_jaccard_threshold(
        max_overlap, sizes[a], sizes[b], threshold
    )
    return mask


def _build_bitsets(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each list as a bitset of 64-bit words, with one bit per value that occurs in multiple lists."""
    _, value_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[value_ids]
    bit_indices = np.cumsum(counts > 1)[value_ids[is_shared]]
    n_words = int(bit_indices.max(initial=0)) // 64 + 1
    bitsets = np.zeros(len(lengths) * n_words, np.int64)
    np.add.at(
        bitsets,
        parent_indices(lengths)[is_shared] * n_words + (bit_indices >> 6),
        1 << (bit_indices & 63),
    )
    return bitsets.view(np.uint64).reshape(len(lengths), n_words)


def _intersection_sizes(
    bitsets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    n_batches = len(a) * bitsets.shape[1] // 2**18 + 1
    batches = zip(np.array_split(a, n_batches), np.array_split(b, n_batches))
    return np.concatenate(
        [
            np.bitwise_count(bitsets[x] & bitsets[y]).sum(axis=1, dtype=np.int64)
            for x, y in batches
        ]
    )
