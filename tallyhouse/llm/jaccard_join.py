"""Cluster documents by the exact Jaccard similarity of their word shingles.

The prefixes of two similar sets overlap under *every* global token ordering (Rong et al.,
"Efficient and scalable processing of string similarity join", 2013). The first ordering generates
candidates through an inverted index. Candidates must pass the prefix filter under the remaining
orderings before their texts are fetched and compared. The index uses extended prefixes, in which
similar sets share many tokens, so documents with only incidental overlap are pruned before pairing.

Large clusters are never expanded into one row per pair:

* Documents with identical sets are deduplicated to one representative.
* Documents whose most common prefix token is the same high-frequency token form a *unit*; every
  other document is a singleton unit. Candidates are pairs of units.
* Units are partitioned into *blocks* of bounded size. One task compares a pair of blocks (a *tile*)
  as matrices and emits only the resulting connectivity.
* A multi-block unit is first compared with its most typical member, the *hub*. Members that match
  the hub are *settled* and skip comparison with each other, so a cluster of near-duplicates takes
  linear time.
"""

import functools
import itertools
import operator
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.batches import to_list_array, map_batches
from tallyhouse.llm.corpus import materialize_and_join, to_unique_documents
from tallyhouse.llm.hashing import lengths_to_offsets, ranges, unique_counts
from tallyhouse.llm.parcels import find_duplicate_entries
from tallyhouse.llm.shingles import (
    FREQUENCY_BITS,
    SimilarityConfig,
    frequency_slots,
    min_component_labels,
    prefix_length,
)
from tallyhouse.operators.components import component_labels
from tallyhouse.operators.joins import FAN_OUT_SLICE_ROWS, lookup_join, skew_join
from tallyhouse.sources.workspace import materialize

# A token is high-frequency if it appears in more than this many prefixes.
_CROWDED = 4


def similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    block_documents: int = 512,
    count_links: bool = False,
) -> DataFrame:
    """Link documents with Jaccard similarity >= ``threshold`` and find the connected components.

    Each document is a set of shingles of ``shingle_words`` words, with ASCII letters lowercased; a
    shorter text is a single shingle. ``orders`` and ``block_documents`` do not affect the result.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in its component. ``count_links`` adds ``n_links``, the number of directly linked documents.
    This disables the hub optimization, so runtime is quadratic in a near-duplicate cluster's size.

    Texts that are null or have no words are never linked, and empty input returns no rows. Rows are
    deduplicated by id, those with a null id are dropped, and other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or orders < 2:
        raise ValueError(
            "Give a threshold in (0, 1], a positive width and two or more orders."
        )
    similarity = SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(10**6), orders
    )
    texts = to_unique_documents(docs).select("doc_id", "text")
    frequencies = _broadcast_shingle_frequencies(texts, similarity)
    profiles = _build_set_profiles(texts, similarity, frequencies)
    duplicates = _find_exact_duplicates(profiles)
    weights = duplicates.groupBy("original").agg((count("*") + 1).alias("weight"))

    def add_weights(df: DataFrame, id_col: str) -> DataFrame:
        """Add ``weight``: the documents per representative if counting links, otherwise 1."""
        if not count_links:
            return df.withColumn("weight", lit(1).cast("long"))
        joined = materialize_and_join(
            df, weights.toDF(id_col, "weight"), id_col, "left"
        )
        return joined.fillna({"weight": 1})

    verify = functools.partial(
        _verify_candidates, add_weights(texts, "doc_id"), similarity, frequencies
    )
    unique_profiles = lookup_join(
        profiles, duplicates.select("doc_id"), ["doc_id"], "doc_id", "left_anti"
    )
    links = _find_similar_pairs(
        unique_profiles, similarity, block_documents, verify, settle=not count_links
    )

    sizes = profiles.select("doc_id", col("size").alias("n_shingles"))
    labeled = lookup_join(sizes, duplicates, ["doc_id"], "doc_id", "left")
    labeled = labeled.withColumn("node", coalesce("original", "doc_id"))
    labeled = materialize_and_join(
        labeled, _find_component_roots(links.select("a", "b")), "node", "left"
    )
    output_cols = [
        "doc_id",
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
    ]
    if not count_links:
        return labeled.select(output_cols)
    degrees = links.groupBy(col("b").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    with_degrees = materialize_and_join(
        add_weights(labeled, "node"), degrees, "node", "left"
    )
    return with_degrees.select(
        *output_cols, (zeroifnull("partners") + col("weight") - 1).alias("n_links")
    )


def _find_similar_pairs(
    profiles: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
    verify: Callable[[DataFrame], DataFrame],
    settle: bool,
) -> DataFrame:
    """Generate and verify candidate tiles for documents with distinct shingle sets."""
    postings = _build_inverted_index(profiles, similarity)
    members = _assign_blocks(_assign_units(postings), block_documents)
    links = []
    if (
        settle
        and not (multi_block_members := members.filter(col("blocks") > 1)).isEmpty()
    ):
        links.append(verify(_build_hub_tiles(multi_block_members)))
        members = _assign_blocks(
            _split_off_hub_matches(members, links[0]), block_documents
        )
    assignments = _assign_candidate_tiles(postings, members)
    links.append(
        verify(_apply_extra_prefix_filters(assignments, profiles, similarity.orders))
    )
    return functools.reduce(DataFrame.union, links)


def _broadcast_shingle_frequencies(
    texts: DataFrame, similarity: SimilarityConfig
) -> Broadcast:
    """Broadcast a fixed-size table of approximate, log-scaled shingle frequencies.

    Each batch only counts shingles that occur in more than one of its texts. This misses only rare
    shingles, and any token ordering gives the same result, so exact counts are unnecessary.
    """

    def count_repeated_shingles(batch: pa.RecordBatch):
        shingles, doc_counts = unique_counts(
            np.concatenate(similarity.sets(batch["text"].unique()))
        )
        yield frequency_slots(shingles[doc_counts > 1]), doc_counts[doc_counts > 1]

    counts = map_batches(
        texts, count_repeated_shingles, "slot long, holders long"
    ).groupBy("slot")
    log_count = ceil(log(4.0, F.sum("holders"))).cast("byte")
    slot_levels = (
        counts.agg(log_count.alias("level"))
        .withColumn("slot", col("slot").cast("int"))
        .toArrow()
    )
    table = np.zeros(2**FREQUENCY_BITS, np.uint8)
    table[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(table)


def _build_set_profiles(
    texts: DataFrame, similarity: SimilarityConfig, frequencies: Broadcast
) -> DataFrame:
    """Compute each shingle set's size, digest and prefixes.

    Prefixes used only for filtering truncate each rank to 32 bits.
    """

    def profile_batch(batch: pa.RecordBatch):
        shingle_sets = similarity.sets(batch["text"])
        index_prefixes = []
        filter_prefixes = []
        index_threshold = similarity.threshold - similarity.margin
        for shingles in shingle_sets:
            ranks = similarity.ranks(shingles, frequencies.value)
            index_prefixes.append(
                ranks[0, : prefix_length(len(shingles), index_threshold)].tobytes()
            )
            filter_prefixes.append(
                ranks[1:, : prefix_length(len(shingles), similarity.threshold)]
            )
        offsets = lengths_to_offsets([prefix.shape[1] for prefix in filter_prefixes])
        yield (
            batch["doc_id"],
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            index_prefixes,
            *[
                to_list_array(ranks.astype(np.int32), offsets)
                for ranks in np.hstack(filter_prefixes)
            ],
        )

    filter_fields = "".join(
        f", prefix{order} array<int>" for order in range(1, similarity.orders)
    )
    schema = f"doc_id long, size long, digest binary, prefix0 binary{filter_fields}"
    return materialize(map_batches(texts, profile_batch, schema), "profiles")


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Map each duplicate to its ``original``, the smallest id with the same shingle set."""
    digests = profiles.filter(col("size") > 0).select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    members = materialize_and_join(
        digests, groups.filter(col("n") > 1), "digest"
    ).select("doc_id", "original")
    return materialize(members.filter(col("doc_id") != col("original")), "copies")


def _build_inverted_index(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the first ordering's inverted index, pruning documents with too few shared tokens.

    ``reach`` is the maximum size of a set the document can match if they share no earlier token.
    """

    def build_postings(batch: pa.RecordBatch) -> list[np.ndarray]:
        prefixes = batch["prefix0"].to_pylist()
        lengths = np.array([len(prefix) // 8 for prefix in prefixes])
        ids, sizes = (
            np.repeat(batch[name].to_numpy(), lengths) for name in ("doc_id", "size")
        )
        return [
            np.frombuffer(b"".join(prefixes), np.uint64),
            ids,
            sizes,
            ranges(0, lengths),
        ]

    columns = ["token", "doc_id", "size", "place"]
    index_prefixes = profiles.select("doc_id", "size", "prefix0")
    shared = find_duplicate_entries(
        index_prefixes, build_postings, columns, sized_by="prefix0", bytes_per_entry=8
    )
    numer, denom = similarity.margin.as_integer_ratio()
    candidates = (
        shared.groupBy("doc_id", "size")
        .count()
        .filter(f"count * {denom} > size * {numer}")
    )
    numer, denom = similarity.threshold.as_integer_ratio()
    in_prefix = shared.filter(f"(size - place) * {denom} >= size * {numer}")
    max_match_size = expr(f"(size - place) * {numer + denom} div {numer} - size")
    postings = materialize_and_join(
        in_prefix, candidates.select("doc_id"), "doc_id", "left_semi", spread_by="token"
    )
    return materialize(postings.withColumn("reach", max_match_size), "postings")


def _assign_units(postings: DataFrame) -> DataFrame:
    """Assign each indexed document a ``unit`` and find the position of its first shared token."""
    frequent_tokens = postings.groupBy("token").count().filter(col("count") > _CROWDED)
    # Break frequency ties on the token's low bits so that all documents rank tokens consistently.
    sort_key = shiftleft("count", 24) + pmod("token", lit(2**24))
    members = materialize_and_join(postings, frequent_tokens, "token", "left").groupBy(
        "doc_id", "size"
    )
    return members.agg(
        coalesce(max_by("token", sort_key), xxhash64("doc_id")).alias("unit"),
        F.min("place").alias("place"),
        lit(False).alias("settled"),
    )


def _assign_blocks(members: DataFrame, block_documents: int) -> DataFrame:
    """Hash each member to a ``block`` and add its unit's ``documents`` and ``blocks`` counts."""
    members = materialize(
        members.select("doc_id", "size", "unit", "place", "settled"), "members"
    )
    # A long document counts as one document per thousand shingles.
    n_blocks = ceil(F.sum(ceil(col("size") / 1000)) / block_documents)
    units = members.groupBy("unit").agg(
        count("*").alias("documents"), n_blocks.alias("blocks")
    )
    with_counts = materialize_and_join(
        members, units.filter(col("documents") > 1), "unit", "left"
    )
    with_counts = with_counts.fillna({"documents": 1, "blocks": 1})
    return with_counts.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with its unit's hub, the member with the fewest unshared tokens."""
    hubs = members.groupBy("unit", "blocks").agg(
        F.min(struct("place", "doc_id")).alias("hub")
    )
    replicated_hubs = hubs.select(
        "unit", "hub.doc_id", _explode_block_ids("blocks").alias("block")
    )
    assignments = [
        side.select(
            xxhash64("unit", "block").alias("tile"),
            lit(is_left).alias("left"),
            "doc_id",
        )
        for side, is_left in ((replicated_hubs, True), (members, False))
    ]
    return assignments[0].union(assignments[1])


def _split_off_hub_matches(members: DataFrame, hub_links: DataFrame) -> DataFrame:
    """Move members that match their hub into a separate unit marked ``settled``."""
    linked_ids = hub_links.select(explode(array("a", "b")).alias("doc_id")).distinct()
    flagged = materialize_and_join(
        members, linked_ids.withColumn("linked", lit(True)), "doc_id", "left"
    )
    matches_hub = col("linked").isNotNull()
    return flagged.withColumns(
        {"settled": matches_hub, "unit": xxhash64("unit", matches_hub)}
    )


def _assign_candidate_tiles(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Assign documents to candidate tiles, returning one row per (tile, document).

    A document is paired with the blocks of every other unit that shares a token and passes the size
    and positional filters. Unless it is settled, it is also paired with its own unit's blocks. A
    block paired with itself is flagged ``alone`` and appears only on the left side.
    """
    block_postings = members.select("doc_id", "unit", "block", "blocks")
    block_postings = materialize_and_join(
        postings, block_postings, "doc_id", spread_by="token"
    )
    unit_postings = block_postings.groupBy("token", "unit", "blocks").agg(
        F.min("size"), F.max("reach")
    )
    unit_postings = unit_postings.toDF(
        "token", "other", "other_blocks", "other_size", "other_reach"
    )
    cross_unit = skew_join(
        block_postings,
        unit_postings,
        ["token"],
        "doc_id",
        slice_rows=FAN_OUT_SLICE_ROWS,
    )
    cross_unit = cross_unit.filter(
        "unit <> other AND size <= other_reach AND other_size <= reach"
    )
    within_unit = members.filter("documents > 1 AND NOT settled")
    candidates = cross_unit.select(
        "doc_id", "unit", "block", "other", "other_blocks"
    ).distinct()
    candidates = candidates.union(
        within_unit.select("doc_id", "unit", "block", "unit", "blocks")
    )

    block_key = array("unit", "block")
    other_key = array("other", "other_block")
    return candidates.withColumn(
        "other_block", _explode_block_ids("other_blocks")
    ).select(
        xxhash64(least(block_key, other_key), greatest(block_key, other_key)).alias(
            "tile"
        ),
        (block_key <= other_key).alias("left"),
        (block_key == other_key).alias("alone"),
        "doc_id",
    )


def _explode_block_ids(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _apply_extra_prefix_filters(
    seats: DataFrame, profiles: DataFrame, orders: int
) -> DataFrame:
    """Keep assignments for tiles whose sides share a prefix token in every remaining ordering."""

    def prefixes_overlap(prefix_col: str) -> Column:
        left = flatten(collect_list(when(col("left"), col(prefix_col))))
        right = flatten(collect_list(when(~col("left"), col(prefix_col))))
        return arrays_overlap(left, right)

    prefix_cols = [f"prefix{order}" for order in range(1, orders)]
    is_candidate = bool_and("alone") | functools.reduce(
        operator.and_, map(prefixes_overlap, prefix_cols)
    )
    tiles = materialize_and_join(
        profiles.select("doc_id", *prefix_cols), seats, "doc_id"
    ).groupBy("tile")
    tiles = tiles.agg(
        collect_list(struct("left", "doc_id")).alias("seats"), is_candidate.alias("ok")
    )
    return tiles.filter("ok").select("tile", inline("seats"))


def _verify_candidates(
    texts: DataFrame,
    similarity: SimilarityConfig,
    frequencies: Broadcast,
    seats: DataFrame,
) -> DataFrame:
    """Compare the documents in each tile and return a row for each linked document ``b``.

    ``seats`` holds the tile assignments. In the result, ``a`` is the smallest id connected to ``b``
    within the tile, and ``partners`` is the total weight of ``b``'s direct neighbors there.
    """

    def compare_tiles(batch: pa.RecordBatch):
        tile_docs = batch["seats"].flatten()
        shingle_sets = similarity.sets(tile_docs.field("text"))
        ids, is_left, weights = (
            tile_docs.field(i).to_numpy(zero_copy_only=False) for i in range(3)
        )
        root_ids, degrees = ids.copy(), np.zeros_like(ids)
        for start, end in itertools.pairwise(
            lengths_to_offsets(batch["seats"].value_lengths().to_numpy())
        ):
            left, right = np.flatnonzero(is_left[start:end]), np.flatnonzero(
                ~is_left[start:end]
            )
            left_sets, right_sets = (
                [shingle_sets[start + i] for i in side] for side in (left, right)
            )
            is_match = similarity.compare(
                left_sets, right_sets or left_sets, frequencies.value
            )
            a, b = np.nonzero(is_match if right_sets else np.triu(is_match, 1))
            a, b = left[a], (right if right_sets else left)[b]
            root_ids[start:end] = ids[start + min_component_labels(end - start, a, b)]
            np.add.at(
                degrees, start + np.append(a, b), weights[start + np.append(b, a)]
            )
        yield [column[degrees > 0] for column in (root_ids, ids, degrees)]

    docs_by_tile = (
        materialize_and_join(texts, seats, "doc_id").repartition("tile").groupBy("tile")
    )
    tiles = docs_by_tile.agg(
        sort_array(collect_list(struct("doc_id", "left", "weight", "text"))).alias(
            "seats"
        ),
        F.sum(octet_length("text")).alias("bytes"),
    )
    links = map_batches(
        tiles, compare_tiles, "a long, b long, partners long", sized_by="bytes"
    )
    return materialize(links, "links")


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest id in its connected component."""
    labels = materialize(component_labels(links), "labels")
    roots = labels.groupBy("label").agg(F.min("node").alias("root"))
    return materialize_and_join(labels, roots, "label", spread_by="node").select(
        "node", "root"
    )
