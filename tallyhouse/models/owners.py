"""Owner entity resolution across misspelled names, added co-owners and changed mailing addresses.

1. Deduplicate sales into *mentions*: distinct pairs of primary owner name and address (``house``).
2. Block mentions that could refer to the same owner. All names in a block are similar, so each is
   compared only with the block's first, which keeps the number of comparisons linear.
3. Score each candidate pair, Fellegi-Sunter style, by weighing the expected true matches per mention
   at its comparison level against the expected coincidental matches. The latter are derived from
   name and address frequencies. The true match rate per level is learned without labels, by
   expectation maximization (EM).
4. Group accepted matches transitively into connected components.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    least,
    left,
    levenshtein,
    lit,
    min_by,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from tallyhouse.functions.text import empty_to_null, plain_capitals
from tallyhouse.operators.components import build_star_edges, with_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.spelling import assign_one_edit_groups
from tallyhouse.plans.property.addresses import parse_addresses
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

# Matches nicknames in quotes or parentheses, and everything from the first co-owner onward.
_NAME_EXTRAS_PATTERN = (
    r'(?s)"[^"]*"|\([^)]*\)|(?<=\S)\s+(?:&|AND\s|ET\s?(?:AL|UX|VIR)\b).*'
)

# Additive smoothing: the expected number of other owners sharing a name part seen in only one name.
_NAME_PSEUDOCOUNT = 0.1
_MAX_EDIT_DISTANCE = 2
# Comparison level labels, indexed by the ``kind`` column.
_COMPARISON_LEVELS = (
    "near name, other house",
    "near name, house unknown",
    "near name, same house",
    "same name, other house",
    "same name, house unknown",
    "same name, same house",
)
_EM_STEPS = 200
_BINS_PER_LOG = 10


def resolve_owners(raw_sales: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return uniqueid, ownername, owneraddress and the resolved owner per sale with an owner name.

    owner_id is the owner's lowest uniqueid, owner_name is the first spelling of their most frequent
    mention, and owner_sales is their number of sales. match_score is the highest probability among
    the accepted matches for the sale's mention, or null if the mention is unmatched.
    """
    sales = materialize(_normalize_owner_sales(raw_sales), "named-sales")
    mentions = sales.groupBy("name", "house").agg(
        F.min("uniqueid").alias("id"),
        count("*").alias("sales"),
        min_by("ownername", "uniqueid").alias("written"),
    )
    mentions = materialize(mentions, "mentions")
    num_mentions = max(mentions.count(), 1)
    comparisons = materialize(
        _compare_candidates(_build_name_profiles(mentions, num_mentions)), "comparisons"
    )
    match_rate = lit(_estimate_match_rates(comparisons, num_mentions))[col("kind")]
    scored = comparisons.withColumn("score", match_rate / (match_rate + col("chance")))
    matches = scored.filter(col("score") >= min_score)

    mention_scores = matches.select(
        explode(array("id", "anchor_id")).alias("id"), "score"
    )
    best_scores = mention_scores.groupBy("id").agg(F.max("score").alias("match_score"))
    clustered = with_components(mentions, "id", matches.select("id", "anchor_id"), "id")
    clustered = materialize(clustered.join(best_scores, "id", "left"), "owners")
    owners = clustered.groupBy("component").agg(
        F.min("id").alias("owner_id"),
        trim(min_by("written", struct(-col("sales"), "id"))).alias("owner_name"),
        F.sum("sales").alias("owner_sales"),
    )
    resolved = skew_join(clustered, owners, ["component"], "id")
    return skew_join(sales, resolved, ["name", "house"], "uniqueid").select(
        "uniqueid", "ownername", "owneraddress", *owners.columns[1:], "match_score"
    )


def _normalize_owner_sales(raw_sales: DataFrame) -> DataFrame:
    """Return sales with the primary owner's normalized ``name`` and ``house`` ('' if unknown)."""
    named_sales = raw_sales.filter(col("ownername").rlike(r"\S"))
    named_sales = named_sales.withColumn("_full", plain_capitals("ownername"))
    primary_name = regexp_replace(
        regexp_replace("_full", _NAME_EXTRAS_PATTERN, ""), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    return parse_addresses(named_sales, "owneraddress").select(
        "uniqueid",
        "ownername",
        "owneraddress",
        coalesce(empty_to_null(trim(primary_name)), "_full").alias("name"),
        concat_ws(" ", "house_number", "street").alias("house"),
    )


def _build_name_profiles(mentions: DataFrame, num_mentions: int) -> DataFrame:
    """Add name parts and term frequencies to each mention.

    ``namesakes`` is the expected number of other owners with this name, assuming its first word and
    the rest are independent. ``crowding`` is the fraction of all mentions with this address.
    """
    family_name = substring_index("name", " ", 1)
    name_parts = {
        "family": family_name,
        "given": substr("name", char_length(family_name) + 2),
    }
    parsed = mentions.drop("written").withColumns(name_parts)
    count_cols = [f"{part}_uses" for part in ("name", *name_parts, "house")]
    terms = parsed.select("id", "name", *name_parts, "house").toDF("id", *count_cols)
    terms = terms.unpivot("id", count_cols, "trait", "value")
    term_counts = skew_join(
        terms, terms.groupBy("trait", "value").count(), ["trait", "value"], "id"
    )
    pivot_exprs = [
        F.max(when(col("trait") == c, col("count"))).alias(c) for c in count_cols
    ]
    profiles = parsed.join(term_counts.groupBy("id").agg(*pivot_exprs), "id")

    family_count, given_count = (
        col(f"{part}_uses") - col("name_uses") + _NAME_PSEUDOCOUNT
        for part in name_parts
    )
    features = {
        "letters": replace("name", lit(" ")),
        "namesakes": family_count * given_count / num_mentions,
        "crowding": col("house_uses") / num_mentions,
    }
    return materialize(profiles.withColumns(features), "profiles")


def _build_blocks(profiles: DataFrame) -> DataFrame:
    """Build blocking keys for equal names, names one edit apart, and similar names at one address.

    At the same address, names are similar if they are equal after deleting at most one character
    from each, which also covers transpositions.
    """
    letters = col("letters")

    def build_deletion_key(position: Column) -> Column:
        return xxhash64(
            "house", concat(left(letters, position), substr(letters, position + 2))
        )

    address_keys = transform(sequence(lit(0), char_length(letters)), build_deletion_key)
    has_shared_address = (col("house") != "") & (col("house_uses") > 1)
    address_keys = when(has_shared_address, address_keys).otherwise(array())
    blocking_keys = array_append(address_keys, xxhash64(letters))
    key_blocks = profiles.select(
        "id", explode(array_distinct(blocking_keys)).alias("block")
    )
    names = materialize(
        profiles.groupBy("letters").agg(F.min("id").alias("id")), "names"
    )
    edit_blocks = assign_one_edit_groups(names, "letters").select(
        "id", xxhash64("edit_group")
    )
    return materialize(key_blocks.union(edit_blocks), "blocks")


def _compare_candidates(profiles: DataFrame) -> DataFrame:
    """Return the (id, anchor_id) candidate pairs with similar names.

    ``kind`` is the comparison level and ``chance`` is the expected number of coincidental matches.
    """
    candidates = (
        build_star_edges(_build_blocks(profiles), "id", "block", "id")
        .filter("a <> b")
        .distinct()
    )
    features = profiles.select(
        "id", struct("letters", "house", "namesakes", "crowding")
    )
    members = candidates.toDF("anchor_id", "id").join(features.toDF("id", "own"), "id")
    pairs = skew_join(
        members, features.toDF("anchor_id", "anchor"), ["anchor_id"], "id"
    )

    mention, anchor = col("own"), col("anchor")
    edit_distance = levenshtein(
        mention["letters"], anchor["letters"], _MAX_EDIT_DISTANCE
    )
    address_unknown = (mention["house"] == "") | (anchor["house"] == "")
    same_address = ~address_unknown & (mention["house"] == anchor["house"])
    comparison_level = (
        (edit_distance == 0).cast("int") * 3
        + same_address.cast("int") * 2
        + address_unknown.cast("int")
    )
    name_collisions = least(mention["namesakes"], anchor["namesakes"])
    random_match_rate = when(
        same_address, name_collisions * mention["crowding"]
    ).otherwise(name_collisions)
    similar_pairs = pairs.filter(edit_distance >= 0)
    return similar_pairs.select(
        "id",
        "anchor_id",
        comparison_level.alias("kind"),
        random_match_rate.alias("chance"),
    )


def _estimate_match_rates(comparisons: DataFrame, num_mentions: int) -> list[float]:
    """Estimate the true matches per mention for each comparison level.

    EM runs on the driver, over a histogram of a few thousand bins.
    """
    log_bin = floor(F.log("chance") * _BINS_PER_LOG).alias("level")
    histogram = comparisons.groupBy("kind", log_bin).count().toArrow()
    comparison_levels, log_bins, counts = (
        values.to_numpy() for values in histogram.columns
    )
    random_match_rates = np.exp((log_bins + 0.5) / _BINS_PER_LOG)
    expected_matches = counts / 2
    for _ in range(_EM_STEPS):
        rates = (
            np.bincount(comparison_levels, expected_matches, len(_COMPARISON_LEVELS))
            / num_mentions
        )
        expected_matches = (
            counts
            * rates[comparison_levels]
            / (rates[comparison_levels] + random_match_rates)
        )
    log.info(
        "Learned match rates: %s",
        dict(zip(_COMPARISON_LEVELS, rates.tolist(), strict=True)),
    )
    return rates.tolist()
