"""Exact similarity joins on names that avoid an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_repeat,
    bool_and,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    left,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from portledger.operators.cleaning import union_by_name
from portledger.operators.joins import disable_broadcast
from portledger.session import shuffle_partitions
from portledger.sources.scratch import save, save_and_test

# Performance tuning only: these settings do not change which pairs are found.
SMALL_BUCKET = 256
MAX_SIGNATURE_PIECES = 6
MAX_SIGNATURES_PER_NAME = 256

_KNOWN_IS_LONGER, _KNOWN_IS_SHORTER = -1, -2


def _repartition_names(names: DataFrame) -> DataFrame:
    """Repartition a single column of names across all tasks. It is small, but each name explodes to dozens of rows."""
    return names.toDF("name").repartition(
        shuffle_partitions(names.sparkSession), xxhash64("name")
    )


def _build_edit_keys(
    names: DataFrame, deletion_tag: int, full_name_tag: int
) -> DataFrame:
    """Build join keys (``tag``, ``rest``). Given opposite tags, names at edit distance 1 share exactly one key."""
    name, position = col("name"), col("place")
    positions_df = names.select(
        "name", explode(sequence(lit(0), F.length(name))).alias("place")
    )
    remainder = concat(left(name, position - 1), substr(name, position + 1))
    # Deleting any character in a run of repeats gives the same string, so only the first one emits a deletion key.
    is_run_start = (position == 1) | (
        substring(name, position, 1) != substring(name, position - 1, 1)
    )
    tags = (
        when(position == 0, array(lit(full_name_tag)))
        .when(is_run_start, array(position, lit(deletion_tag)))
        .otherwise(array(position))
    )
    keys_df = positions_df.select(
        "name", remainder.alias("rest"), explode(tags).alias("tag")
    )
    return keys_df.withColumn("hash", xxhash64("tag", "rest"))


def find_one_edit_matches(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Return each unknown ``name`` one edit from a known name, with its number of ``matches`` and the ``lowest`` one.

    An edit is a character insertion, deletion or substitution. The inputs must be disjoint, each a single column of
    distinct names. Known names are aggregated before the join, so a name with many matches still joins one row per key.
    """
    join_keys = ["hash", "tag", "rest"]
    known_keys_df = _build_edit_keys(
        _repartition_names(known), _KNOWN_IS_LONGER, _KNOWN_IS_SHORTER
    )
    known_keys_df = known_keys_df.groupBy(join_keys).agg(
        count("*").alias("matches"), F.min("name").alias("lowest")
    )
    matched_df = _build_edit_keys(
        _repartition_names(unknown), _KNOWN_IS_SHORTER, _KNOWN_IS_LONGER
    ).join(disable_broadcast(known_keys_df), join_keys)
    return matched_df.groupBy("name").agg(
        F.sum("matches").alias("matches"), F.min("lowest").alias("lowest")
    )


def _build_sorted_ngrams(names: DataFrame, ngram_size: int) -> DataFrame:
    """Return each ``name`` with its distinct character n-grams as ``pieces``, sorted by ascending frequency.

    Each n-gram also sets a bit in the 64-bit mask ``bits``, which rules out most dissimilar pairs without comparing
    their n-grams.
    """
    start_positions = sequence(lit(1), F.length("name") - ngram_size + 1)
    ngrams = array_distinct(
        transform(start_positions, lambda start: substring("name", start, ngram_size))
    )
    ngrams_df = names.filter(F.length("name") >= ngram_size).select(
        "name", explode(ngrams).alias("piece")
    )
    frequencies_df = ngrams_df.join(save(ngrams_df.groupBy("piece").count()), "piece")
    sorted_by_frequency = sort_array(collect_list(struct("count", "piece")))
    bitmask = expr("bit_or(shiftleft(1L, pmod(hash(piece), 64)))")
    return frequencies_df.groupBy("name").agg(
        sorted_by_frequency["piece"].alias("pieces"), bitmask.alias("bits")
    )


def _init_signatures(ngram_sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Create an empty signature per name, with its candidate n-grams (``ahead``) and its skip budget (``spare``)."""
    size = F.size("pieces")
    max_misses = floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    ).cast("int")
    # Pad all names identically so that short names have enough n-grams for the longest signature.
    padded_ngrams = concat("pieces", array_repeat(lit(""), MAX_SIGNATURE_PIECES))
    return ngram_sets_df.select(
        "name",
        size.alias("size"),
        "bits",
        max_misses.alias("misses"),
        max_misses.alias("spare"),
        (max_misses + 1.0).alias("signatures_if_grown"),
        F.slice(padded_ngrams, 1, max_misses + MAX_SIGNATURE_PIECES).alias("ahead"),
        lit(0).cast("long").alias("signature"),
    )


def _grow(signatures_df: DataFrame, length: int) -> DataFrame:
    """Extend each signature to ``length`` n-grams, emitting every extension within the name's skip budget."""
    skipped = col("skipped")
    extensions_df = signatures_df.select(
        "*", posexplode(F.slice("ahead", 1, col("spare") + 1)).alias("skipped", "piece")
    )
    return extensions_df.withColumns(
        {
            "signature": xxhash64("signature", "piece"),
            "ahead": F.slice("ahead", skipped + 2, F.size("ahead")),
            "spare": col("spare") - skipped,
            "signatures_if_grown": col("signatures_if_grown")
            * (col("misses") + length + 1)
            / (length + 1),
        }
    ).drop("skipped", "piece")


def _meetings(members: DataFrame, small_bucket: int) -> DataFrame:
    """Self-join each bucket, pairing each name whose signature is final (``one``) with every member (``other``).

    To mitigate skew, a large bucket is split into blocks of about ``small_bucket`` names. Each pair of blocks has its
    own join key, which spreads the work across all tasks.
    """
    num_blocks = ceil(col("count") / small_bucket)
    block_id = pmod(xxhash64("name"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    name_struct = struct(
        "name", "size", "bits", "grows", expr("size - misses + spare AS unskipped")
    )
    join_keys = ["signature", "block", "other_block"]
    num_partitions = shuffle_partitions(members.sparkSession)
    left_df = (
        members.filter("NOT grows")
        .select("signature", block_id, all_block_ids, name_struct)
        .toDF(*join_keys, "one")
    )
    right_df = members.select("signature", all_block_ids, block_id, name_struct).toDF(
        *join_keys, "other"
    )
    return left_df.repartition(num_partitions, *join_keys).join(
        disable_broadcast(right_df), join_keys
    )


def _pair_within_buckets(
    members: DataFrame, threshold: Fraction, small_bucket: int
) -> DataFrame:
    """Pair names whose signature is final with the rest of their bucket, pruning pairs that cannot reach ``threshold``.

    The size difference and the Hamming distance of ``bits`` are both lower bounds on the number of differing n-grams.
    For the signature made of a pair's first shared n-grams, no n-gram skipped by either name can be shared.
    """
    pairs_df = _meetings(members.filter("any_stops"), small_bucket)
    scaled_max_overlap = least("one.unskipped", "other.unskipped") * (
        threshold.numerator + threshold.denominator
    )
    pairs_df = pairs_df.filter(
        scaled_max_overlap >= expr("one.size + other.size") * threshold.numerator
    )
    min_difference = expr(
        "greatest(abs(one.size - other.size), bit_count(one.bits ^ other.bits))"
    )
    max_difference_ratio = (1 - threshold) / (1 + threshold)
    is_within_bound = (
        min_difference * max_difference_ratio.denominator
        <= expr("one.size + other.size") * max_difference_ratio.numerator
    )
    is_canonical_pair = expr("other.grows OR one.name < other.name")
    ordered_names = [
        least("one.name", "other.name").alias("name_a"),
        greatest("one.name", "other.name").alias("name_b"),
    ]
    return pairs_df.filter(is_within_bound & is_canonical_pair).select(*ordered_names)


def _generate_candidate_pairs(
    ngram_sets_df: DataFrame, threshold: Fraction, small_bucket: int
) -> DataFrame:
    """Generate a superset of the similar name pairs using prefix filtering.

    Only a few of a name's n-grams can be missing from a similar name. The first k n-grams that two similar names share
    therefore appear early in both, and both emit that combination as a signature. Signatures start with one n-gram.
    In oversized buckets they are extended by another, which splits the bucket without losing any pair.
    """
    active_df = _init_signatures(ngram_sets_df, threshold)
    pair_dfs = []
    for length in range(1, MAX_SIGNATURE_PIECES + 1):
        signatures_df = _grow(active_df, length)
        can_extend = lit(length < MAX_SIGNATURE_PIECES) & (
            col("signatures_if_grown") <= MAX_SIGNATURES_PER_NAME
        )
        has_final_signature = (
            ~bool_and(can_extend) | (count("*") <= small_bucket)
        ).alias("any_stops")
        buckets_df = save(
            signatures_df.groupBy("signature")
            .agg(count("*").alias("count"), has_final_signature)
            .filter("count > 1")
        )
        bucketed_df = signatures_df.join(buckets_df, "signature").withColumn(
            "grows", can_extend & (col("count") > small_bucket)
        )
        members, needs_extension = save_and_test(bucketed_df, "grows")
        pair_dfs.append(_pair_within_buckets(members, threshold, small_bucket))
        active_df = members.filter("grows").drop("grows", "count", "any_stops")
        if not needs_extension:
            break
    return union_by_name(pair_dfs).distinct()


def find_similar_names(
    names: DataFrame,
    threshold: Fraction,
    ngram_size: int = 3,
    small_bucket: int = SMALL_BUCKET,
) -> DataFrame:
    """Return all pairs ``name_a`` < ``name_b`` whose ``similarity`` is at least ``threshold``.

    ``names`` is a single column of distinct names. Similarity is the Jaccard index of their character n-grams.
    """
    ngram_sets_df = save(_build_sorted_ngrams(_repartition_names(names), ngram_size))
    pairs_df = _generate_candidate_pairs(ngram_sets_df, threshold, small_bucket)
    for side in ("a", "b"):
        pairs_df = pairs_df.join(
            ngram_sets_df.selectExpr(
                f"name AS name_{side}", f"pieces AS pieces_{side}"
            ),
            f"name_{side}",
        )
    overlap = F.size(array_intersect("pieces_a", "pieces_b"))
    total_size = F.size("pieces_a") + F.size("pieces_b")
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return pairs_df.filter(is_similar).select(
        "name_a", "name_b", (overlap / (total_size - overlap)).alias("similarity")
    )
