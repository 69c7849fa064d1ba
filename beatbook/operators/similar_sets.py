"""Link code sets with a Jaccard similarity of at least 0.75, without comparing all pairs.

A thousand near-duplicates form half a million similar pairs, but a thousand links give the same
connected components. `spanning_links` finds such links exactly, using two strategies:

* A short set is indexed by each of its *cores*: the subsets left by dropping up to a quarter of its codes.
  Whether two sets with the same core are similar follows from their sizes alone, so it is enough to link
  each to the previous and next similar set in time.
* Long sets have too many cores, so they are bucketed by covering signatures (R. Pagh, "Locality-sensitive
  hashing without false negatives", 2016). Similar sets always share a signature, and others rarely do.
  A bucket that still holds many unrelated sets is refined with another, independent signature.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from beatbook.operators.counting import count_by_keys
from beatbook.operators.once import with_expensive_columns
from beatbook.operators.ordered import Next, OrderedWindow, Previous, Total
from beatbook.operators.skew import GrowingLookup, ensure_parallelism
from beatbook.sources.workspace import checkpoint

# A short set drops at most two codes. A set needs at least 3/4 of this size to be similar to a long one.
_LONG_SET_SIZE = 12
_MAX_DROPPED = 2

# Signatures with this many bits tolerate up to `_BITS - 1` differences.
_BITS = 5
# Part counts are rounded up to powers of this value so that sets of similar size have a few in common.
_PARTS_STEP = 1.25

# A bucket is refined if more than this many sets fail to match its pivot, since each would be compared with the whole bucket.
# Each refinement reduces unrelated pairs about 10,000-fold; pairs left after the last one are compared exhaustively.
_MAX_PIVOT_MISMATCHES = 8
_MAX_REFINEMENTS = 3


def similarity(a: str, b: str) -> str:
    """Return SQL for the Jaccard similarity of two code sets."""
    return f"size(array_intersect({a}, {b})) / size(array_union({a}, {b}))"


def spanning_links(sets: DataFrame, smallest: int, max_gap: int) -> DataFrame:
    """Return links ``(a, b)`` between nodes that give the same connected components as all similar pairs.

    `sets` has ``node``, ``block``, an integer ``day`` and ``codes``: a sorted array of at least `smallest`
    distinct codes, none empty or containing a space. Two rows are a similar pair if their codes are similar,
    their blocks are equal and their days are at most `max_gap` apart. Every link represents such a pair.
    """
    links = _links_by_core(sets, smallest, max_gap).union(
        _links_by_signature(sets, max_gap)
    )
    return (
        links.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _links_by_core(sets: DataFrame, smallest: int, max_gap: int) -> DataFrame:
    slack_values = range(_MAX_DROPPED + 1)
    neighbours = {
        f"{direction}_{slack}": measure(
            f"IF(dropped <= {slack}, struct(day, node), NULL)"
        )
        for direction, measure in (("before", Previous), ("after", Next))
        for slack in slack_values
    }
    slack_cases = " ".join(
        f"WHEN {slack} THEN array(before_{slack}, after_{slack})"
        for slack in slack_values
    )
    explode_cores = functools.partial(_explode_cores, smallest)
    return (
        OrderedWindow.per_key(
            sets,
            ["core", "block"],
            ["day", "node", "dropped"],
            explode_cores,
            copies_harmless=True,
        )
        .add(n_sharing=Total("1"))
        .where("n_sharing > 1")
        .add(**neighbours)
        .rows()
        .selectExpr("node", "day", f"explode(CASE slack {slack_cases} END) AS other")
        .where(f"abs(other.day - day) <= {max_gap}")
        .selectExpr("node AS a", "other.node AS b")
    )


def _explode_cores(smallest: int, sets: DataFrame) -> DataFrame:
    """Explode each set into one row per core, using ``''`` as the placeholder for no dropped code.

    Sets that drop a and b codes to reach a core of size c are similar if c >= 3 (a + b). ``slack`` is the maximum b.
    """
    first_choices = "IF(droppable > 0, codes, array())"
    second_choices = (
        "IF(droppable > 1 AND place > 0, slice(codes, place + 1, size(codes)), array())"
    )
    return (
        sets.withColumn(
            "droppable",
            expr(f"IF(size(codes) < {_LONG_SET_SIZE}, size(codes) DIV 4, 0)"),
        )
        .selectExpr(
            "*", f"posexplode(array_prepend({first_choices}, '')) AS (place, first)"
        )
        .selectExpr("*", f"explode(array_prepend({second_choices}, '')) AS second")
        .withColumn("dropped", expr("int(first <> '') + int(second <> '')"))
        .withColumn("slack", expr("(size(codes) - dropped) DIV 3 - dropped"))
        .where(f"size(codes) - dropped + slack >= {smallest}")
        .selectExpr(
            "concat_ws(' ', array_remove(array_remove(codes, first), second)) AS core",
            "block",
            "day",
            "node",
            "dropped",
            f"int(least(slack, {_MAX_DROPPED})) AS slack",
        )
    )


def _links_by_signature(sets: DataFrame, max_gap: int) -> DataFrame:
    """Return the links that involve a long set. Identical sets already share a core, so they are deduplicated here.

    The sets in each signature bucket are first compared with one pivot. Those that match are connected
    through it, so only the unmatched sets have to be compared with the rest of the bucket.
    """
    candidates = GrowingLookup(
        sets.where(f"4 * size(codes) >= 3 * {_LONG_SET_SIZE}")
        .groupBy("block", "day", "codes")
        .agg(expr("min(node) AS node"))
        .withColumn("id", monotonically_increasing_id()),
        ["id"],
    )
    # Days at most `max_gap` apart fall in the same period or in adjacent ones.
    period = f"floor(day / {max_gap + 1})"
    to_refine = (
        ensure_parallelism(candidates.table)
        .selectExpr(
            "*", f"explode(sequence({period}, {period} + {min(max_gap, 1)})) AS period"
        )
        .selectExpr("id", "codes", "xxhash64(block, period) AS signature")
    )
    links = [sets.selectExpr("node AS a", "node AS b").limit(0)]
    to_compare = []
    for level in range(_MAX_REFINEMENTS + 1):
        if (members := _with_pivots(_build_signatures(to_refine, seed=level))) is None:
            break
        pivot_matches = GrowingLookup(
            _similar_pairs(members, candidates, max_gap), ["id", "other"]
        )
        links.append(pivot_matches.table.select("a", "b"))

        unmatched = pivot_matches.join(members, "left_anti").select(
            "signature", "id", "size"
        )
        should_refine = f"n > {_MAX_PIVOT_MISMATCHES} AND {level} < {_MAX_REFINEMENTS}"
        large_buckets = GrowingLookup(
            count_by_keys(unmatched, "signature").where(should_refine).drop("n"),
            ["signature"],
        )
        other_members = members.selectExpr(
            "signature", "id AS other", "size AS other_size"
        )
        other_members = large_buckets.join(other_members, "left_anti").hint("merge")
        to_compare.append(
            large_buckets.join(unmatched, "left_anti").join(other_members, "signature")
        )
        if large_buckets.is_empty():
            break
        to_refine = candidates.join(
            large_buckets.join(members, "left_semi").select("signature", "id"), "inner"
        )
        to_refine = ensure_parallelism(
            checkpoint(to_refine.select("id", "codes", "signature"))
        )
    if to_compare:
        pairs = functools.reduce(DataFrame.union, to_compare)
        links.append(_similar_pairs(pairs, candidates, max_gap).select("a", "b"))
    return functools.reduce(DataFrame.union, links)


def _with_pivots(signatures: DataFrame) -> DataFrame | None:
    """Return the rows of buckets that a long set shares with another set, with that pivot as ``other``; None if empty."""
    pivot = f"min(IF(size >= {_LONG_SET_SIZE}, id, NULL))"
    pivots = GrowingLookup(
        signatures.groupBy("signature")
        .agg(
            expr(f"IF(count(*) > 1, {pivot}, NULL) AS other"),
            expr(f"min_by(size, IF(size >= {_LONG_SET_SIZE}, id, NULL)) AS other_size"),
        )
        .where("other IS NOT NULL"),
        ["signature"],
    )
    return None if pivots.is_empty() else checkpoint(pivots.join(signatures, "inner"))


def _build_signatures(sets: DataFrame, seed: int) -> DataFrame:
    """Return refined ``(id, size, signature)`` rows; any similar pair that shared a signature still shares one.

    Similar sets differ in at most 2/7 of the larger one's size. Codes are hashed into enough parts
    that one part must hold fewer than `_BITS` of the differences. Each non-zero mask then selects the
    codes of a part whose hash has odd parity under it, and some mask selects none of the differences.
    """
    set_size = "size(hashes)"
    max_match_size = "(4 * size(hashes) DIV 3)"
    min_parts, max_parts = (
        f"2 * {size} DIV {7 * _BITS} + 1" for size in (set_size, max_match_size)
    )
    part_counts = f"transform(sequence({min_parts}, {max_parts}), n -> int(pow({_PARTS_STEP}, ceil(log({_PARTS_STEP}, n)))))"
    parts = (
        with_expensive_columns(
            sets, hashes=expr(f"transform(codes, code -> xxhash64({seed}, code))")
        )
        .selectExpr("*", f"explode(array_distinct({part_counts})) AS parts")
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
    )
    return (
        with_expensive_columns(
            parts,
            in_part=expr(
                f"filter(hashes, hash -> pmod(shiftright(hash, {_BITS}), parts) = part)"
            ),
        )
        .selectExpr("*", f"explode(sequence(1, {2**_BITS - 1})) AS mask")
        .selectExpr(
            "*", "filter(in_part, hash -> bit_count(hash & mask) % 2 = 1) AS selected"
        )
        .selectExpr(
            "id",
            "size(hashes) AS size",
            "xxhash64(signature, parts, part, mask, selected) AS signature",
        )
    )


def _similar_pairs(
    pairs: DataFrame, candidates: GrowingLookup, max_gap: int
) -> DataFrame:
    """Verify candidate pairs ``(id, other)`` and return the similar ones, with their nodes as ``a`` and ``b``."""
    min_size = "least(size, other_size)"
    max_size = "greatest(size, other_size)"
    pairs = pairs.where(
        f"{max_size} >= {_LONG_SET_SIZE} AND 4 * {min_size} >= 3 * {max_size}"
    )
    left_df = candidates.join(
        checkpoint(pairs.select("id", "other").distinct()), "inner"
    ).selectExpr(
        "other AS id", *(f"{name} AS one_{name}" for name in candidates.table.columns)
    )
    return (
        candidates.join(left_df, "inner")
        .where(
            f"one_block = block AND abs(one_day - day) <= {max_gap} AND {similarity('one_codes', 'codes')} >= 0.75"
        )
        .selectExpr("one_id AS id", "id AS other", "one_node AS a", "node AS b")
    )
