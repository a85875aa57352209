"""An exact edit-distance join that avoids all-pairs comparison within a group.

If a string is split into d + 1 segments, d edits leave at least one segment unchanged and near its original
position, so only strings that share such a segment are compared. See Li et al., "Pass-Join" (2011).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import skew_join


def join_within_distance(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    probe_col: str,
    target_col: str,
    max_distance: int,
) -> DataFrame:
    """Join rows with equal `keys` whose strings are at most `max_distance` edits apart, adding `distance`.

    A pair appears once for each segment it shares, so aggregate or deduplicate the result.
    """
    num_segments = max_distance + 1
    offsets = range(-max_distance, max_distance + 1)
    # At least one unchanged segment has no more edits than segments before it, and likewise after it.
    placements = [
        (index, length_diff, shift)
        for index in range(num_segments)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= index and abs(length_diff - shift) <= max_distance - index
    ]
    probe_segments = F.array_distinct(
        F.array(*[_segment(probe_col, num_segments, *args) for args in placements])
    )
    target_segments = F.array(
        *[_segment(target_col, num_segments, index) for index in range(num_segments)]
    )

    candidates = skew_join(
        probes.withColumn("_segment", F.explode(probe_segments)),
        targets.withColumn("_segment", F.explode(target_segments)),
        [*keys, "_segment"],
    )
    scored = candidates.withColumn(
        "distance", F.levenshtein(probe_col, target_col, max_distance)
    )
    return scored.filter(F.col("distance") >= 0).drop("_segment")


def _segment(
    text_col: str, num_segments: int, index: int, length_diff: int = 0, shift: int = 0
) -> Column:
    """Hash segment `index`, offset by `shift`, of a string that is `length_diff` code points longer than the target."""
    length = F.length(text_col) - length_diff
    start = F.floor(length * index / num_segments)
    end = F.floor(length * (index + 1) / num_segments)
    return F.xxhash64(
        length, F.lit(index), F.substr(text_col, start + shift + 1, end - start)
    )
