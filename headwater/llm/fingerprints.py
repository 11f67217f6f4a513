"""Document fingerprinting with closed syncmers (Edgar, 2021), using only native Spark expressions.

Syncmers are computed over words. A ``k``-gram is an anchor if its first or last ``s``-gram has the
minimum hash among its ``s``-grams. Selection is context-independent, so a passage has the same
anchors wherever it is copied. Anchors start at most ``k - s`` words apart, so two texts that share
``2k - s - 1`` consecutive words share an anchor.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    array_union,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from headwater.llm.corpus import sanitize_text
from headwater.llm.expressions import let

_HASH_BITS = 40
# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u9FFF"
_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]++|\S"
_ANCHORS_TYPE = "array<struct<position: int, hash: bigint>>"


@dataclass(frozen=True)
class SyncmerSelector:
    """Selects anchor ``k``-grams by ``s``-gram hash, at a density of about ``2 / (k - s + 1)``."""

    k: int = 8
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("syncmers need 0 < s < k")

    def anchors(self, text: Column) -> Column:
        """Return each anchor's ``(position, hash)`` in order; positions are 0-based word offsets.

        Case and whitespace differences are ignored. The text is padded with empty tokens at both
        ends, so even a single word has an anchor and the first positions are negative. Null texts
        and texts without words have no anchors.
        """
        padding = array_repeat(lit(""), self.k - 1)

        def select_anchors(words: Column) -> Column:
            hashes = let(concat(padding, words, padding), self._inner_hashes)
            selected = let(hashes, self._closed)
            return when(size(words) > 0, selected).otherwise(
                array().cast(_ANCHORS_TYPE)
            )

        return let(
            regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0), select_anchors
        )

    def _inner_hashes(self, words: Column) -> Column:
        starts = sequence(lit(0), size(words) - self.s)
        return transform(
            starts, lambda i: xxhash64(*(words[i + offset] for offset in range(self.s)))
        )

    def _closed(self, hashes: Column) -> Column:
        last_offset = self.k - self.s

        def slice_hashes(i: Column) -> Column:
            return F.slice(hashes, i + 1, last_offset + 1)

        def is_closed(i: Column) -> Column:
            return least(hashes[i], hashes[i + last_offset]) == array_min(
                slice_hashes(i)
            )

        def build_anchor(i: Column) -> Column:
            digest = shiftrightunsigned(xxhash64(slice_hashes(i)), 64 - _HASH_BITS)
            return struct((i - (self.k - 1)).alias("position"), digest.alias("hash"))

        starts = sequence(lit(0), size(hashes) - last_offset - 1)
        return transform(F.filter(starts, is_closed), build_anchor)


def fingerprint_documents(
    documents: DataFrame, syncmers: SyncmerSelector = SyncmerSelector()
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``anchors`` for every row, including duplicates.

    Null and empty texts have no anchors, null ids are preserved, and empty input returns no rows.
    """
    return documents.select(
        "doc_id", syncmers.anchors(sanitize_text()).alias("anchors")
    )


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` entries with hexadecimal hashes."""
    entries = transform(anchors, lambda x: concat_ws(":", x.position, F.hex(x.hash)))
    return array_join(entries, ",")


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = size(array_intersect(left.hash, right.hash))
    union_size = size(array_union(left.hash, right.hash))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_passages(
    left: Column, right: Column, syncmers: SyncmerSelector = SyncmerSelector()
) -> Column:
    """Align two fingerprints and return ``(left_start, right_start, words)`` per shared passage.

    A passage is a chain of adjacent or overlapping matched anchors, all shifted by the same number
    of words. A passage at the start or end of both texts extends into their padding.

    Every occurrence of a shared anchor, in either text, belongs to a passage. Duplicate anchors are
    paired in order, and extra occurrences on one side are paired backwards from the last on each
    side. This keeps the output linear in text length, but reordered duplicates may split a passage.
    """

    def tag_side(anchors: Column, side: int) -> Column:
        return transform(
            anchors,
            lambda x: struct(
                x.hash.alias("hash"),
                lit(side).alias("side"),
                x.position.alias("position"),
            ),
        )

    def match_anchors(merged: Column) -> Column:
        def is_group_boundary(i: Column) -> Column:
            prev = get(merged, i - 1)
            curr = get(merged, i)
            return coalesce(
                (curr.hash != prev.hash) | (curr.side != prev.side), lit(True)
            )

        def pair_occurrences(start: Column, middle: Column, end: Column) -> Column:
            max_rank = greatest(middle - start, end - middle) - 1

            def get_position(
                rank: Column, group_start: Column, group_end: Column
            ) -> Column:
                from_end = group_end - 1 - (max_rank - rank) % (group_end - group_start)
                i = when(group_start + rank < group_end, group_start + rank).otherwise(
                    from_end
                )
                return merged[i].position

            def build_pair(rank: Column) -> Column:
                left_pos = get_position(rank, start, middle)
                right_pos = get_position(rank, middle, end)
                return struct(
                    (right_pos - left_pos).alias("shift"), left_pos.alias("position")
                )

            return transform(sequence(lit(0), max_rank), build_pair)

        def match_groups(offsets: Column) -> Column:
            # A shared hash forms two consecutive groups: left occurrences, then right occurrences.
            def match_next_group(start: Column, i: Column) -> Column:
                middle = get(offsets, i + 1)
                end = get(offsets, i + 2)
                is_shared = get(merged, start).hash == get(merged, middle).hash
                return when(is_shared, pair_occurrences(start, middle, end))

            return sort_array(
                flatten(array_compact(transform(offsets, match_next_group)))
            )

        return let(
            F.filter(sequence(lit(0), size(merged)), is_group_boundary), match_groups
        )

    def chain_matches(matches: Column) -> Column:
        def find_endpoints(direction: int) -> Column:
            def is_endpoint(match: Column, i: Column) -> Column:
                neighbor = get(matches, i + direction)
                is_contiguous = F.abs(match.position - neighbor.position) <= syncmers.k
                return ~(match.shift.eqNullSafe(neighbor.shift) & is_contiguous)

            return F.filter(matches, is_endpoint)

        def build_passage(first: Column, last: Column) -> Column:
            return struct(
                first.position.alias("left_start"),
                (first.position + first.shift).alias("right_start"),
                (last.position - first.position + syncmers.k).alias("words"),
            )

        return sort_array(
            zip_with(find_endpoints(-1), find_endpoints(1), build_passage)
        )

    return let(
        let(sort_array(concat(tag_side(left, 0), tag_side(right, 1))), match_anchors),
        chain_matches,
    )
