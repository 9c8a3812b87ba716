"""Exact checks of whether two texts are within a given edit distance."""

from collections import defaultdict
from itertools import starmap

import numpy as np

from skyledger.llm import arrays

_ANCHOR_LENGTH = 12
_MAX_LOOKAHEAD = 512
_AFFIX_CHUNK_LENGTH = 32
# For smaller batches or longer texts, try greedy alignment before the batched comparison.
_MIN_BATCH_SIZE = 4
_MAX_BATCHED_LENGTH = 2048
_BITS_PER_BATCH = 2**17
# Number of dynamic programming (DP) columns to compute before pruning cells over the limit.
_STRIP_WIDTH = 128
# Below this total character count, computing the full DP matrices is cheaper than pruning.
_MIN_BANDED_BATCH_SIZE = 512


def within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most `limit`."""
    return bool(each_within_edit_distance(left, [right], np.array([limit]))[0])


def each_within_edit_distance(
    text: str, candidates: list[str], limits: np.ndarray
) -> np.ndarray:
    """Evaluate `within_edit_distance` for `text` and each candidate, with per-candidate limits.

    Common prefixes and suffixes do not affect the distance and are trimmed. Greedy alignment
    accepts near-duplicates in linear time. Ambiguous pairs, such as texts with shared lines, are
    compared in batches, and each comparison stops once it is certain to exceed its limit.
    """
    is_match = np.zeros(len(candidates), bool)
    by_affix = defaultdict(list)
    for i, candidate in enumerate(candidates):
        if abs(len(text) - len(candidate)) <= limits[i]:
            by_affix[_common_affix_lengths(text, candidate)].append(i)
    for (prefix_len, suffix_len), indices in by_affix.items():
        query = text[prefix_len : len(text) - suffix_len]
        targets = {
            i: candidates[i][prefix_len : len(candidates[i]) - suffix_len]
            for i in indices
        }
        if len(targets) < _MIN_BATCH_SIZE or len(query) > _MAX_BATCHED_LENGTH:
            is_match[indices] = [
                _aligns_greedily(query, targets[i], int(limits[i])) for i in indices
            ]
            indices = [i for i in indices if not is_match[i]]
        if sum(len(targets[i]) for i in indices) < _MIN_BANDED_BATCH_SIZE:
            is_match[indices] = [
                edit_distance(query, targets[i]) <= limits[i] for i in indices
            ]
            continue
        for chunk in arrays.iter_chunk_slices(
            limits[indices] + _STRIP_WIDTH, _BITS_PER_BATCH
        ):
            batch = indices[chunk]
            is_match[batch] = _within_band(
                query, [targets[i] for i in batch], limits[batch]
            )
    return is_match


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    mask = (1 << len(left)) - 1
    v_pos, v_neg = mask, 0
    for char in right:
        matches = char_masks.get(char, 0) | v_neg
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | mask ^ (diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | mask ^ (diag_zero | h_pos)) & mask
        v_neg = diag_zero & h_pos & mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def _within_band(text: str, candidates: list[str], limits: np.ndarray) -> np.ndarray:
    """Check each candidate against its limit using banded edit distance (Ukkonen, 1985).

    A DP cell stays active only while its cost plus the length difference of the remaining suffixes
    is within the limit. Active cells form a contiguous band in each column, and a pruned diagonal
    never becomes active again. For dissimilar texts the band narrows and soon becomes empty.
    """
    lengths = np.array([len(candidate) for candidate in candidates])
    starts = arrays.sizes_to_offsets(lengths + 1)
    codepoints = np.frombuffer(" ".join([*candidates, ""]).encode("utf-32-le"), "<u4")
    counts = np.minimum(lengths, limits) + 1
    text_ids = np.repeat(np.arange(len(candidates)), counts)
    rows = costs = arrays.concat_ranges(0 * counts, counts)
    column = 0
    while True:
        is_active = (
            costs + np.abs((lengths - len(text) + column)[text_ids] - rows)
            <= limits[text_ids]
        )
        text_ids = text_ids[is_active]
        rows = rows[is_active]
        costs = costs[is_active]
        strip = text[column : column + _STRIP_WIDTH]
        if not strip or not len(text_ids):
            return np.bincount(text_ids, minlength=len(candidates)) > 0

        band_offsets = arrays.run_offsets(text_ids)
        band_starts = band_offsets[:-1]
        band_sizes = np.diff(band_offsets)
        counts = np.minimum(
            band_sizes + len(strip),
            lengths[text_ids[band_starts]] - rows[band_starts] + 1,
        )
        offsets = arrays.sizes_to_offsets(counts)
        deltas = np.ones(offsets[-1], np.int8)
        deltas[arrays.concat_ranges(offsets[:-1], band_sizes - 1)] = np.diff(costs)[
            text_ids[1:] == text_ids[:-1]
        ]
        text_ids = np.repeat(text_ids[band_starts], counts)
        rows = arrays.concat_ranges(rows[band_starts], counts)
        sums = arrays.sizes_to_offsets(
            _advance_deltas(strip, codepoints[starts[text_ids] + rows], deltas, offsets)
        )
        costs = sums[:-1] + np.repeat(
            costs[band_starts] + len(strip) - sums[offsets[:-1]], counts
        )
        column += len(strip)


def _advance_deltas(
    strip: str, codepoints: np.ndarray, deltas: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Advance the vertical `deltas` of a DP column through the characters of `strip`.

    Columns of many matrices share one bit vector, each ending in a guard bit that stops carries.
    """
    is_used = np.ones(len(codepoints), bool)
    is_used[offsets[1:] - 1] = False
    mask = _bits_to_int(is_used)
    start_bits = _bits_to_int(np.roll(~is_used, 1))
    char_masks = {
        char: _bits_to_int(codepoints == ord(char)) & mask for char in set(strip)
    }
    v_pos = _bits_to_int(deltas > 0) & mask
    v_neg = _bits_to_int(deltas < 0) & mask
    for char in strip:
        matches = char_masks[char] | v_neg
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | mask ^ (diag_zero | v_pos)) << 1 | start_bits
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | mask ^ (diag_zero | h_pos)) & mask
        v_neg = diag_zero & h_pos & mask
    return _int_to_bits(v_pos, len(codepoints)) - _int_to_bits(v_neg, len(codepoints))


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _int_to_bits(value: int, count: int) -> np.ndarray:
    data = np.frombuffer(value.to_bytes(count // 8 + 1, "little"), np.uint8)
    return np.unpackbits(data, count=count, bitorder="little").view(np.int8)


def _common_affix_lengths(left: str, right: str) -> tuple[int, int]:
    """Return common prefix and suffix lengths, in whole chunks so similar pairs batch together."""
    prefix_len = 0
    suffix_len = 0
    max_start = min(len(left), len(right)) - _AFFIX_CHUNK_LENGTH
    while prefix_len <= max_start and right.startswith(
        left[prefix_len : prefix_len + _AFFIX_CHUNK_LENGTH], prefix_len
    ):
        prefix_len += _AFFIX_CHUNK_LENGTH
    while prefix_len + suffix_len <= max_start:
        chunk = slice(-suffix_len - _AFFIX_CHUNK_LENGTH, -suffix_len or None)
        if left[chunk] != right[chunk]:
            break
        suffix_len += _AFFIX_CHUNK_LENGTH
    return prefix_len, suffix_len


def _aligns_greedily(left: str, right: str, limit: int) -> bool:
    """Return whether greedy anchor matching with bounded lookahead needs at most `limit` edits."""
    gaps, left_pos, right_pos = [], 0, 0
    for start in range(0, len(left) - _ANCHOR_LENGTH + 1, _ANCHOR_LENGTH):
        if max(start - left_pos, abs(right_pos - left_pos)) > limit:
            return False
        match_pos = right.find(
            left[start : start + _ANCHOR_LENGTH],
            right_pos,
            right_pos + start - left_pos + _MAX_LOOKAHEAD,
        )
        if match_pos >= 0:
            if start > left_pos or match_pos > right_pos:
                gaps.append((left[left_pos:start], right[right_pos:match_pos]))
            left_pos = start + _ANCHOR_LENGTH
            right_pos = match_pos + _ANCHOR_LENGTH
    edit_budget = limit - max(len(left) - left_pos, len(right) - right_pos)
    if sum(max(map(len, gap)) for gap in gaps) <= edit_budget:
        return True
    return edit_budget >= 0 and sum(starmap(edit_distance, gaps)) <= edit_budget
