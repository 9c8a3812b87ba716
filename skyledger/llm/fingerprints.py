"""Fingerprints from the CGK edit distance embedding (Chakraborty, Goldenberg and Koucký, 2016).

A random walk emits its current character, then advances or stays according to a random bit. The
bit depends only on the step and the character, and is the same for all texts. Two walks misaligned
by an edit drift until they resynchronize and then stay aligned, so a few edits produce only a few
mismatched positions: edit distance maps to Hamming distance.

A fingerprint takes four-bit samples of the output at fixed steps, 32 for each doubling of the
length, so it covers a whole text of any size in a few hundred hex digits.

A single walk may never resynchronize after an inserted header or a few new words. Near-duplicate
detection therefore uses many short walks, each with its own random bits, that start at
content-defined anchors throughout the text. Their samples form locality-sensitive hashing (LSH)
bands that generate candidate pairs, which are verified by exact edit distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from skyledger.llm import arrays, meetings
from skyledger.llm.edits import each_within_edit_distance
from skyledger.llm.frames import (
    materialize_and_clean_up,
    materialize,
    utf8,
    with_computed_columns,
)
from skyledger.llm.meetings import MEMBER_TYPE, BlockComparison

_SAMPLES_PER_DOUBLING = 32
_RANDOM_STEP_PERIOD = 1021
_END_SENTINEL = 0xFF
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_MIN_VECTORIZED_WALKS = 24
# Walks are vectorized across all texts in a chunk, so larger chunks lower the cost per text.
_CHUNK_BYTES = 2**25
_QUARTERS = 4
# Each scale is (anchor width in characters, steps between samples, exclusive max text length).
# Short texts have few long unedited spans, so they also get finer-grained bands.
_SCALES = ((8, 3, np.inf), (4, 1, 200), (2, 0, 25))
_MAX_TEXTS_PER_BLOCK = 1024


def with_fingerprints(docs: DataFrame, text: str = "text", seed: int = 0) -> DataFrame:
    """Add a `fingerprint` column computed over each full text, replacing any existing one.

    Identical texts have identical fingerprints for a given `seed`. Null and empty texts have an
    empty fingerprint. Every input row produces one output row, including duplicates.
    """

    def embed(texts: pa.Array) -> list[pa.Array]:
        return [_compute_fingerprints(texts, seed)]

    return with_computed_columns(
        docs, [utf8(text)], embed, "fingerprint string", _CHUNK_BYTES
    )


def compare_texts(
    rows: DataFrame, text: Column, seed: int = 0, **others: Column
) -> DataFrame:
    """Add the `fingerprint` of `text`, plus `NAME_fingerprint` and `near_NAME` for each other text.

    `near_NAME` is a similarity from 0 to 1 that estimates the fraction of steps on which the two
    walks agree, corrected for chance. It is 1 for identical texts, including empty ones. Null texts
    are treated as empty, and existing columns with the same names are replaced.
    """

    def compare(*columns: pa.Array) -> list:
        size = len(columns[0])
        fingerprints = _compute_fingerprints(pa.concat_arrays(columns), seed)
        base, *rest = (
            fingerprints[start : start + size]
            for start in range(0, len(fingerprints), size)
        )
        return [
            base,
            *(
                result
                for other in rest
                for result in (other, _fingerprint_similarity(base, other))
            ),
        ]

    extra_fields = "".join(
        f", {name}_fingerprint string, near_{name} double" for name in others
    )
    inputs = [utf8(column) for column in (text, *others.values())]
    return with_computed_columns(
        rows, inputs, compare, "fingerprint string" + extra_fields, _CHUNK_BYTES
    )


def edit_distance_groups(
    docs: DataFrame,
    percent: int = 80,
    bands: int = 64,
    band_digits: int = 14,
    seed: int = 0,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Group near-duplicate `docs` (doc_id, text), returning doc_id, text_key and `group_id` per row.

    Two texts match if they are identical, or if their anchored walks agree on one of `bands` bands
    of `band_digits` samples and their edit distance leaves at least `percent` of the longer text
    unchanged. `group_id` is the smallest id in the connected component, or null if it has no ids.
    There are no false positives, but false negatives are more likely with fewer unedited spans.

    Null texts are treated as empty and match each other. Duplicate rows are kept, other columns are
    ignored, and empty input gives empty output. Each task holds two blocks of about `block_bytes`
    of text at a time.
    """
    sample = partial(_bands, bands, band_digits, seed)
    build = partial(_build_groups, docs, percent, sample, block_bytes)
    return materialize_and_clean_up(docs.sparkSession, build, "edited-copies")


def _build_groups(
    docs: DataFrame, percent: int, sample: partial, block_bytes: int
) -> DataFrame:
    texts = docs.select("doc_id", meetings.member("doc_id", "text"), "text")
    texts = texts.withColumn("class", col("member.text_key"))
    # Free the disk space used by the bands of all texts before shuffling the texts themselves.
    classes = materialize_and_clean_up(
        docs.sparkSession, partial(_build_equivalence_classes, texts, sample), "classes"
    )
    leaders = classes.filter("leaders is not null").select("node", "member", "leaders")

    load = greatest(octet_length("text") / block_bytes, lit(1 / _MAX_TEXTS_PER_BLOCK))
    candidates = texts.select("member", utf8("text").alias("text")).dropDuplicates(
        ["member"]
    )
    candidates = _with_bands(candidates.join(leaders, "member"), sample)
    candidates = materialize(candidates.withColumn("load", load), "candidates")
    candidates = meetings.with_clusters(candidates, partial(_find_cluster, percent))
    schema = f"member {MEMBER_TYPE}, root {MEMBER_TYPE}"
    forest = materialize(
        meetings.compare_blocks(
            candidates, partial(_verify_candidates, percent), schema
        ),
        "forest",
    )
    forest = forest.unionByName(
        meetings.cluster_forest(candidates).select("member", "root")
    )
    classes = classes.drop("node", "leaders")
    return meetings.with_components(texts.drop("text"), classes, forest).select(
        "doc_id", "member.text_key", meetings.get_doc_id("component").alias("group_id")
    )


def _build_equivalence_classes(texts: DataFrame, sample: partial) -> DataFrame:
    """Return one row per class of identical texts, with its `leaders` if it shares a band."""
    classes = _with_bands(texts.withColumn("text", utf8("text")), sample).groupBy(
        "class"
    )
    classes = classes.agg(
        F.min("member").alias("member"),
        F.count("*").alias("count"),
        first("bands").alias("bands"),
    )
    classes = materialize(
        classes.withColumn("node", monotonically_increasing_id()), "bands"
    )
    tokens = classes.select("node", explode("bands").alias("token"))
    leaders = meetings.with_leaders(classes.select("node"), tokens)
    return classes.drop("bands").join(leaders, "node", "left")


def _with_bands(rows: DataFrame, sample: partial) -> DataFrame:
    return with_computed_columns(rows, [col("text")], sample, "bands array<bigint>")


def _random_uint64(seed: int, stream_id: int, *shape: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers, reproducible across machines and NumPy versions."""
    base = arrays.ngram_hashes(np.array([seed + 1, stream_id], np.uint64), 2)
    return arrays.mix(base + np.arange(np.prod(shape), dtype=np.uint64)).reshape(shape)


def _sample_spacing(sample: int | np.ndarray) -> int | np.ndarray:
    """Return the number of walk steps between this sample and the next."""
    return 2 ** np.maximum(sample // _SAMPLES_PER_DOUBLING - 1, 0)


def _encode_characters(texts: pa.Array) -> np.ndarray:
    """Encode each character as its last UTF-8 byte, appending `_END_SENTINEL` to each text."""
    parts = []
    for chunk in arrays.iter_chunk_slices(np.diff(arrays.pack_texts(texts)[1]), 2**20):
        data, offsets = arrays.pack_texts(texts[chunk])
        data = np.insert(
            np.minimum(data, _END_SENTINEL - 1), offsets[1:], _END_SENTINEL
        )
        parts.append(data[(np.roll(data, -1) & 0xC0 != 0x80) | (data == _END_SENTINEL)])
    return np.concatenate(parts)


def _walk(characters: np.ndarray, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of unfinished texts and their current characters at each sampled step."""
    step_bits = (
        _random_uint64(seed, 0, _RANDOM_STEP_PERIOD, 256) & np.uint64(1)
    ).astype(np.int64)
    step_bits[:, _END_SENTINEL] = 0
    step_bytes = [row.tobytes() for row in step_bits.astype(np.uint8)]
    char_view = memoryview(characters)
    positions = np.concatenate(
        [[0], np.flatnonzero(characters == _END_SENTINEL)[:-1] + 1]
    )
    active_ids, step = np.arange(len(positions)), 0
    for sample in count():
        is_active = characters[positions] != _END_SENTINEL
        active_ids = active_ids[is_active]
        positions = positions[is_active]
        if not len(active_ids):
            return
        yield active_ids, characters[positions]

        steps = (
            np.arange(step, step + _sample_spacing(sample)) % _RANDOM_STEP_PERIOD
        ).tolist()
        step += len(steps)
        if len(active_ids) >= _MIN_VECTORIZED_WALKS:
            for step_index in steps:
                positions += step_bits[step_index].take(characters.take(positions))
            continue
        for i, position in enumerate(positions.tolist()):
            for step_index in steps:
                position += step_bytes[step_index][char_view[position]]
            positions[i] = position


def _compute_fingerprints(texts: pa.Array, seed: int) -> pa.Array:
    columns = []
    for sample, (active_ids, characters) in enumerate(
        _walk(_encode_characters(texts), seed)
    ):
        digits = _HEX_DIGITS[_random_uint64(seed, 2 + sample, 256) % np.uint64(16)]
        columns.append(np.zeros(len(texts), np.uint8))
        columns[-1][active_ids] = digits[characters]
    digit_matrix = np.array(columns, np.uint8).reshape(-1, len(texts)).T
    return pa.array([row.tobytes().rstrip(b"\0") for row in digit_matrix], pa.string())


def _fingerprint_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    (left_digits, left_offsets), (right_digits, right_offsets) = arrays.pack_texts(
        left
    ), arrays.pack_texts(right)
    shorter, longer = np.sort([np.diff(left_offsets), np.diff(right_offsets)], axis=0)
    rows = np.repeat(np.arange(len(left)), shorter)
    samples = arrays.concat_ranges(0 * shorter, shorter)
    is_match = (
        left_digits[left_offsets[rows] + samples]
        == right_digits[right_offsets[rows] + samples]
    )
    # Correct for collisions: different characters hash to the same digit with probability 1/16.
    matched_steps = np.bincount(
        rows, _sample_spacing(samples) * np.where(is_match, 1, -1 / 15), len(left)
    )
    total_steps = arrays.sizes_to_offsets(_sample_spacing(np.arange(longer.max())))[
        longer
    ]
    return np.where(
        longer > 0, np.clip(matched_steps / np.maximum(total_steps, 1), 0, 1), 1.0
    )


def _select_anchors(
    ngrams: np.ndarray, sizes: np.ndarray, n_walks: int, seed: int
) -> np.ndarray:
    """Select each walk's starting n-gram within consecutive, non-empty segments of `sizes` n-grams.

    The hash range is split into one bin per walk. Each walk takes the minimum hash in its bin,
    falling back to the next non-empty bin. An edit therefore only moves the anchors it touches.
    """
    hashes = arrays.mix(ngrams + _random_uint64(seed, 1, 1))
    bin_ids = np.repeat(np.arange(len(sizes)) * n_walks, sizes)
    bin_ids += ((hashes >> np.uint64(32)) * np.uint64(n_walks) >> np.uint64(32)).view(
        np.int64
    )
    ranks = hashes << np.uint64(32) | np.arange(len(ngrams), dtype=np.uint64)
    min_ranks = np.full((len(sizes), n_walks), arrays.LOW_BYTE_MASKS[8])
    np.minimum.at(min_ranks.ravel(), bin_ids, ranks)

    source_bins = np.where(
        np.tile(min_ranks < arrays.LOW_BYTE_MASKS[8], 2),
        np.arange(2 * n_walks),
        2 * n_walks,
    )
    source_bins = (
        np.minimum.accumulate(source_bins[:, ::-1], axis=1)[:, ::-1][:, :n_walks]
        % n_walks
    )
    return (
        np.take_along_axis(min_ranks, source_bins, 1) & arrays.LOW_BYTE_MASKS[4]
    ).astype(np.int64)


def _hash_anchored_walks(
    texts: pa.Array, n_walks: int, n_samples: int, width: int, spacing: int, seed: int
) -> np.ndarray:
    """Hash each anchor with the samples of its walk. The result has shape (text, quarter, walk)."""
    characters = _encode_characters(texts)
    ends = np.flatnonzero(characters == _END_SENTINEL)
    lengths = np.diff(ends, prepend=-1) - 1
    # Walks starting near the end would sample too few characters and collide for unrelated texts.
    n_starts = np.maximum(lengths - width - n_samples * spacing // 2, 0) + 1
    bounds = (ends - lengths)[:, None] + n_starts[:, None] * np.arange(
        _QUARTERS + 1
    ) // _QUARTERS
    sizes = np.maximum(np.diff(bounds), 1)
    starts = arrays.concat_ranges(bounds[:, :-1].ravel(), sizes.ravel())
    ngrams = arrays.sliding_uint64(characters.tobytes())[starts]
    ngrams &= np.repeat(
        arrays.LOW_BYTE_MASKS[np.minimum(lengths, width)], sizes.sum(axis=1)
    )
    anchors = _select_anchors(ngrams, sizes.ravel(), n_walks, seed).reshape(
        -1, _QUARTERS, n_walks
    )

    hashes = arrays.mix(ngrams[anchors])
    walk_ids = np.arange(n_walks)
    positions = np.minimum(starts[anchors] + width - 1, ends[:, None, None])
    step_bits = (
        _random_uint64(seed, 0, n_samples, spacing, n_walks, 256) & np.uint64(1)
    ).astype(np.uint8)
    step_bits[..., _END_SENTINEL] = 0
    for steps in step_bits:
        for step in steps:
            positions += step[walk_ids, characters[positions]]
        hashes = arrays.mix(hashes + characters[positions])
    return hashes


def _bands(bands: int, band_digits: int, seed: int, texts: pa.Array) -> list[pa.Array]:
    """Compute `bands` LSH hashes per text and applicable scale, each from two anchored walks.

    The two walks start in non-adjacent quarters, so one shared line does not produce candidates.
    """
    lengths = (
        np.diff(np.flatnonzero(_encode_characters(texts) == _END_SENTINEL), prepend=-1)
        - 1
    )
    n_walks = (bands + 1) // 2
    n_samples = (band_digits + 1) // 2
    in_scale = lengths[:, None] < [length_limit for _, _, length_limit in _SCALES]
    hashes = np.tile(_random_uint64(seed, 1, len(_SCALES), bands), (len(texts), 1, 1))
    for scale in np.flatnonzero(in_scale.any(axis=0)):
        rows, (width, spacing, _) = in_scale[:, scale], _SCALES[scale]
        walk_hashes = _hash_anchored_walks(
            texts.filter(rows), n_walks, n_samples, width, spacing, seed
        )
        for half in np.split(walk_hashes.reshape(len(walk_hashes), -1), 2, axis=1):
            hashes[rows, scale] = arrays.mix(hashes[rows, scale] + half[:, :bands])
    offsets = arrays.sizes_to_offsets(in_scale.sum(axis=1) * bands)
    return [arrays.to_list_array(offsets, hashes[in_scale].ravel().view(np.int64))]


class _CandidateTexts:
    """Index of one task's candidate texts, for band lookups and edit distance verification."""

    def __init__(self, table: pa.Table, percent: int):
        self._texts = [
            data.decode(errors="replace") for data in table["text"].to_pylist()
        ]
        self._sizes = np.array([len(text) for text in self._texts])
        self._percent = percent
        self._bands, self._offsets = arrays.flatten_list_array(table["bands"])
        order = np.argsort(self._bands)
        self._sorted, self._owners = (
            self._bands[order],
            arrays.offsets_to_segment_ids(self._offsets)[order],
        )

    def sharing_a_band(self, row: int) -> np.ndarray:
        row_bands = self._bands[self._offsets[row] : self._offsets[row + 1]]
        starts, ends = (
            np.searchsorted(self._sorted, row_bands, side) for side in ("left", "right")
        )
        return np.flatnonzero(
            np.bincount(self._owners[arrays.concat_ranges(starts, ends - starts)])
        )

    def copies_among(self, row: int, candidates: np.ndarray) -> np.ndarray:
        limits = (
            np.maximum(self._sizes[row], self._sizes[candidates])
            * (100 - self._percent)
            // 100
        )
        texts = [self._texts[candidate] for candidate in candidates]
        return candidates[each_within_edit_distance(self._texts[row], texts, limits)]


def _find_cluster(percent: int, block: pa.Table) -> tuple[int, np.ndarray]:
    """Return the block's leader and a mask of the texts that match it."""
    texts = _CandidateTexts(block, percent)
    leader = block["leader"][0].as_py()
    in_cluster = np.zeros(len(block), bool)
    for row in np.flatnonzero(block["node"].to_numpy() == leader):
        in_cluster[texts.copies_among(row, texts.sharing_a_band(row))] = True
    return leader, in_cluster


def _verify_candidates(percent: int, table: pa.Table) -> pa.Table:
    comparison = BlockComparison(table)
    texts = _CandidateTexts(table, percent)
    for probe in comparison.seekers:
        is_eligible = comparison.partners(probe) & (
            comparison.roots != comparison.roots[probe]
        )
        if not is_eligible.any():
            continue
        candidates = texts.sharing_a_band(probe)
        candidates = candidates[is_eligible[candidates]]
        batch_size = 1
        # One match merges a whole component and skips its other members, so batches start small.
        while len(candidates):
            comparison.link(probe, texts.copies_among(probe, candidates[:batch_size]))
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            candidates = candidates[
                comparison.roots[candidates] != comparison.roots[probe]
            ]
    return comparison.forest()
