"""NumPy helpers for working on many texts at once inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The bytes that separate words: ASCII white space, or all of ASCII but letters and digits.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive parts begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges `start .. start + size - 1`, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, and where the last one ends."""
    is_new = np.ones(len(columns[0]) + 1, bool)
    is_new[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_new)


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in the sorted `keys`, or -1."""
    if not len(keys):
        return np.full(wanted.shape, -1)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive hashes, in their order."""
    count = max(len(hashes) - size + 1, 0)
    grams = hashes[:count].copy()
    for shift in range(1, size):
        grams *= HASH_MULTIPLIER
        grams += hashes[shift : shift + count]
    return mix(grams)


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices of at most `limit` in size; a larger row stands alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """For each position, the eight bytes from there on as one number, the first byte lowest."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column with one list for each of the consecutive parts of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of lists, end to end, and the offsets of the lists in them."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(), sizes_to_offsets(
        values.value_lengths().to_numpy()
    )


class Words(NamedTuple):
    """The words of several texts, end to end, with A to Z in lower case."""

    hashes: np.ndarray
    offsets: np.ndarray  # of the texts among the words
    starts: np.ndarray  # of the words in `data`
    sizes: np.ndarray
    data: bytes


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts at `separators` and give every word a 64-bit hash of all its bytes."""
    data, offsets = pack_texts(texts)
    data = np.insert(data, offsets, separators[0]).tobytes().lower()
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2]
    sizes = edges[1::2] - edges[::2]

    eight = sliding_uint64(data)
    hashes = mix(eight[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.astype(
        np.uint64
    )
    long = np.flatnonzero(sizes > 8)
    pieces = (sizes[long] - 1) // 8
    words = np.repeat(long, pieces)
    skipped = 8 * concat_ranges(np.ones_like(pieces), pieces)
    rest = (
        eight[starts[words] + skipped]
        & LOW_BYTE_MASKS[np.minimum(sizes[words] - skipped, 8)]
    )
    rest = mix(mix(rest) + skipped.astype(np.uint64))
    hashes[long] += np.add.reduceat(rest, sizes_to_offsets(pieces)[:-1])
    text_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return Words(mix(hashes), text_offsets, starts, sizes, data)
