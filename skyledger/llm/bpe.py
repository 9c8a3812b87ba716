"""Byte-pair encoding and decoding with a vocabulary in the `tokenizer.json` format.

A word starts as one symbol per byte. A segment tree stores the (merge rank, position) of each
adjacent symbol pair, so the root is always the leftmost merge with the lowest rank. Each merge
updates three leaves in logarithmic time, and merging repeats until no mergeable pair remains.

Encoding and decoding are row-wise and need no shuffle. A task deduplicates the words in each
chunk of a few megabytes of text and vectorizes the tree updates across those words.
"""

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from skyledger.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_texts,
    concat_ranges,
)
from skyledger.llm.frames import utf8, with_computed_columns

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# The split pattern of the ByteLevel pre-tokenizer when `use_regex` is enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_REMOVED_SYMBOL = -1
_NO_MERGE = 2**62
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_MIN_VECTORIZED_WORDS = 16
_CHUNK_BYTES = 2**21


class Vocabulary:
    """A byte-level BPE tokenizer: its pre-tokenization rules, merges and tokens.

    Character classes, casing and accents follow the Unicode tables of Python and `regex`, so
    characters from recent Unicode versions may be split differently by other implementations.
    Raises `ValueError` if the file specifies an unsupported step.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *["normalized"] * bool(spec["normalizer"]),
        )
        self.decodes_bytes = spec["decoder"] is not None
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in options)
            or any(token[flag] for token in spec["added_tokens"] for flag in flags)
            or (self.decodes_bytes and spec["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")

        self._normalizers = [
            _build_normalizer(step) for step in _steps(spec["normalizer"])
        ]
        self._word = regex.compile(_build_word_pattern(_steps(spec["pre_tokenizer"])))
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        ids, alphabet = model["vocab"], _byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""
        self.inner_ids = np.array([ids[char] for char in alphabet])
        self.final_ids = np.array([ids[char + word_suffix] for char in alphabet])
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.pairs = pd.Index(
            [_pack_pair(ids[left], ids[right]) for left, right in merges], "int64"
        )
        self.merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )

        to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        tokens = {
            token_id: (
                token.translate(to_bytes).encode("latin-1")
                if self.decodes_bytes
                else token
            )
            for token, token_id in ids.items()
        } | {token_id: token for token, token_id in self._specials.items()}
        self.tokens = pa.array(
            [tokens.get(n) for n in range(max(tokens) + 1)], pa.binary()
        )

    @classmethod
    def load(
        cls, name: str = DEFAULT_VOCABULARY, folder: str | None = None
    ) -> "Vocabulary":
        """Load the file `name` from `folder` (default: the TOKENIZER_DIR environment variable)."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as file:
            return cls(json.load(file))

    def split(self, text: str) -> Iterator[list[str] | int]:
        """Pre-tokenize `text`, alternately yielding a list of words and a special token id."""
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                yield self._specials[part]
                continue
            for normalize in self._normalizers:
                part = normalize(part)
            yield self._word.findall(part, concurrent=False)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text, without truncation, and add or replace the `token_ids` column.

    Special tokens are recognised in a text but never added. Null or empty text yields no ids, and
    invalid UTF-8 is read as U+FFFD. Returns one row per input row, including duplicates.
    """
    compute = partial(_encode_texts, vocabulary)
    return with_computed_columns(
        docs, [utf8(text_col)], compute, "token_ids array<int>", _CHUNK_BYTES
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids to text and add or replace the `decoded` column.

    Special tokens are kept. If the vocabulary has no decoder, tokens are joined with spaces.
    Unknown and null ids are skipped, and a null list decodes to an empty string.
    """
    ids = coalesce(col(token_ids_col), F.array())
    return with_computed_columns(
        docs, [ids], partial(_decode_lists, vocabulary), "decoded string", 2**18
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> list:
        (ids,) = _encode_texts(vocabulary, texts)
        return [ids, *_decode_lists(vocabulary, ids)]

    schema = "token_ids array<int>, decoded string"
    return with_computed_columns(
        docs, [utf8(text_col)], encode_and_decode, schema, _CHUNK_BYTES
    )


def _steps(section: dict | None) -> list[dict]:
    if section and section["type"] == "Sequence":
        return section.get("normalizers") or section.get("pretokenizers") or []
    return [section] if section else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # The format lowercases per character, so a word-final sigma is not special-cased.
        return lambda text: text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        replacement = step["content"].replace("\\", "\\\\")
        return partial(regex.sub, pattern, replacement, concurrent=False)
    raise ValueError(f"unsupported normalizer: {step['type']}")


def _build_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused from U+0100."""
    fallbacks = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(fallbacks) for c in chars]


def _pack_pair(left, right):
    """Pack two ids into one key, which is negative (no merge) if either symbol was removed."""
    return left << _POSITION_BITS | right


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
    words, word_offsets, special_ids = [], [0], {}
    for text in texts.to_pylist():
        for part in vocabulary.split(text.decode(errors="replace")):
            if isinstance(part, int):
                special_ids[len(words)] = part
                part = [
                    "?"
                ]  # Placeholder: any single-byte word encodes to exactly one token.
            words += part
        word_offsets.append(len(words))

    dict_array = pa.array(words, pa.large_string()).dictionary_encode()
    ids, id_offsets = _encode_words(vocabulary, dict_array.dictionary)
    codes = dict_array.indices.to_numpy()
    counts = np.diff(id_offsets)[codes]
    tokens = ids[concat_ranges(id_offsets[codes], counts)]
    offsets = sizes_to_offsets(counts)
    tokens[offsets[list(special_ids)]] = list(special_ids.values())
    return [to_list_array(offsets[word_offsets], tokens)]


def _encode_words(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of `words` and the offsets of each word's ids."""
    data, offsets = pack_texts(words)
    symbols = vocabulary.inner_ids[data]
    sizes = np.diff(offsets)
    symbols[offsets[1:] - 1] = vocabulary.final_ids[data[offsets[1:] - 1]]

    # Pad each tree's leaf count to a power of two, leaving at least the last leaf empty.
    widths = 2 ** np.frexp(sizes)[1].astype(np.int64)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        positions = concat_ranges(offsets[bucket], sizes[bucket])
        is_used = np.arange(width) < sizes[bucket, None]
        padded = np.full(is_used.shape, _REMOVED_SYMBOL)
        padded[is_used] = symbols[positions]
        _merge_words(vocabulary, padded)
        symbols[positions] = padded[is_used]
    is_token = symbols != _REMOVED_SYMBOL
    return symbols[is_token].astype(np.int32), sizes_to_offsets(is_token)[offsets]


def _merge_words(vocabulary: Vocabulary, symbols: np.ndarray) -> None:
    """Apply all merges to each row of `symbols` in place, one merge per row per iteration."""
    n_words, width = symbols.shape

    def compute_leaves(
        left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = vocabulary.pairs.get_indexer(_pack_pair(left, right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, _NO_MERGE, ranks << _POSITION_BITS | positions)

    # The empty last leaf closes a circular linked list, so every symbol has two neighbours.
    positions = np.tile(np.arange(width), (n_words, 1))
    prev_pos = np.roll(positions, 1, 1)
    next_pos = np.roll(positions, -1, 1)
    trees = np.full((n_words, 2 * width), _NO_MERGE)
    trees[:, width:] = compute_leaves(symbols, np.roll(symbols, -1, 1), positions)
    level = width
    while (level := level // 2) >= 1:
        children = trees[:, 2 * level : 4 * level]
        trees[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])

    nodes = trees.ravel()
    rows = np.flatnonzero(trees[:, 1] != _NO_MERGE)
    while len(rows) >= _MIN_VECTORIZED_WORDS:
        ranks, target = (
            trees[rows, 1] >> _POSITION_BITS,
            trees[rows, 1] & _POSITION_MASK,
        )
        removed = next_pos[rows, target]
        left, right, merged = (
            prev_pos[rows, target],
            next_pos[rows, removed],
            vocabulary.merged_ids[ranks],
        )
        symbols[rows, target], symbols[rows, removed] = merged, _REMOVED_SYMBOL
        next_pos[rows, target], prev_pos[rows, right] = right, target
        tree_offsets = rows * 2 * width
        for position, value in (
            (removed, _NO_MERGE),
            (target, compute_leaves(merged, symbols[rows, right], target)),
            (left, compute_leaves(symbols[rows, left], merged, left)),
        ):
            node = position + width
            for _ in range(int(width).bit_length()):
                nodes[tree_offsets + node] = value
                value = np.minimum(value, nodes[tree_offsets + (node ^ 1)])
                node = node >> 1
        rows = rows[trees[rows, 1] != _NO_MERGE]

    for row in rows:
        state = (array[row].tolist() for array in (symbols, trees, prev_pos, next_pos))
        symbols[row] = _merge_word_scalar(vocabulary, *state)


def _merge_word_scalar(
    vocabulary: Vocabulary,
    symbols: list[int],
    tree: list[int],
    prev_pos: list[int],
    next_pos: list[int],
) -> list[int]:
    """Finish one word's merges in a scalar loop, which is faster when few words remain."""

    def compute_leaf(position: int) -> int:
        pair = _pack_pair(symbols[position], symbols[next_pos[position]])
        if pair not in vocabulary.pairs:
            return _NO_MERGE
        return vocabulary.pairs.get_loc(pair) << _POSITION_BITS | position

    while tree[1] != _NO_MERGE:
        rank = tree[1] >> _POSITION_BITS
        target = tree[1] & _POSITION_MASK
        removed = next_pos[target]
        symbols[target], symbols[removed] = (
            int(vocabulary.merged_ids[rank]),
            _REMOVED_SYMBOL,
        )
        next_pos[target], prev_pos[next_pos[removed]] = next_pos[removed], target
        for position in (removed, target, prev_pos[target]):
            node = position + len(symbols)
            value = compute_leaf(position)
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node = node >> 1
    return symbols


def _decode_lists(vocabulary: Vocabulary, id_lists: pa.Array) -> list[pa.Array]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
    if tokens.null_count:
        offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    separator = b"" if vocabulary.decodes_bytes else b" "
    joined = pc.binary_join(to_list_array(offsets, tokens.drop_null()), separator)
    return [[data.decode(errors="replace") for data in joined.to_pylist()]]
