import json
import os
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from skyledger.llm import bpe
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, add_conflicting_columns


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def generate_edge_case_texts() -> list[str | None]:
    random = Random(2)
    common_chars = [
        chr(codepoint)
        for codepoint in (*range(0x250), *range(0x300, 0x500), *range(0x2000, 0x2070))
    ]
    return [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
        "a" * 30_001,
        prose(random, 3000).replace(" ", ""),
        " ".join("ab" * n + "a" * (n % 3) for n in range(80)),
        prose(random, 400_000),
        *("".join(random.choices(common_chars, k=60)) for _ in range(200)),
        *("".join(random.choices("aeth's 1.\n", k=80)) for _ in range(200)),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    texts = generate_edge_case_texts()
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    vocabulary = bpe.Vocabulary.load(name)
    docs_df = add_conflicting_columns(
        table(spark, enumerate(texts)), "token_ids", "decoded"
    )
    actual = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert len(actual) == len(texts)
    for row in actual:
        expected_ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == expected_ids
        assert row.decoded == tokenizer.decode(expected_ids, skip_special_tokens=False)


def test_decoding_skips_unknown_and_null_ids(spark):
    df = table(
        spark, [(None,), ([],), ([320, None, -1, 10**6, 321],)], "token_ids array<int>"
    )
    decoded = [row.decoded for row in bpe.decode(df, bpe.Vocabulary.load()).collect()]
    assert decoded == ["", "", "a</w> b</w>"]


def test_encoding_preserves_duplicates_and_handles_empty_input(spark):
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(table(spark, [(None, "A b")] * 2), vocabulary).collect()
    assert [row.token_ids for row in encoded] == [[320, 321]] * 2
    assert bpe.encode(table(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "Strip"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_vocabulary_rejects_unsupported_components(change):
    with pytest.raises(ValueError, match="unsupported"):
        bpe.Vocabulary(
            json.loads(get_tokenizer_path(bpe.DEFAULT_VOCABULARY).read_bytes()) | change
        )
