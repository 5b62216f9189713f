"""Byte-level BPE against the library that defines it; all texts are made up for the tests."""

from __future__ import annotations

import base64
import random

import tiktoken

from tessera.llm import byte_pairs
from tessera.llm.byte_pairs import Vocabulary, decode_tokens, encode_tokens, read_ranks

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS = read_ranks("byte_bpe_multi_50k.tiktoken")
SIGNS = "aé's tmdrevl  \n\t　\xa01٣!'’中€😀LS\r\x1c"


def library() -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, RANKS.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str]:
    make = random.Random(3)
    texts = ["".join(make.choices(SIGNS, k=make.randint(0, 40))) for _ in range(3000)]
    return [*texts, "", " ", "'s", "<|endoftext|>", "a" * 9000, "ab" * 5000, "".join(make.choices("中国人民", k=5000))]


def split(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, counts = vocabulary.encode(texts)
    ends = counts.cumsum()
    return [ids[end - count:end].tolist() for end, count in zip(ends, counts)]


def test_ids_equal_those_of_the_library():
    texts = odd_texts()
    assert split(Vocabulary(RANKS), texts) == list(map(library().encode_ordinary, texts))


def test_small_windows_and_memory_change_nothing(monkeypatch):
    texts = [text[:1500] for text in odd_texts()]
    monkeypatch.setattr(byte_pairs, "WINDOW", 61)
    monkeypatch.setattr(byte_pairs, "MERGE_BYTES", 12)
    vocabulary = Vocabulary(RANKS)
    vocabulary.words.limit = 5000
    assert split(vocabulary, texts) == list(map(library().encode_ordinary, texts))


def test_columns_nulls_and_round_trip(spark):
    texts = [*odd_texts()[-60:], None, None]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "id int, text string, `a.b` string")
    encoded = encode_tokens(docs, RANKS)
    assert encoded.columns == ["token_ids", "token_ends", "id", "a.b"]
    for ends in ("token_ends", None):
        source = encoded if ends else encoded.drop("token_ends")
        out = {row.id: row.text_bytes for row in decode_tokens(source, RANKS, ends_col=ends).collect()}
        assert out == {i: text if text is None else text.encode() for i, text in enumerate(texts)}
    sizes = {row.id: (row.token_ids, row.token_ends) for row in encoded.collect()}
    assert sizes[len(texts) - 1] == (None, None)
    assert all(len(ids) == len(ends) for ids, ends in sizes.values() if ids is not None)


def test_ids_without_a_token_stand_for_no_text(spark):
    word = Vocabulary(RANKS).ranks[b"a"]
    rows = spark.createDataFrame([([word, None, -5, 10 ** 9, word],), ([],)], "token_ids array<int>")
    assert [r.text_bytes for r in decode_tokens(rows, RANKS, ends_col=None).collect()] == [b"aa", b""]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id int, text string")
    assert decode_tokens(encode_tokens(docs, RANKS), RANKS).collect() == []
