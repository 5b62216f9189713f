"""Token links against a plain comparison of token ends; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import token_links
from tessera.llm.byte_pairs import Vocabulary, read_ranks
from tessera.llm.sentence_pieces import read_model
from tessera.llm.token_links import align_tokens, aligned_documents, link_sums, pair_counts

RANKS = read_ranks("byte_bpe_50k.tiktoken")


def texts() -> list[str | None]:
    make = random.Random(5)
    words = ["unlikely", "straße", "Überraschung", "don't", "x=3.14;\r", "😀", "中国", "\n", "\n ", "  ", "\t", "a　", "'s", ""]
    joined = [" ".join(make.choices(words, k=make.randint(1, 25))) for _ in range(150)]
    return [None, "", " ", "a ", "a▁b", "ﬁne <s> </s> <|endoftext|>", *joined, joined[0], *joined[:1]]


def expected(rows: list[str | None]) -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text, one token after the other."""
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second, vocabulary = SentencePieceProcessor(model_proto=read_model()), Vocabulary(RANKS)
    documents = []
    for text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, pieces)]
        groups = []
        if text and b"".join(bytes_b) == f" {text}".encode():
            at_a = at_b = 0
            left, right = [], []
            while a or b:
                if at_a <= at_b:
                    left.append(a.pop(0))
                    at_a += len(vocabulary.tokens[left[-1]])
                else:
                    right.append(b.pop(0))
                    at_b += len(bytes_b[len(bytes_b) - len(b) - 1])
                if at_a == at_b:
                    groups.append((left, right))
                    left, right = [], []
        documents.append(groups)
    linked = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in documents]
    counts = Counter(pair for own in linked for pair in own)
    most = {}
    for (a, _), count in counts.items():
        most[a] = max(most.get(a, 0), count)
    return [(sum(len(x) for x, _ in groups), sum(len(x) for _, x in groups), len(groups), sum(own.values()),
             sum(n for pair, n in own.items() if counts[pair] == most[pair[0]]),
             sum(n * counts[pair] for pair, n in own.items()),
             ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups))
            for groups, own in zip(documents, linked)], counts


def test_links_equal_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(token_links, "TERMS", 50)
    rows = texts()
    docs = spark.createDataFrame(list(enumerate(rows)), "key int, text string").repartition(5)
    sheets = align_tokens(docs, RANKS, read_model(), id_col="key")
    out = aligned_documents(sheets).join(link_sums(sheets), ["sheet", "place"]).orderBy("doc_id").collect()
    want, counts = expected(rows)
    assert [row.doc_id for row in out] == list(range(len(rows)))
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in out] == want
    assert {(row.a, row.b): row.documents for row in pair_counts(sheets).collect()} == counts


def test_empty_table(spark):
    sheets = align_tokens(spark.createDataFrame([], "doc_id long, text string"), RANKS, read_model())
    assert link_sums(sheets).collect() == aligned_documents(sheets).collect() == []
