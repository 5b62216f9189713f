"""Text operators against brute force on small rows; all texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm import line_quality
from tessera.llm.decontamination import find_items, shingle_hashes
from tessera.llm.language_id import cut, fit_network, predict_language, train
from tessera.llm.line_quality import fit_quality, score_quality
from tessera.llm.repeated_text import occurrences, remove_repeats, repeated_spans, runs, suffix_ranks
from tessera.llm.sentence_pieces import PieceModel, SplitWords, decode_pieces, encode_pieces, read_model
from tessera.llm.simhash import near_duplicate_groups
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.llm.training_sample import labelled_sample

SCHEMA = "doc_id long, text string, spans string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Random texts with copies, near copies, a shared passage, periodic text, nulls and repeated rows."""
    make = random.Random(5)
    words = ["".join(make.choices("abcdeé", k=make.randint(1, 7))) for _ in range(400)]
    prose = [" ".join(make.choices(words, k=n)) for n in (3, 60, 90, 200, 200, 350)]
    passage = " ".join(make.choices(words, k=70))
    rows = [*prose, prose[3], prose[4].replace("a", "b", 1), f"{prose[1]}\n{passage}", f"{passage} {prose[2][:150]}",
            "la " * 150, "", " \n", "x" * 5000]
    return [*enumerate(rows), (90, None), (91, None), (None, prose[0]), (3, prose[3])]


def frame(spark, rows, schema=SCHEMA):
    width = schema.count(",") + 1
    return spark.createDataFrame([(*row, *["other"] * (width - len(row))) for row in rows], schema)


def test_repeated_text_matches_brute_force(spark, texts):
    length = 60
    docs = frame(spark, texts, "doc_id long, text string")
    data = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    starts = Counter(t[i:i + length] for _, t in data for i in range(len(t) - length + 1))
    want = []
    for doc_id, t in data:
        gone = {i + k for i in range(len(t) - length + 1) if starts[t[i:i + length]] > 1 for k in range(length)}
        spans = sum(i - 1 not in gone for i in gone)
        want.append((doc_id, bytes(b for i, b in enumerate(t) if i not in gone), len(t), len(gone), spans))
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, length).collect()]
    assert Counter(got) == Counter(want)
    assert any(0 < row[3] < row[2] for row in want)


@pytest.mark.parametrize("crowded", [2000, 1])
def test_first_occurrence_of_repeated_text_can_stay(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr("tessera.llm.repeated_text.CROWDED", crowded)
    length = 60
    data = [(i, (text or "").encode()) for i, text in dict(texts).items() if i is not None]
    places = {}
    for i, t in sorted(data):
        for at in range(len(t) - length + 1):
            places.setdefault(t[at:at + length], []).append((i, at))
    want = {}
    for i, t in data:
        first, later = set(), set()
        for at in range(len(t) - length + 1):
            found = places[t[at:at + length]]
            if len(found) > 1:
                (first if found[0] == (i, at) else later).update(range(at, at + length))
        want[i] = bytes(b for at, b in enumerate(t) if at not in later - first)
    docs = frame(spark, [(i, t.decode()) for i, t in data], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, length, keep_first=True).collect()}
    assert got == want
    assert all(any(window in text for text in got.values()) for window, found in places.items() if len(found) > 1)


def test_suffix_array_tells_texts_of_equal_hash_apart():
    """Made-up texts: by the Thue-Morse sequence, any polynomial hash modulo 2 ** 64 is the same for both."""
    one = bytes(97 + i.bit_count() % 2 for i in range(2048))
    other = one.translate(bytes.maketrans(b"ab", b"ba"))
    assert [len(x) for x in occurrences([one, other], 2048)] == [0] * 4
    segment, place, size, later = (x.tolist() for x in occurrences([one, other, b"c" + one], 2048))
    assert (segment, place, size, later) == ([0, 2], [0, 1], [2048] * 2, [False, True])
    text = np.frombuffer(one[:300], np.uint8)
    prefixes = [one[i:i + 50] for i in range(251)]
    assert suffix_ranks(text, 50).tolist() == [sorted(set(prefixes)).index(x) for x in prefixes]


def test_repeated_text_rejects_clashing_columns(spark, texts):
    with pytest.raises(ValueError, match="spans"):
        remove_repeats(frame(spark, texts))


def test_simhash_groups_match_all_pairs(spark, texts):
    rows = near_duplicate_groups(frame(spark, texts), words=4, radius=4).collect()
    prints = {}
    for doc_id, text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc_id: {doc_id} for doc_id in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    assert len(rows) == len(texts)
    for row in rows:
        assert row.fingerprint % 2 ** 64 == prints[row.doc_id]
        assert row.component_id == min(i for i in group[row.doc_id] if i is not None)


def test_benchmark_items_are_found_inside_long_documents(spark):
    make = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    item = make.sample(words, 40)
    changed = [*item[:38], "other", "words"]  # 34 of 36 shingles are left
    half = item[:20]
    long = make.choices(words, k=4000)
    docs = [(1, " ".join([*long, *item, *long])), (2, " ".join([*long, *changed])), (3, " ".join([*long, *half])),
            (4, " ".join(item).upper().replace(" ", ", ")), (5, None), (6, ""), (None, " ".join(item)), (1, " ".join(item))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "in none")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in find_items(frame(spark, docs), items).collect()}
    assert got == {(1, 7): 1.0, (2, 7): 34 / 36, (4, 7): 1.0}


def test_benchmark_search_equals_a_comparison_of_all_pairs(spark):
    make = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(make.choices(words, k=k))) for i, k in enumerate([1, 2, 2, 3, 4, 5, 5, 6, 9, 12, 15, 30])]
    docs = [(i, " ".join(make.choices(words, k=make.randint(0, 40)))) for i in range(60)]
    for i in range(60, 120):
        part = make.choice(items)[1].split()
        if i % 2:
            part[make.randrange(len(part))] = make.choice(words)
        docs.append((i, " ".join([*make.choices(words, k=9), *part, *make.choices(words, k=9)])))

    def runs(text, length):
        parts = text.split()
        return {tuple(parts[at:at + length]) for at in range(len(parts) - length + 1)}

    want = {}
    for (doc, text), (item, short) in itertools.product(docs, items):
        wanted = runs(short, min(5, len(short.split())))
        share = len(wanted & runs(text, len(next(iter(wanted))))) / len(wanted)
        if share >= 0.8:
            want[doc, item] = share
    found = find_items(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in found} == want
    assert {len(items[item][1].split()) for _, item in want} >= {1, 2, 5, 30}


def test_pieces_are_the_best_split_and_decode_to_the_text(spark, texts):
    model = PieceModel(read_model())
    scores = {t: s for t, s, i in zip(model.texts, model.scores, range(len(model.texts))) if i > 258}
    for word in ("hello", "theabcd", "straße"):
        text = b" " + word.encode()
        best = [0.0] + [float("-inf")] * len(text)
        for j in range(1, len(text) + 1):
            best[j] = max(best[i] + scores.get(text[i:j], float("-inf")) for i in range(j))
        assert sum(model.scores[i] for i in model.split(text)) == best[-1]
    odd = [*texts, (92, "  two  spaces \U0001d4b3\ttab\r\n"), (93, "▁ marker")]
    back = decode_pieces(encode_pieces(frame(spark, odd), read_model()), read_model()).collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter(odd)
    ids = model.split(b" hello")
    holes = spark.createDataFrame([([None, *ids, None],), ([],), (None,)], "piece_ids array<int>")
    assert {r.text for r in decode_pieces(holes, read_model()).collect()} == {"hello", "", None}
    assert SplitWords(model).encode(b"") == b""


def test_token_files_give_back_the_tokens(spark, texts, tmp_path):
    import numpy as np
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    rows = [*texts, (94, "Don't STOP é, 12 3x!!"), (95, "many words " * 50_000)]
    index = write_token_files(frame(spark, rows), str(tmp_path / "ids"), content, end_id=2)
    got = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    want = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2) for i, t in rows)
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()
    assert [r.doc_id or -1 for r in got if r.doc_id != 0] == sorted(r.doc_id or -1 for r in got if r.doc_id != 0)
    assert index.agg({"documents": "sum"}).first()[0] == len(rows)


def test_language_of_held_out_texts(spark):
    make = random.Random(2)
    words = {"aa": ["the", "and", "with", "thing"], "bb": ["und", "der", "schön", "nicht"]}
    rows = [(i, " ".join(make.choices(words[lang], k=30)), lang) for i in range(120) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = fit_network(docs.where("doc_id < 80"))
    odd = [(500, None, None), (501, "", None), (502, "12 !?", None)]
    out = predict_language(docs.union(spark.createDataFrame(odd, docs.schema)), network).collect()
    truth = {(i, lang) for i, _, lang in rows}
    held_out = [r for r in out if 80 <= r.doc_id < 500]
    assert sum((r.doc_id, r.lang_pred) in truth for r in held_out) == len(held_out)
    assert {r.lang_pred for r in out if r.doc_id >= 500} == {"und"}
    assert fit_network(docs.limit(0)) is None


def test_language_probabilities_equal_a_plain_convolution():
    network = train([b"the and with", "und der schön".encode(), b"los y una", b"the thing"], ["aa", "bb", "cc", "aa"], passes=2)
    for window in cut(b"with una thing " * 20):
        hidden = []
        for table in network.filters:
            for one in range(table.shape[2]):
                hidden.append(max(sum(float(table[i, window[at + i], one]) for i in range(len(table)))
                                  for at in range(len(window) - len(table) + 1)))
        hidden = np.maximum(np.array(hidden) + network.bias, 0)
        scores = np.exp([sum(h * w for h, w in zip(hidden, column)) for column in network.output.T])
        np.testing.assert_allclose(network.probabilities(window[None])[0], scores / scores.sum(), rtol=1e-4)


def test_training_sample_holds_rare_labels_and_no_copies(spark):
    rows = [("one text", "aa")] * 500 + [(f"text {i}", "aa") for i in range(2000)] + [("rare", "bb"), ("one text", "bb")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    sample = [tuple(row) for row in labelled_sample(docs, "lang", 20).collect()]
    assert len(sample) == len(set(sample)) == 20
    assert {row for row in sample if row[1] == "bb"} == {("rare", "bb"), ("one text", "bb")}
    assert len(labelled_sample(docs, "lang", 5000).collect()) == 2003


def test_quality_of_held_out_texts(spark):
    make = random.Random(3)
    good = lambda: "\n".join(" ".join(make.choices(["some", "plain", "prose", "words,", "here."], k=9)) for _ in range(5))
    bad = lambda: "\n".join("BUY!! $$$ NOW### " * 4 for _ in range(make.randint(1, 6)))
    docs = spark.createDataFrame([(i, good() if i % 2 else bad(), bool(i % 2)) for i in range(200)],
                                 "doc_id long, text string, good boolean")
    model = fit_quality(docs.where("doc_id < 100").select("text", "good"))
    for row in score_quality(docs.where("doc_id >= 100"), model).collect():
        assert (row.score > 0.5) == bool(row.doc_id % 2)
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(empty, model).collect())
    assert [r.score for r in score_quality(empty, fit_quality(docs.limit(0).select("text", "good"))).collect()] == [0.5] * 2


def test_marginals_equal_a_sum_over_all_labelings():
    make = np.random.default_rng(1)
    moves, rows = make.normal(size=(2, 2)), [make.normal(size=n) for n in (1, 4, 7)]
    chance, steps = line_quality.marginals(*line_quality.padded(rows), moves)
    for row, got, taken in zip(rows, chance, steps):
        good, pairs, total = np.zeros(len(row)), np.zeros((2, 2)), 0.0
        for labels in itertools.product((0, 1), repeat=len(row)):
            weight = np.exp(row @ labels + sum(moves[step] for step in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
            for step in zip(labels, labels[1:]):
                pairs[step] += weight
        assert np.allclose(got[:len(row)], good / total, atol=1e-5) and np.allclose(taken, pairs / total, atol=1e-5)


def test_long_texts_are_scored_in_blocks_of_lines(spark, monkeypatch):
    model = np.random.default_rng(2).normal(size=22), np.array([[1.0, 0.0], [0.0, 1.0]])
    docs = spark.createDataFrame([(i, "Some LINE\n\n42 $$\n" * n) for i, n in enumerate((0, 1, 9, 3000))],
                                 "doc_id long, text string").coalesce(1)
    whole = score_quality(docs, model).collect()
    monkeypatch.setattr(line_quality, "BLOCK", 7)
    monkeypatch.setattr(line_quality, "CELLS", 20)
    text = b"a B\n\n9" * 30
    assert np.allclose(line_quality.evidence(text, model[0])[0], line_quality.features(text.split(b"\n")) @ model[0])
    assert np.allclose([r.score for r in score_quality(docs, model).collect()], [r.score for r in whole])


def test_empty_tables(spark, tmp_path):
    docs = frame(spark, [], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert not remove_repeats(docs).collect()
    assert not near_duplicate_groups(docs, 4, 4).collect()
    assert not find_items(docs, items).collect()
    assert not encode_pieces(docs, read_model()).collect()


def test_crowded_groups_of_runs_lose_the_same_bytes(spark, texts, monkeypatch):
    docs = frame(spark, texts, "doc_id long, text string")
    want = Counter(map(tuple, remove_repeats(docs, 60).collect()))
    monkeypatch.setattr("tessera.llm.repeated_text.CROWDED", 1)
    assert Counter(map(tuple, remove_repeats(docs, 60).collect())) == want


def test_crowded_groups_give_stretches_instead_of_single_windows(spark, monkeypatch):
    monkeypatch.setattr("tessera.llm.repeated_text.CROWDED", 1)
    make = random.Random(8)
    passage, *around = ["".join(make.choices("abcdefgh ", k=150)) for _ in range(61)]
    docs = frame(spark, [(i, (a + passage + b).encode(), i) for i, (a, b) in enumerate(zip(around[::2], around[1::2]))],
                 "doc long, bytes binary, text_hash long")
    spans = repeated_spans(docs, 60).collect()
    windows = {(x.doc, at) for x in spans for at in range(x.start, x.start + x.size - 59)}
    assert {(i, at) for i in range(30) for at in range(150, 241)} <= windows
    first = {i: runs(x.encode(), 60)[2] for i, x in enumerate(a + passage + b for a, b in zip(around[::2], around[1::2]))}
    assert len(spans) == len({(x.doc, int(np.searchsorted(first[x.doc], x.start, "right"))) for x in spans})


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_benchmark_search_splits_each_text_once(spark):
    docs = frame(spark, [(1, "one two three four five six"), (2, "one two"), (3, None)])
    found = shingle_hashes(docs, "doc_id", F.col("text"), [5])
    assert plan_of(found).count("regexp_extract_all") == 1
    assert [row.doc_id for row in found.collect()] == [1, 1]


def test_repeated_text_needs_one_python_worker_for_each_task(spark):
    docs = spark.createDataFrame([(1, 1, b"x" * 300)], "doc long, text_hash long, bytes binary")
    for stage in plan_of(repeated_spans(docs, 200)).split("Exchange"):
        assert stage.count("MapInArrow") <= 1, stage
