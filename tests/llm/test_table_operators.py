"""Sharding, vector search and URL reputation on small made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from tessera.llm.sharding import interleave_shards
from tessera.llm.url_reputation import judge_urls, reputation, with_levels
from tessera.llm.vector_search import nearest


def test_shards_hold_equal_counts_and_the_same_mixture(spark):
    rows = [(i, "hot" if i % 3 else None if i % 2 else "cold", 1) for i in range(1003)] + [(5, "hot", 1)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, source string, key int")
    out = interleave_shards(docs, 7, "source").collect()
    assert Counter((r.doc_id, r.source, r.key) for r in out) == Counter(rows)
    sizes = Counter(r.shard for r in out)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    for shard, size in sizes.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(size))
    for source in ("hot", "cold", None):
        shares = Counter(r.shard for r in out if r.source == source)
        assert max(shares.values()) - min(shares.values()) <= 3
    assert not interleave_shards(docs.limit(0), 7, "source").collect()


def test_shards_cut_the_order_of_fractional_ranks(spark):
    sizes = {"large": 400, "middle": 77, "small": 3, None: 20}
    rows = [(i, source) for source, size in sizes.items() for i in range(size)]
    out = interleave_shards(spark.createDataFrame(rows, "doc_id long, source string"), 6, "source").collect()
    seen, places = Counter(), []
    for position, row in enumerate(sorted(out, key=lambda r: (r.shard, r.slot))):
        assert row.shard == position * 6 // len(rows)
        places.append((seen[row.source] + 0.5) / sizes[row.source])
        seen[row.source] += 1
    assert places == sorted(places)


def test_nearest_vectors(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(600, 16)).astype(np.float32)
    vectors[100:130] = vectors[99]  # a group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [0.0] * 16), (951, [float("nan")] * 16), (952, [None] * 16), (953, [1.0] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest(table, table.where("vec_id % 50 = 0"), k=5).collect()
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    found = 0
    for query in range(0, 600, 50):
        score = np.round(exact @ exact[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(600), -score))[:5].tolist()
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        assert [rank for rank, _ in mine] == [1, 2, 3, 4, 5]
        found += len({vec for _, vec in mine} & set(best))
        if query == 100:
            assert [vec for _, vec in mine] == [99, 101, 102, 103, 104]
    assert found >= 0.9 * 60
    assert {r.query_id for r in got} == set(range(0, 600, 50))
    assert len(nearest(table.where("vec_id < 3"), table.where("vec_id = 0"), k=5).collect()) == 2


def test_nearest_of_many_almost_equal_vectors(spark):
    random = np.random.default_rng(6)
    vectors = (random.normal(size=16) + random.normal(scale=1e-3, size=(200, 16))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): r.vec_id for r in nearest(table, table.where("vec_id % 50 = 0"), k=5).collect()}
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    for query in range(0, 200, 50):
        best = [i for i in np.argsort(-(exact @ exact[query])).tolist() if i != query][:5]
        assert [got[query, rank] for rank in range(1, 6)] == best


def test_hosts_with_enough_bad_pages_are_blocked(spark):
    outcomes = [("bad.spam.com", False)] * 60 + [("fine.org", True)] * 200 + [("www.other.org", True)] * 50 + \
        [("new.org", False), ("x.org", None), (None, True)]
    urls = [(1, "http://BAD.spam.com/a?b"), (2, "https://fine.org/x#y"), (3, "http://new.org"), (4, None),
            (5, "no address"), (6, "http://sub.fine.org/private/1"), (7, "http://bad.spam.com/ok/2"), (8, "http://un.known/")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    table = spark.createDataFrame(outcomes, "host string, good boolean")
    rules = [("block", "org", "/private/"), ("allow", "spam.com", "/ok/"), ("block", "spam.com", "/ok/2/3")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, table, rules).collect()}
    assert got == {
        1: ("bad.spam.com", "/a", None, "block"), 2: ("fine.org", "/x", None, "allow"), 3: ("new.org", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("sub.fine.org", "/private/1", "org/private/", "block"),
        7: ("bad.spam.com", "/ok/2", "spam.com/ok/", "allow"), 8: ("un.known", "/", None, "allow")}
    assert {r.verdict for r in judge_urls(pages, table.limit(0), []).collect()} == {"allow"}


def plain_reputation(counts, parts):
    """(level, name) -> posterior mean and deviation; ``counts`` is host -> (labels, good), ``parts`` its levels."""
    n, good = (sum(x) for x in zip(*counts.values()))
    found = {("all", ""): ((good + 1) / (n + 2), n)}
    for i, level in enumerate(("suffix", "domain", "host")):
        groups, parents = defaultdict(lambda: [0, 0]), {}
        for host, (labels, fine) in counts.items():
            name = (*parts[host], host)[i]
            parents[name] = ("all", "") if i == 0 else (("suffix", "domain")[i - 1], parts[host][i - 1])
            groups[name][0] += labels
            groups[name][1] += fine
        rates = {name: fine / labels for name, (labels, fine) in groups.items()}
        between = sum(groups[g][0] * (rate - good / n) ** 2 for g, rate in rates.items()) / max(len(groups) - 1, 1)
        within = sum(groups[g][0] * rate * (1 - rate) for g, rate in rates.items()) / max(n - len(groups), 1)
        size = (n - sum(labels ** 2 for labels, _ in groups.values()) / n) / max(len(groups) - 1, 1)
        shared = min(max((between - within) / (between + (size - 1) * within), 0.001), 0.5)
        strength = 1 / shared - 1
        for name, (labels, fine) in groups.items():
            prior = found[parents[name]][0]
            found[level, name] = (fine + strength * prior) / (labels + strength), labels + strength
    return {key: (mean, (mean * (1 - mean) / (weight + 1)) ** 0.5) for key, (mean, weight) in found.items()}


def test_reputation_equals_a_plain_computation(spark):
    counts = {"a.x.co.uk": (40, 3), "b.x.co.uk": (9, 1), "y.co.uk": (30, 29), "10.0.0.1": (5, 0), "10.1.0.1": (12, 12),
              "www.z.org:8080": (25, 20), "z.org": (1, 0)}
    parts = {"a.x.co.uk": ("co.uk", "x.co.uk"), "b.x.co.uk": ("co.uk", "x.co.uk"), "y.co.uk": ("co.uk", "y.co.uk"),
             "10.0.0.1": ("10.0.0.1",) * 2, "10.1.0.1": ("10.1.0.1",) * 2, "www.z.org:8080": ("org", "z.org"),
             "z.org": ("org", "z.org")}
    hosts = spark.createDataFrame([(host,) for host in counts], "host string")
    assert {r.host: (r.suffix, r.domain) for r in with_levels(hosts, ["co.uk", "com"]).collect()} == parts
    rows = [(host, i < good) for host, (labels, good) in counts.items() for i in range(labels)]
    got = reputation(spark.createDataFrame(rows, "host string, good boolean"), ["co.uk"]).collect()
    want = plain_reputation(counts, parts)
    assert len(got) == len(want)
    for row in got:
        np.testing.assert_allclose((row["mean"], row.deviation), want[row.level, row.name], rtol=1e-9)


def test_pages_may_have_any_columns_and_repeat(spark):
    pages = spark.createDataFrame([("a", "http://x.org/1")] * 2 + [(None, "http://x.org/2")], "host string, path string")
    out = judge_urls(pages, spark.createDataFrame([], "host string, good boolean"), [], id_col="host", url_col="path")
    assert sorted((r.page_id or "", r.host, r.path) for r in out.collect()) == [
        ("", "x.org", "/2"), ("a", "x.org", "/1"), ("a", "x.org", "/1")]
