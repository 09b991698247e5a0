"""Sharding, address rules and vector links against brute force, with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelworks.llm import near_vectors, shards, url_filter


def test_a_further_shard_only_takes_rows(spark):
    keys = spark.range(8000).select(*(shards.rendezvous_shard(F.col("id"), w).alias(n) for n, w in (("now", [1, 1, 2]), ("grown", [1, 1, 2, 1]))))
    rows = keys.collect()
    assert all(r.grown in (r.now, 3) for r in rows)
    share = [sum(r.now == i for r in rows) / len(rows) for i in range(3)]
    assert share == pytest.approx([0.25, 0.25, 0.5], abs=0.03)
    with pytest.raises(ValueError):
        shards.rendezvous_shard(F.col("id"), [1, 0])


def test_slots_have_no_gaps_with_repeated_and_null_rows(spark):
    rows = [(i % 7 or None, i % 3) for i in range(500)]
    numbered = shards.number_in_shards(spark.createDataFrame(rows, "key int, shard int"), cells=4).collect()
    assert sorted((r.key or 0, r.shard) for r in numbered) == sorted((k or 0, s) for k, s in rows)
    for shard in range(3):
        slots = sorted(r.slot for r in numbered if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_address_rules_are_those_of_brute_force(spark):
    allow, block = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]
    rng = random.Random(2)
    hosts = ["com", "a.com", "example.com", "www.example.com", "b.WWW.Example.com", "net", "x.net", "badexample.com", "org", "", "a.com:80"]
    urls = [None, "", "example.com/en/", "http://", "x://y://example.com/en/"]
    urls += [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en', '/es/1', '/fr/#a', '?/en/', '/EN/'])}{rng.choice(['', 'x', '?q', '#f'])}" for _ in range(400)]
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def judge(url):
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end].translate(low), rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in allow + block if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        return host, path, rule, "block" if rule in block else "allow"

    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, allow, block).collect()}
    assert found == {i: judge(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), allow, block).count() == 0


def test_a_cascade_is_exact_over_its_keys(spark):
    universe = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = url_filter.build_cascade(universe, universe.where("substr(key, -1) = '3'"))
    assert len(cascade.levels) > 1
    assert universe.where(cascade.lists(F.col("key")) != F.col("key").endswith("3")).count() == 0


def test_vector_links_are_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 60)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    rows = [(base[i % 60] + rng.normal(size=16) * rng.choice([0, 0.05, 0.12, 1])).tolist() for i in range(400)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    table = [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate(rows + odd)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()}

    def usable(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    least, links = {i: i for i, _, _ in table}, {i: set() for i, _, _ in table}
    good = [(i, np.array(v) / np.linalg.norm(v), lab) for i, v, lab in table if lab is not None and usable(v)]
    for i, a, la in good:
        links[i] = {j for j, b, lb in good if i != j and la == lb and len(a) == len(b) and a @ b >= 0.98}
    for _ in range(20):
        for i, near in links.items():
            least[i] = min([least[i], *(least[j] for j in near)])
    assert found == {i: (len(links[i]), least[i], least[i] == i) for i, _, _ in table}
    assert sum(map(len, links.values())) > 200


def test_a_large_group_of_near_vectors_is_searched_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SIDE_VALUES", 256 * 500)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 64)
    made, multiply = [], near_vectors._blocks

    def watched(*given):
        for left, right, near in multiply(*given):
            made.append(near.size)
            yield left, right, near

    rng = np.random.default_rng(6)
    group = 1 + rng.normal(size=(1500, 8)) * 0.02
    flags = np.ones(len(group), bool)
    monkeypatch.setattr(near_vectors, "_blocks", watched)
    linked, top = near_vectors.link_vectors(group / np.linalg.norm(group, axis=1, keepdims=True), flags.astype(int), flags, flags, 0.98)
    assert set(linked) == {1499} and len(set(top)) == 1 and max(made) <= 64 * 64

    monkeypatch.setattr(near_vectors, "_blocks", multiply)
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(group.tolist())], "vec_id long, embedding array<double>, label int")
    found = near_vectors.near_vectors(rows).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(i, 1499, 0) for i in range(1500)]


def test_vectors_without_a_key_or_with_a_shared_one_keep_their_rows(spark):
    near, far, lone = [1.0, 0.0, 0.1], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    table = [(None, near, 1), (5, [1.0, 0.0, 0.11], 1), (None, far, 1), (None, lone, None), (7, lone, 1), (7, far, 2), (7, None, 1), (None, far, 1)]
    found = near_vectors.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()
    expected = [(None, 1, 5, False), (5, 1, 5, True), (None, 1, None, True), (None, 0, None, True), (7, 0, 7, True), (7, 0, 7, True), (7, 0, 7, True), (None, 1, None, True)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_vectors_without_structure_take_few_comparisons_beyond_their_pairs(monkeypatch):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(1000, 64))
    vectors = np.repeat(base, 3, axis=0) + rng.normal(size=(3000, 64)) * 0.08
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    weights, every = np.ones(len(vectors), int), np.ones(len(vectors), bool)
    near = (vectors @ vectors.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)
    assert near.sum() > 3000

    pairs = list(near_vectors.CoverTree(vectors, 0.1).close_leaves(0.2))
    assert len(pairs) <= (len(vectors) // near_vectors.LEAF_VECTORS) ** 2
    assert len(near_vectors.useful_centres(vectors[::3], 0.2)) == 1
    for leaf in (near_vectors.LEAF_VECTORS, 1):
        monkeypatch.setattr(near_vectors, "LEAF_VECTORS", leaf)
        linked, top = near_vectors.link_vectors(vectors, weights, every, every, 0.98)
        assert (linked == near.sum(1)).all()
        assert (top[near.nonzero()[0]] == top[near.nonzero()[1]]).all() and len(set(top)) >= 1000


def test_separate_groups_of_vectors_are_dealt_to_many_centres():
    rng = np.random.default_rng(9)
    groups = np.eye(16)[np.arange(800) % 16] + rng.normal(size=(800, 16)) * 0.01
    assert len(near_vectors.useful_centres(groups / np.linalg.norm(groups, axis=1, keepdims=True), 0.2)) > 1
