"""Links between texts and between vectors, against brute force over small made-up rows."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from sparkscrub.llm import binary_codes
from sparkscrub.llm import jaccard_join as overlap_join
from sparkscrub.llm.binary_codes import similar_vectors
from sparkscrub.llm.groups import components, each_block, in_blocks, small_blocks_together
from sparkscrub.llm.jaccard_join import in_order, jaccard_join, may_link, parity_sketch
from sparkscrub.llm.shingles import shingle_set


def smallest_reachable(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    got = {r["id"]: r["component_id"] for r in components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    ids = {x for e in edges for x in e} - {200}
    assert got == smallest_reachable(ids, [e for e in edges if 200 not in e])


def test_every_pair_of_a_large_group_meets_in_one_block(spark):
    members = spark.createDataFrame([(g, i, 1) for g, n in ((1, 30), (2, 3)) for i in range(n)], "g int, id int, w int")
    met = {}
    for row in in_blocks(members, ["g"], "id", "w", 8, 1000).collect():
        met.setdefault(row["block"], []).append(row)
    seen = [(a["g"], *sorted((a["id"], b["id"]))) for rows in met.values() for a, b in combinations(rows, 2)
            if not a["cross"] or a["chunk"] != b["chunk"]]
    assert len(seen) == len(set(seen)) == 30 * 29 // 2 + 3


def test_small_blocks_come_together_and_whole():
    names = ["a"] * 2 + ["b"] * 3 + ["c"] * 9 + ["d"] + ["e"] * 4
    rows = pa.table({"block": names, "row": range(len(names))})
    got = [t.to_pydict() for t in small_blocks_together(each_block(rows.to_batches(max_chunksize=4)), 5)]
    assert [sorted(set(t["block"])) for t in got] == [["a", "b"], ["c"], ["d", "e"]]
    assert [row for t in got for row in t["row"]] == list(range(len(names)))
    assert not list(small_blocks_together(each_block([]), 5))


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + min(n, len(words))]) for i in range(len(words) - min(n, len(words)) + 1)} if words else set()


def test_sketches_keep_every_similar_pair_and_few_others():
    rng = np.random.default_rng(4)
    for size in (1, 40, 1000, 1024, 1025, 4090, 20_000):
        base = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        fewer = base[: max(1, -(-80 * len(base) // 100))]  # exactly as similar as 80% asks for
        other = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        sets = [other, base, fewer] if len(fewer) < len(base) else [base, base]
        got = may_link([parity_sketch(s) for s in sets], np.array([len(s) for s in sets]), 80)
        assert got.tolist() == [False, True, True][-len(sets):]


def test_frequent_shingles_follow_the_sample_and_leave_room(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "SAMPLE_SHARE", 1.0)
    texts = [" ".join(f"w{row}x{i}" for i in range(12)) + " one common phrase" for row in range(600)] + [None, ""]
    sets = [shingle_set(text, 3) for text in texts]
    common = shingle_set("one common phrase", 3)

    def late(rows: int) -> tuple[int, float]:
        docs = spark.createDataFrame([(text,) for text in texts[:rows]], "text string")
        table = overlap_join.frequent_shingles(docs, 3, sum(map(len, sets[:rows])))
        return len(in_order(common, table)[1]), np.unpackbits(table).mean()

    assert late(2)[0] == 1  # held by two texts only, but met in the sample
    monkeypatch.setattr(overlap_join, "MARK_BITS", 10)
    marked, filled = late(602)  # many times as many shingles as bits
    assert marked == 1 and 0.2 < filled < 0.7


def test_jaccard_join_equals_brute_force(spark):
    rng = Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two", "one\ttwo", "é É", "É é"]
    for size in (9, 10, 11, 30, 60, 300):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for changes in (0, 1, 1, 2, 3, 5, 8):
            words = list(base)
            for _ in range(changes):
                words[rng.randrange(size)] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(words[:rng.choice((size, size, size - 1))]))
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(12, texts[12], "repeated row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    for words, percent in ((3, 90), (5, 80)):
        sets = {i: shingles(t, words) for i, t in enumerate(texts)}
        links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
                 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = {i: (len(sets[i]), c) for i, c in smallest_reachable(sets, links).items()}
        got = jaccard_join(docs, words=words, percent=percent).collect()
        assert len(got) == len(rows)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
        assert len(links) > 10
    assert jaccard_join(docs.limit(0)).count() == 0


def test_similar_vectors_equal_brute_force_and_odd_vectors_stay_alone(spark):
    rng = np.random.default_rng(5)
    rows = []
    for centre in rng.standard_normal((12, 32)):
        for noise in (0, 0, 0.05, 0.1, 0.2, 0.3, 0.6):
            rows.append((len(rows), [float(x) for x in centre + noise * rng.standard_normal(32)], len(rows) % 2))
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32]
    first_odd = len(rows)
    rows += [(first_odd + i, v, 1) for i, v in enumerate(odd)] + [(first_odd + 10, rows[0][1], None), (first_odd + 11, rows[0][1][:16], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = []
    for a, b in combinations(rows[:first_odd], 2):
        x, y = np.array(a[1]), np.array(b[1])
        if a[2] == b[2] and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
            links.append((a[0], b[0]))
    want = smallest_reachable([r[0] for r in rows], links)
    got = {r["vec_id"]: r for r in similar_vectors(vectors).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_links"] for i, r in got.items()} == {i: sum(i in link for link in links) for i in want}
    assert all(r["kept"] == (i == want[i]) for i, r in got.items())
    assert similar_vectors(vectors.limit(0)).count() == 0


def test_vectors_with_shared_keys_are_found_once(spark, monkeypatch):
    plans = []

    def watched(members, *args):
        plans.append(members._jdf.queryExecution().optimizedPlan().toString())
        return in_blocks(members, *args)

    monkeypatch.setattr(binary_codes, "in_blocks", watched)
    vectors = spark.createDataFrame([(i, "a", [1.0, 0.001 * i]) for i in range(4)], "vec_id long, label string, embedding array<double>")
    assert similar_vectors(vectors).count() == 4
    assert len(plans) == 1 and "Join" not in plans[0]  # the blocks read their members twice


def test_pairs_just_above_the_threshold_meet_outside_the_fit_sample(spark):
    rng = np.random.default_rng(8)
    rows, bands = [], (0.931, 0.94, 0.96)
    for cosine in np.repeat(bands, 300):
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        rows += [(len(rows), a.tolist(), 1), (len(rows) + 1, (cosine * a + np.sqrt(1 - cosine ** 2) * b).tolist(), 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    linked = {r["vec_id"] for r in similar_vectors(vectors, sample_rows=100).where("n_links > 0").collect()}
    for i, cosine in enumerate(bands):
        assert len(linked & set(range(600 * i, 600 * (i + 1)))) >= 0.985 * 600, cosine
