"""Equal texts, collocations and spelling variants, against plain Python over small made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from sparkscrub.llm import collocations as phrases
from sparkscrub.llm.collocations import collocations
from sparkscrub.llm.digest_runs import digest_texts, drop_copies, exact_groups, merge_runs
from sparkscrub.llm.spelling_variants import count_words, near_words, spelling_forms


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def copies(spark):
    rng = Random(2)
    texts = [None, "", " ", "É", "é", "A\x00", "a", "x" * 100_000] + [rng.choice(("same", "SAME", "Same")) for _ in range(500)]
    texts += [f"t{rng.randrange(400)}" for _ in range(700)]
    rows = [(i, t, "best", 1) for i, t in enumerate(texts)] + [(3, "É", "repeated row", 2), (None, "no id", None, None), (None, "a", None, None)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, digest string, size int")


@pytest.mark.parametrize("largest", [True, False])
def test_equal_texts_keep_one_id(spark, copies, largest):
    rows, docs = copies
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lower(text), []).append(i)
    want = Counter()
    for text, ids in groups.items():
        keep = (max if largest else min)((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter(map(tuple, exact_groups(docs.repartition(7), largest=largest).collect())) == want


def test_runs_merge_in_several_rounds(spark, copies):
    rows, docs = copies
    merged = merge_runs(digest_texts(docs.repartition(30)), fan_in=3)
    sizes = Counter(sha256(lower(t).encode()).digest() for _, t, *_ in rows)
    assert {bytes(r["digest"]): r["size"] for r in merged.collect()} == sizes
    assert merged.count() == len(sizes)


def test_dropping_copies_keeps_columns_and_empty_tables_stay_empty(copies):
    rows, docs = copies
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect() if r["doc_id"] is not None} == {max(j for j, u, *_ in rows if j is not None and lower(u) == lower(t))
                                                                                for i, t, *_ in rows if i is not None}
    assert exact_groups(docs.limit(0)).count() == 0


def plain_collocations(rows, longest, least, covered, most):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside.get(p[i:j], 0), a)
        scored = []
        for p, a in frequent.items():
            if 100 * inside.get(p, -1) < covered * a:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return out


@pytest.mark.parametrize(("covered", "chunk"), [(100, 4_000_000), (80, 300)])
def test_collocations_equal_plain_counts(spark, monkeypatch, covered, chunk):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    rng = Random(5)
    usual = ["New York City hall", "as far  as\tI know", "é É ½", "a a a a a a", "x. y, z"]
    rows = [(rng.choice(("en", "en", None, "und", "de")), " ".join(rng.choice([*usual, *"abcdefgh", "b.c", "d\ne", "\x00", "no break"])
                                                                   for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("fr", " .,"), ("en", "New York City hall " * 3000)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    got = collocations(docs, least=20, covered=covered, most=40).collect()
    want = plain_collocations(rows, 5, 20, covered, 40)
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 60
    assert collocations(docs.limit(0)).count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_forms_equal_brute_force(spark):
    rng = Random(9)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abeéÀt", k=rng.randint(7, 12)))
        for times in (rng.randint(200, 4000), rng.randint(2, 300), rng.randint(2, 40), 2, 2):
            counts[word] += times
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(("", "q", "aé", word[i] * 2)) + word[i + 1:]
    counts = {w: n for w, n in counts.items() if len(w) >= 7}
    pairs = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for word, others in pairs.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    want = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        want.add((word, form, root, counts[word], len(pairs[word]), counts[form] if form else None))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling_forms(words).collect()} == want
    assert sum(form is not None and forms[form] is not None for form in forms.values()) > 5
    assert {tuple(r) for r in near_words(words, parts=5).collect()} == {(w, v) for w, others in pairs.items() for v in others}
    assert spelling_forms(words.limit(0)).count() == 0


def test_tables_of_words_are_never_broadcast(spark):
    words = spark.range(50).selectExpr("concat('abcdefg', char(97 + id % 25)) AS word", "id * id + 2 AS n").dropDuplicates(["word"])
    for joined in (spelling_forms(words), near_words(words)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Abcdefg abcdefG", "xabcdefg1abcdefg", "ÀBCDEFG àbcdefg ÀbcdefG", None, "", "short short", "abcdefgĀ", "a" * 50_000, "a" * 50_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in count_words(docs).collect()} == {("abcdefg", 4), ("Àbcdefg", 2), ("a" * 50_000, 2)}
