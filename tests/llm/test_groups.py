"""Similar documents, fingerprints and benchmark passages against brute force."""

import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from slowlink.llm import decontaminate, shingle_join, simhash
from slowlink.llm.components import connected_components
from slowlink.llm.shingles import shingle_sets

DOCS = "doc_id long, text string, component_id string, key int"  # the last two names clash


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def documents():
    """Families of near copies with more and more edits, copies, short and empty texts."""
    rng = random.Random(1)
    texts = [None, "", " \t ", "one two", "ONE  two", "a b c d e", "a b c d e"]
    for size in (12, 60, 150):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(edited(base, rng, k % 7)) for k in range(40)]
    texts += [" ".join(f"z{k % 50}" for k in range(20_000))]
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [8, 1024])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "FAMILY_BLOCK", block)
    rows = documents()
    got = shingle_join.similar_groups(spark.createDataFrame([(*r, "c", 1) for r in rows], DOCS))
    assert set(map(tuple, got.collect())) == brute_groups(rows)
    assert shingle_join.similar_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(4)]
    near = [" ".join(edited(words, rng, 1)) for words in base]
    base = [" ".join(words) for words in base]
    rows = [(3, base[0]), (3, base[0]), (5, near[0]), (None, near[0]), (None, base[1]),
            (None, base[1]), (None, near[1]), (8, base[2]), (8, base[2]), (9, base[3]), (10, "")]
    docs = spark.createDataFrame([(*r, "c", 1) for r in rows], DOCS)
    got = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert got.columns == docs.columns
    kept = [(r["doc_id"], r["text"]) for r in got.collect()]
    without = [text for doc_id, text in kept if doc_id is None]
    assert len(without) == 1 and without[0] in (base[1], near[1])
    assert sorted(r for r in kept if r[0] is not None) == [
        (3, base[0]), (8, base[2]), (9, base[3]), (10, "")]


def test_links_of_a_family_connect_what_all_links_connect():
    rng = random.Random(5)
    base = [f"w{k}" for k in range(80)]
    texts = [" ".join(edited(base, rng, k % 9)) for k in range(120)]
    data = [t.encode() for t in texts]
    sets = shingle_sets(np.frombuffer(b"".join(data), np.uint8),
                        np.r_[0, np.cumsum([len(d) for d in data])])
    group = list(range(len(sets)))
    for a, b in shingle_join.connecting_links(sets):
        group = [group[a] if g == group[b] else g for g in group]
    parts = {frozenset(i for i, g in enumerate(group) if g == x) for x in group}
    want = {}
    for i, _, component in brute_groups(list(enumerate(texts))):
        want.setdefault(component, set()).add(i)
    assert parts == set(map(frozenset, want.values()))


def test_components_of_chain_and_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = dict(map(tuple, connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)}


def test_fingerprints_with_next_document(spark):
    rows = [(5, "alpha beta gamma delta " * 9), (9, None), (7, "é☃" * 5), (1, "one two three"),
            (12, "one two three")]
    df = spark.createDataFrame([(*r, "c", 1) for r in rows], DOCS)
    got = {r["doc_id"]: r for r in simhash.fingerprint_documents(df).collect()}
    order = sorted(rows, reverse=True)
    for k, (doc_id, text) in enumerate(order):
        text, after = text or "", order[(k + 1) % len(order)][1] or ""
        half = len(text) // 2
        prints = simhash.fingerprints([text, text[:len(text) - half] + after[:half], after])
        assert got[doc_id]["n_chars"] == len(text)
        assert got[doc_id]["fingerprint"] == prints[0].tobytes().hex()
        assert got[doc_id]["edited_fingerprint"] == prints[1].tobytes().hex()
        assert got[doc_id]["near_next"] == simhash.likeness(prints[:1], prints[2:])[0]
    assert got[1]["fingerprint"] == got[12]["fingerprint"]
    assert simhash.fingerprint_documents(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("radius", [3, 15, 20])
def test_radius_search_equals_brute_force(spark, radius):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 256, (6, 16), dtype=np.uint8)
    prints = []
    for k in range(120):
        bits = np.unpackbits(base[k % 6])
        bits[rng.choice(128, k % 13, replace=False)] ^= 1
        prints.append(np.packbits(bits))
    df = spark.createDataFrame([(k, p.tobytes().hex()) for k, p in enumerate(prints)],
                               "doc_id long, fingerprint string")
    want = {(a, b, d) for a in range(120) for b in range(120)
            if (d := int(np.bitwise_count(prints[a] ^ prints[b]).sum())) <= radius}
    got = list(map(tuple, simhash.near_fingerprints(df, df, radius).collect()))
    assert len(got) == len(want) and set(got) == want
    counts = {r["doc_id"]: r["n_near"] for r in
              simhash.count_near(df.where("doc_id < 10"), df, radius).collect()}
    assert counts == {a: sum(x == a for x, _, _ in want) - 1 for a in range(10)}


def test_look_ups_of_fingerprints_are_not_broadcast(spark):
    df = spark.createDataFrame([(k, f"{k:032x}") for k in range(5)], "doc_id long, fingerprint string")
    plan = simhash.near_pairs(df, df)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_copies_are_counted_in_the_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = simhash.fingerprint_all_documents(spark, folder).collect()
    prints = np.array([list(bytes.fromhex(r["fingerprint"])) for r in rows], np.uint8)
    assert len({r["doc_id"] for r in rows}) == len(rows)
    for r, own in zip(rows, prints, strict=True):
        if r["doc_id"] % 100:
            assert r["n_near"] is None
        else:
            near = np.bitwise_count(prints ^ own).sum(1, dtype=int) <= simhash.RADIUS
            assert r["n_near"] == near.sum() - 1


def passages_by_comparison(docs, items):
    """(doc, item): similarity and first word of the best of all windows of the item's length."""
    found = {}
    for doc, text in docs:
        for item, wanted in items:
            size = min(len(wanted), len(text))
            for start in range(len(text) - size + 1):
                a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
                        for w in (text[start:start + size], wanted))
                same = (a & b).total() / (a | b).total()
                if same >= 0.8 and same > found.get((doc, item), (0, 0))[0]:
                    found[doc, item] = same, start
    return found


def test_benchmark_passages_equal_comparison_of_all_windows(spark):
    rng = random.Random(8)

    def words(n, of=10**5):
        return [f"w{rng.randrange(of)}" for _ in range(n)]

    items = [(k, words(rng.choice([8, 20, 45, 90]), rng.choice([3, 10**5]))) for k in range(12)]
    docs = [(doc, words(rng.randrange(30)) + edited(rng.choice(items)[1], rng, doc % 3)
             + words(rng.randrange(30), 3)) for doc in range(60)]
    want = passages_by_comparison(docs, items)
    got = decontaminate.find_benchmark_passages(
        spark.createDataFrame([(d, " ".join(w)) for d, w in docs], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]): (r["similarity"], r["start_word"]) for r in got.collect()}
    assert len(want) > 20 and set(got) == set(want)
    assert all(got[k][0] == pytest.approx(v[0]) and got[k][1] == v[1] for k, v in want.items())


def test_benchmark_passages(spark):
    rng = random.Random(2)

    def word():
        return f"w{rng.randrange(10**5)}"

    items = [[word() for _ in range(n)] for n in (12, 30, 30, 64)]
    noise = [[word() for _ in range(50)] for _ in range(6)]
    rows = [(1, noise[0] + items[0] + noise[1]), (2, items[1]), (3, [w.upper() for w in items[3]]),
            (4, noise[2]), (5, noise[3] + edited(items[3], rng, 1) + noise[4]),
            (6, noise[5] + items[2][:15]), (7, items[0] + items[1] + items[0])]
    docs = spark.createDataFrame([(i, " ".join(w), "c", 1) for i, w in rows]
                                 + [(8, None, "c", 1), (9, "", "c", 1)], DOCS)
    benchmark = spark.createDataFrame(
        [(k, " ".join(w)) for k, w in enumerate(items)] + [(8, "too short"), (9, None)],
        "item_id long, text string")
    got = decontaminate.find_benchmark_passages(docs, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {
        (1, 0), (2, 1), (3, 3), (5, 3), (7, 0), (7, 1)}
    assert decontaminate.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_whole_table_has_planted_copies(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = shingle_join.group_similar_documents(spark, folder).collect()
    assert set(map(tuple, got)) == brute_groups(list(map(tuple, rows)))
