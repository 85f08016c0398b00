"""Spelling variants against a comparison of all pairs. The words are made up for the test."""

import random

from slowlink.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def brute_force(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        out[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row[1] = root
    return {word: tuple(row) for word, row in out.items()}


def random_words(n, seed):
    chance = random.Random(seed)
    words = {"".join(chance.choice("abé") for _ in range(chance.randint(5, 9))) for _ in range(n)}
    return {word: chance.choice([3, 4, 7, 20, 50]) for word in sorted(words)}


def grouped(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r["word"]: tuple(r)[1:] for r in spelling.group_spellings(df).collect()}


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    # short lists, so that words look into several of them
    monkeypatch.setattr(spelling, "LIST_LETTERS", 700)
    counts = random_words(900, 1)
    counts |= {"x" * 3000: 9, "x" * 2999 + "y": 30, "straße": 3, "strasse": 90, "strase": 12}
    assert grouped(spark, counts) == brute_force(counts)


def test_many_words_with_one_beginning(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LIST_LETTERS", 1000)
    counts = {"commonstart" + word: n for word, n in random_words(400, 2).items()}
    assert grouped(spark, counts) == brute_force(counts)


def test_counting(spark):
    docs = spark.createDataFrame(
        [(1, "Hello, HELLO wörld été ÉTÉÉÉ"), (2, None), (3, ""), (None, "hello hell"),
         (1, "Hello, HELLO wörld été ÉTÉÉÉ")], "doc_id long, text string")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == {"hello": 5, "wörld": 2, "ÉtÉÉÉ": 2}
    respelled = spelling.count_words(docs, lambda doc_id, w: w + "s" if doc_id == 1 else w)
    assert {r["word"]: r["n"] for r in respelled.collect()} == {
        "hello": 1, "hellos": 4, "wörlds": 2, "ÉtÉÉÉs": 2}


def test_nothing_to_group(spark):
    rare = spark.createDataFrame([("words", 1), (None, 9)], "word string, n long")
    assert spelling.group_spellings(rare).collect() == []
    alone = spark.createDataFrame([("words", 3)], "word string, n long")
    assert [tuple(r) for r in spelling.group_spellings(alone).collect()] == [
        ("words", None, "words", 3, 0, None)]
