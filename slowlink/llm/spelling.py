"""Spelling variants: frequent words that differ by one inserted, deleted or replaced letter.

The vocabulary is sorted and cut into lists of about equal size. A word is compared with a list by
dynamic programming: words with the same beginning share the rows of the edit matrix, of which only
the three cells around the diagonal can matter. The longest common prefixes of neighbours tell which
words share a row; as soon as no cell of it is below two, the whole range behind it is skipped.

One edit leaves the first or the last half of a word as it is. So each word looks among the words
with its first half, in the sorted list, and among those with its last half, in the sorted list of
reversed words, and mostly meets a single list of each kind.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlink.llm.common import blocks, keep

#: Letters after A-Z became a-z: ASCII and the Latin-1 letters.
RUN = re.compile("[a-zÀ-ÿ]+")
MIN_LETTERS, MIN_COUNT = 5, 3
#: A near word is the form of a word if it is this many times as frequent.
FORM_RATIO = 2
#: Different words a task counts before it hands them on.
COUNTED = 300_000
#: Letters of one sorted list, on average, and words compared with it at once.
LIST_LETTERS, QUERIES = 500_000, 10_000
ENTRY = "part int, query boolean, reversed boolean, key string, n long"


def count_words(docs: DataFrame, respell: Callable[[object, str], str] | None = None) -> DataFrame:
    """(word, n) of the words of at least MIN_LETTERS code points in all texts.

    Words are runs of letters, with A-Z in lower case. ``respell`` may give another spelling for a
    word of a document, from its doc_id and the word. Null texts have no words.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def found() -> pa.RecordBatch:
            words = [word for word in counts if len(word) >= MIN_LETTERS]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()),
                 pa.array([counts[word] for word in words], pa.int64())], names=["word", "n"])

        for block in blocks(batches):
            for doc_id, text in zip(block.column("doc_id").to_pylist(),
                                    block.column("text").to_pylist(), strict=True):
                # as bytes, only A-Z changes
                words = RUN.findall((text or "").encode().lower().decode())
                if respell is None:
                    counts.update(words)
                else:
                    for word, n in Counter(words).items():
                        counts[respell(doc_id, word)] += n
            if len(counts) > COUNTED:
                yield found()
                counts.clear()
        yield found()

    return (docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def kept_letters(key: str, backward: bool) -> int:
    """How many letters at the start of ``key`` a near word must share to be found this way.

    Of two words one edit apart, with the longer of n letters or the shorter of n - 1, the equal
    letters before and after the edit are at least n - 2, so one of both halves is reached.
    """
    return (len(key) - 1) // 2 if backward else len(key) // 2


class SortedWords:
    """A sorted list of distinct words, its letters in one array, and neighbours' common prefixes."""

    def __init__(self, words: list[str], counts: np.ndarray, backward: bool) -> None:
        self.words, self.counts, self.backward = words, counts, backward
        self.places = {word: at for at, word in enumerate(words)}
        self.codes, self.starts, self.sizes = letters(words)
        common = np.zeros(len(words), np.int64)
        at = np.arange(1, len(words))
        while len(at):  # all pairs of neighbours that agree so far, one letter further
            k = common[at[0]]
            at = at[np.minimum(self.sizes[at], self.sizes[at - 1]) > k]
            at = at[self.codes[self.starts[at] + k] == self.codes[self.starts[at - 1] + k]]
            common[at] += 1
        order = np.argsort(common[1:], kind="stable") + 1
        depths = common[order]
        levels, first = np.unique(depths, return_index=True)
        # where a range of words with the same first k letters parts at the next one
        self.partings = dict(zip(levels.tolist(), np.split(order, first[1:]), strict=False))

    def ranges(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per query how many letters are kept, and the range of words that begin with them."""
        kept = [kept_letters(query, self.backward) for query in queries]
        low, high = [], []
        for query, k in zip(queries, kept, strict=True):
            low.append(bisect_left(self.words, query[:k]))
            high.append(bisect_right(self.words, query[:k], lo=low[-1], key=lambda w: w[:k]))
        return np.array(kept), np.array(low), np.array(high)

    def near(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions (query, word) one edit apart whose kept letters are equal."""
        codes, starts, sizes = letters(queries)
        kept, low, high = self.ranges(queries)
        own = np.array([self.places.get(query, -1) for query in queries])
        none = np.zeros(0, np.int64)

        def letter(query: np.ndarray, k: int) -> np.ndarray:
            inside = k < sizes[query]
            return np.where(inside, codes[np.where(inside, starts[query] + k, 0)], -1)

        # ranges of words still open: query, first and last word, and the cells of the row at the
        # diagonal and beside it, that is the edits between the letters read and as many of the
        # query's, one fewer and one more
        query = lo = hi = less = same = more = none
        found: list[tuple[np.ndarray, np.ndarray]] = [(none, none)]
        k, waiting = 0, np.argsort(kept, kind="stable")
        waiting = waiting[low[waiting] < high[waiting]]
        while len(query) or len(waiting):
            if not len(query):
                k = int(kept[waiting[0]])
            n = int(np.searchsorted(kept[waiting], k, "right"))
            new, waiting = waiting[:n], waiting[n:]
            query, lo, hi = (np.concatenate(pair) for pair in (
                (query, new), (lo, low[new]), (hi, high[new])))
            less = np.concatenate([less, np.full(n, 1 if k else 2)])
            same = np.concatenate([same, np.zeros(n, np.int64)])
            more = np.concatenate([more, np.where(sizes[new] > k, 1, 2)])
            # the first word of a range may end here
            ends = self.sizes[lo] == k
            rest = sizes[query] - k
            edits = np.select([rest == -1, rest == 0, rest == 1], [less, same, more], 2)
            hit = ends & (edits == 1)
            found.append((query[hit], lo[hit]))
            # each range parts where the next letter changes
            partings = self.partings.get(k, none)
            first = np.searchsorted(partings, lo, "right")
            n_parts = np.searchsorted(partings, hi, "left") - first
            parent = np.repeat(np.arange(len(query)), n_parts + ~ends)
            nth = np.arange(len(parent)) - np.repeat(
                np.cumsum(n_parts + ~ends) - n_parts - ~ends, n_parts + ~ends) - ~ends[parent]
            if not len(parent):
                query = lo = hi = less = same = more = none
                k += 1
                continue
            bounds = np.concatenate([partings, [0]])
            start = np.where(nth < 0, lo[parent], bounds[first[parent] + nth])
            last = nth + 1 == n_parts[parent]
            end = np.where(last, hi[parent], bounds[np.where(last, 0, first[parent] + nth + 1)])
            query, less, same, more = query[parent], less[parent], same[parent], more[parent]
            read = self.codes[self.starts[start] + k]
            a = np.minimum(less + (read != letter(query, k - 1)), same + 1) if k else same + 1
            b = np.minimum(np.minimum(same + (read != letter(query, k)), more + 1), a + 1)
            b[sizes[query] < k + 1] = 2
            c = np.minimum(more + (read != letter(query, k + 1)), b + 1)
            c[sizes[query] < k + 2] = 2
            on = np.minimum(np.minimum(a, b), c) < 2
            on &= (end - start > 1) | (start != own[query])  # a word is not near itself
            query, lo, hi, less, same, more = (v[on] for v in (query, start, end, a, b, c))
            k += 1
        pairs = [np.concatenate(side) for side in zip(*found, strict=True)]
        return pairs[0], pairs[1]


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in a row, where each word starts, and its length."""
    sizes = np.array(list(map(len, words)), np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    return np.append(codes, 0).astype(np.int64), np.cumsum(sizes) - sizes, sizes


def _runs(batch: pa.RecordBatch, *names: str) -> Iterator[pa.RecordBatch]:
    """Slices of a sorted batch in which the named columns stay the same."""
    columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
    new = reduce(np.logical_or, [c[1:] != c[:-1] for c in columns])
    cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and list: how many near words are there, and the most frequent of them."""
    part, index, words, counts = None, None, [], []
    for batch in batches:
        for rows in _runs(batch, "part", "query"):
            keys = rows.column("key").to_pylist()
            if not rows.column("query")[0].as_py():
                if rows.column("part")[0].as_py() != part:
                    part, words, counts = rows.column("part")[0].as_py(), [], []
                words += keys
                counts.append(rows.column("n").to_numpy())
                index = None
                continue
            backward = rows.column("reversed")[0].as_py()
            if index is None:
                index = SortedWords(words, np.concatenate(counts), backward)
                plain = [w[::-1] for w in words] if backward else words
                rank = np.empty(len(words), np.int64)
                rank[sorted(range(len(words)), key=plain.__getitem__)] = np.arange(len(words))
            for at in range(0, len(keys), QUERIES):
                some = keys[at:at + QUERIES]
                query, word = index.near(some)
                some = [w[::-1] for w in some] if backward else some
                if backward:  # pairs with an equal first half are found in the other lists
                    new = np.array([some[q][:len(some[q]) // 2] != plain[w][:len(some[q]) // 2]
                                    for q, w in zip(query.tolist(), word.tolist(), strict=True)],
                                   bool)
                    query, word = query[new], word[new]
                order = np.lexsort((rank[word], -index.counts[word], query))
                query, word = query[order], word[order]
                best, first = np.unique(query, return_index=True)
                near: list[str | None] = [None] * len(some)
                near_n: list[int | None] = [None] * len(some)
                for q, w in zip(best.tolist(), word[first].tolist(), strict=True):
                    near[q], near_n[q] = plain[w], int(index.counts[w])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, pa.string()), rows.column("n").slice(at, len(some)),
                     pa.array(np.bincount(query, minlength=len(some)), pa.int64()),
                     pa.array(near, pa.string()), pa.array(near_n, pa.int64())],
                    names=["word", "n", "n_near", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """For distinct words (word, n): n_near, how many others are one edit away, and the most
    frequent of them, near with near_n (of equally frequent ones the first by code points)."""
    size = words.agg(F.sum(F.length("word"))).first()[0] or 0
    n_lists = 2 * (size // LIST_LETTERS + 1)
    lists = keep(words.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("reversed"),
                              "word", "n")
                 .select("reversed", F.when(F.col("reversed"), F.reverse("word"))
                         .otherwise(F.col("word")).alias("key"), "n")
                 .repartitionByRange(n_lists, "reversed", "key")
                 .withColumn("part", F.spark_partition_id()))
    # one row per list and direction: its first and last word
    bounds = sorted(map(tuple, lists.groupBy("reversed", "part").agg(
        F.min("key"), F.max("key")).collect()))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word as an entry of its list, and as a query to the lists with its first half."""
        sides = {side: [b for b in bounds if b[0] == side] for side in (False, True)}
        lasts = {side: [b[3] for b in found] for side, found in sides.items()}
        for batch in batches:
            out = []
            for side, key, n, part in zip(*(batch.column(name).to_pylist() for name in
                                            ("reversed", "key", "n", "part")), strict=True):
                # parts of both directions may share a number where they meet
                out.append((2 * part + side, False, side, key, n))
                k = kept_letters(key, side)
                at = bisect_left(lasts[side], key[:k])
                while at < len(sides[side]) and sides[side][at][2][:k] <= key[:k]:
                    out.append((2 * sides[side][at][1] + side, True, side, key, n))
                    at += 1
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (pa.int32(), pa.bool_(), pa.bool_(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                names=["part", "query", "reversed", "key", "n"])

    found = (lists.mapInArrow(deal, ENTRY).repartition(n_lists, "part")
             .sortWithinPartitions("part", "query", "key")
             .mapInArrow(_compare, "word string, n long, n_near long, near string, near_n long"))
    best = F.min(F.when(F.col("near").isNotNull(),
                        F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    return (found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
                                      best.alias("best"))
            .select("word", "n", "n_near", F.col("best.word").alias("near"),
                    (-F.col("best.n")).alias("near_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word reached from form to form.

    Each round doubles the steps; a form is at least twice as frequent, so the chains are short.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = keep(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"),
            F.col("further").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def group_spellings(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """The form and root of every word that occurs ``min_count`` times, from (word, n).

    form is the most frequent near word if it is at least FORM_RATIO times as frequent as the word,
    else null; root is the end of the chain of forms, or the word itself. Returns word, form, root,
    n, n_near and form_n. Without words the result is empty.
    """
    words = keep(counts.where(F.col("word").isNotNull() & (F.col("n") >= min_count)))
    has_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    near = keep(near_words(words).select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n", "n_near",
        F.when(has_form, F.col("near_n")).alias("form_n")))
    roots = follow_forms(near.where("form is not null").select("word", "form"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
