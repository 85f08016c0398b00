"""Encoding texts into the pieces of a SentencePiece model and back, by a lattice of pieces.

A word's lattice has an edge for every substring that is a piece, weighted by the piece's score,
and one that spells each character in byte pieces. The encoding is the path of the highest score.
For the frequent words of a corpus the lattices are built and solved as tables: all substrings up
to the longest piece are exploded, joined to the piece table, gathered by word, and folded from
left to right. The tasks that encode the texts get these results, and fold the lattice of a rare
word where they meet it, since sending every rare word through a join would move more data than
the texts hold.

With a merge-based model the scores are merge ranks, so the best path can split a word in other
places than merging does; it uses the same pieces and decodes to the same text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.llm.common import blocks, keep, read_texts

SPACE = "▁"
#: Runs of spaces stay with the word after them; no piece holds a line break or a space after text.
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Frequent words solved beforehand, at most, as far as counts by powers of two tell them apart.
FREQUENT_WORDS = 400_000
#: Encodings of space-separated strings a task remembers, at most.
REMEMBERED = 150_000
#: Score of a byte piece, below that of any path of ordinary pieces (models mark some with -1e9).
BYTE_SCORE = -1e13
UNREACHED = float("-inf")


class Pieces(NamedTuple):
    """Pieces with id and score, the ids of the 256 byte pieces, and each id's text.

    ``known`` also has every beginning of a piece that is none itself, with an empty tuple.
    """
    known: dict[str, tuple]
    bytes: list[int]
    texts: list[str]
    longest: int
    pairs: set[str]  # neighbouring characters inside pieces; between others no piece reaches over


def load_pieces(model_file: str) -> Pieces:
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    known, byte_ids, texts = {}, [0] * 256, []
    for at in range(model.get_piece_size()):
        piece = model.id_to_piece(at)
        if model.is_byte(at):
            value = int(piece[3:5], 16)
            byte_ids[value] = at
            # bytes of longer characters decode together, see decode()
            texts.append(chr(value) if value < 128 else chr(0xDC00 + value))
        elif model.is_control(at) or model.is_unknown(at) or model.is_unused(at):
            texts.append("")
        else:
            known[piece] = at, model.get_score(at)
            texts.append(piece.replace(SPACE, " "))
    longest = max(map(len, known), default=1)
    for piece in list(known):
        for end in range(1, len(piece)):
            known.setdefault(piece[:end], ())
    pairs = {piece[k:k + 2] for piece in known for k in range(len(piece) - 1)}
    return Pieces(known, byte_ids, texts, longest, pairs)


def split_words(text: str) -> list[str]:
    """The words of a text with its spaces marked, one space put in front of it."""
    return WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


def best_path(word: str, pieces: Pieces) -> list[int]:
    """Fold one lattice from left to right; of equal paths the one with the longer last piece."""
    find, n = pieces.known.get, len(word)
    scores = [0.0] + [UNREACHED] * n
    last: list[tuple[int, int]] = [(0, -1)] * (n + 1)
    for start in range(n):
        before = scores[start]
        if before == UNREACHED:  # only byte pieces lead here
            before = scores[start] = scores[start - 1] + BYTE_SCORE * len(word[start - 1].encode())
            last[start] = start - 1, -1
        for end in range(start + 1, n + 1):
            piece = find(word[start:end])
            if piece:
                score = before + piece[1]
                if score > scores[end]:
                    scores[end] = score
                    last[end] = start, piece[0]
            elif piece is None:
                break
    if scores[n] == UNREACHED:
        last[n] = n - 1, -1
    path, end = [], n
    while end:
        start, at = last[end]
        path += [at] if at >= 0 else [pieces.bytes[b] for b in word[start:end].encode()[::-1]]
        end = start
    return path[::-1]


def solve_lattices(words: DataFrame, pieces: Pieces) -> DataFrame:
    """(word, ids) of distinct non-null words, by explode, join, group and fold."""
    spark = words.sparkSession
    # as many rows as the model has pieces
    table = F.broadcast(spark.createDataFrame(
        [(text, *piece) for text, piece in pieces.known.items() if piece],
        "piece string, id int, score double"))
    ends = F.sequence(F.lit(1), F.length("word"))
    starts = F.sequence(F.greatest(F.col("end") - pieces.longest, F.lit(0)), F.col("end") - 1)
    spans = (words.select("word", F.explode(ends).alias("end"))
             .select("word", "end", F.explode(starts).alias("start"))
             .withColumn("piece", F.expr("substring(word, start + 1, end - start)")))
    one = F.col("end") - F.col("start") == 1
    edges = (spans.join(table, "piece", "left").where(F.col("id").isNotNull() | one)
             .select("word", "end", "start", "id", "score",
                     F.when(one, F.hex("piece")).alias("spelled")))
    values = F.array(*map(F.lit, pieces.bytes))

    def spell(hexes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(hexes), F.lit(2)),
            lambda k: values[F.conv(F.substring(hexes, k, F.lit(2)), 16, 10).cast("int")])

    state = "struct<paths:array<struct<score:double,ids:array<int>>>,score:double,ids:array<int>>"

    def step(s: Column, e: Column) -> Column:
        # edges come by end, longest first; the position before a new end is complete
        paths = F.when(e["end"] > F.size(s["paths"]), F.array_append(
            s["paths"], F.struct(s["score"].alias("score"), s["ids"].alias("ids")))
        ).otherwise(s["paths"])
        fresh = e["end"] > F.size(s["paths"])
        before = paths[e["start"]]
        spelled = e["id"].isNull()
        score = before["score"] + F.when(
            spelled, F.length(e["spelled"]) / 2 * BYTE_SCORE).otherwise(e["score"])
        better = fresh | (score > s["score"])
        ids = F.when(spelled, spell(e["spelled"])).otherwise(F.array(e["id"]))
        return F.struct(paths.alias("paths"), F.when(better, score).otherwise(s["score"])
                        .alias("score"), F.when(better, F.concat(before["ids"], ids))
                        .otherwise(s["ids"]).alias("ids")).cast(state)

    start = F.struct(F.array().alias("paths"), F.lit(0.0).alias("score"),
                     F.array().alias("ids")).cast(state)
    # a position that only byte pieces reach still has an edge, so no end is left out
    return (edges.groupBy("word")
            .agg(F.sort_array(F.collect_list(F.struct("end", "start", "id", "score", "spelled")))
                 .alias("edges"))
            .select("word", F.aggregate("edges", start, step, lambda s: s["ids"]).alias("ids")))


def _repeated_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        counts: Counter[str] = Counter()
        for text in block.column("text").to_pylist():
            counts.update((text or "").split(" "))
        found = [(word, n) for part, n in counts.items() if n > 1 for word in split_words(part)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.string()),
             pa.array([f[1] for f in found], pa.int64())], names=["word", "n"])


def frequent_words(docs: DataFrame, limit: int = FREQUENT_WORDS) -> DataFrame:
    """Words counted most often, by powers of two, as long as they are at most ``limit``."""
    counts = keep(docs.select("text").mapInArrow(_repeated_words, "word string, n long")
                  .groupBy("word").agg(F.floor(F.log2(F.sum("n"))).alias("level")))
    least, total = 64, 0
    for row in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row["level"]
    return counts.where(F.col("level") >= least).select("word")


def decode(ids: list[int], pieces: Pieces) -> str:
    """The text of an encoding, without the space that was put in front."""
    text = "".join(map(pieces.texts.__getitem__, ids))[1:]
    try:
        text.encode()
        return text
    except UnicodeEncodeError:  # characters spelled in bytes
        return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


def pack(ids: list[int]) -> str:
    """Ids as the code points of a string: small, and quick to join."""
    return "".join(map(chr, ids))


def _packed(lists: pa.ChunkedArray) -> list[str]:
    """Every list of ids of a column, packed."""
    out: list[str] = []
    for chunk in lists.chunks:
        ids, sizes = pack(chunk.flatten().to_pylist()), pc.list_value_length(chunk).to_numpy()
        ends = np.cumsum(sizes)
        out += [ids[a:b] for a, b in zip(ends - sizes, ends, strict=True)]
    return out


class WordTable:
    """Packed ids by word, in a few long buffers: an object for each word and its ids would take
    several times the memory."""

    def __init__(self, words: str, word_ends: np.ndarray, ids: str, id_ends: np.ndarray) -> None:
        """All words in a row and all ids in a row, and where each ends."""
        self.words, self.ids = words, ids
        self.word_ends, self.id_ends = (array("i", [0, *ends.tolist()]) for ends in
                                        (word_ends, id_ends))
        size = 1 << (2 * len(word_ends) + 1).bit_length()
        self.last, self.slots = size - 1, array("i", [-1]) * size
        start = 0
        for k in range(len(word_ends)):
            end = self.word_ends[k + 1]
            slot = hash(words[start:end]) & self.last
            while self.slots[slot] >= 0:
                slot = (slot + 1) & self.last
            self.slots[slot], start = k, end

    def get(self, word: str) -> str | None:
        slot = hash(word) & self.last
        while (k := self.slots[slot]) >= 0:
            if self.words[self.word_ends[k]:self.word_ends[k + 1]] == word:
                return self.ids[self.id_ends[k]:self.id_ends[k + 1]]
            slot = (slot + 1) & self.last
        return None


class Encoder:
    """Encodes whole texts, remembering what it has met between two spaces."""

    def __init__(self, pieces: Pieces, solved: dict[str, str]) -> None:
        self.pieces, self.solved = pieces, solved
        self.met: dict[str, str] = {}

    def __getstate__(self) -> tuple:
        """A few long strings and the ends of the words in them."""
        return self.pieces, *chain.from_iterable(
            ("".join(values), np.cumsum(list(map(len, values)), dtype=np.int32))
            for values in (self.solved.keys(), self.solved.values()))

    def __setstate__(self, state: tuple) -> None:
        self.pieces, *solved = state
        self.solved, self.met = WordTable(*solved), {}

    def _word(self, word: str) -> str:
        found = self.solved.get(word)
        if found:
            return found
        if len(word) > 1 and word[-2:] not in self.pieces.pairs:  # often a comma or full stop
            return self._word(word[:-1]) + self._word(word[-1])
        return pack(best_path(word, self.pieces))

    def __call__(self, text: str) -> np.ndarray:
        if not text or text[0] == " " or "  " in text or SPACE in text:
            packed = "".join(map(self._word, split_words(text)))
        else:
            met, parts = self.met, text.split(" ")
            new = set(parts).difference(met)
            if len(met) + len(new) > REMEMBERED:
                met.clear()
                new = set(parts)
            for part in new:
                met[part] = ("".join(map(self._word, split_words(part))) if "\n" in part
                             else self._word(SPACE + part))
            packed = "".join(map(met.__getitem__, parts))
        return np.frombuffer(packed.encode("utf-32-le", "surrogatepass"), "<i4")


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add pieces (array of ids), n_pieces and restored to ``docs`` (with text).

    restored tells whether decoding gives the text back; it is false only for texts that hold the
    space mark U+2581 itself. A null or empty text has no pieces. Other columns are kept.
    """
    pieces = load_pieces(model_file)
    solved = solve_lattices(frequent_words(docs), pieces).toArrow()  # at most FREQUENT_WORDS
    encoder = Encoder(pieces, dict(zip(solved["word"].to_pylist(), _packed(solved["ids"]),
                                       strict=True)))
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value  # stays with the worker process, and so does what it remembers
        for block in blocks(batches, limit=1 << 20):
            encoded, restored = [np.zeros(0, np.int32)], []
            for text in block.column("text").to_pylist():
                ids = encode(text or "")
                encoded.append(ids)
                restored.append(decode(ids.tolist(), encode.pieces) == (text or ""))
            ends = np.cumsum([len(ids) for ids in encoded]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(encoded)))
            for name, values in (("pieces", lists),
                                 ("n_pieces", pa.array(np.diff(ends).astype(np.int64))),
                                 ("restored", pa.array(restored, pa.bool_()))):
                block = block.append_column(name, values)
            yield block

    docs = docs.drop("pieces", "n_pieces", "restored")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(run, schema + ", pieces array<int>, n_pieces long, restored boolean")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of every document, with the model in TOKENIZER_DIR."""
    docs = read_texts(spark, source_dir).select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model).drop("text")
