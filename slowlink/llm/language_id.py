"""Language identification by compression: the language whose dictionary compresses a text best.

For every language of the labelled documents a raw-content zstandard dictionary is filled with
sample texts. A text is compressed with each dictionary; the smallest result names the language.
Texts are compressed in short pieces, so that a long text is still judged by the dictionaries and
not by what it repeats of itself. If the best two sizes are too close, the language is undetermined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.llm.common import blocks, read_texts
from slowlink.llm.sampling import labelled_sample, remainder

UNKNOWN = "und"
#: Sampled documents per language, about, and the pieces taken from all over each: their number
#: and code points. Together they fill a dictionary.
SAMPLE_DOCS, SAMPLE_PIECES, SAMPLE_CHARS = 400, 2, 125
PIECE_BYTES = 4096
#: Put after every piece. Alone, a very short text is stored as it is, equally large for every
#: dictionary, since compressing it gains too little; with an easy run behind it, it is compressed.
PADDING = bytes(64)
#: How much larger the second best result must be, as a share of the best, to accept a text.
MARGIN = 0.002
#: Compression level. Lower ones look for long matches only and tell languages apart less well.
LEVEL = 7


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Per language, sample texts joined, from documents with lang and text."""
    found: dict[str, list[bytes]] = defaultdict(list)
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    for row in labelled_sample(docs, labels, SAMPLE_DOCS, SAMPLE_PIECES, SAMPLE_CHARS):
        found[row["label"]].append(row["text"].lower().encode())
    return {lang: b"\n".join(texts) for lang, texts in sorted(found.items()) if any(texts)}


def compressed_sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    data = text.lower().encode()
    pieces = [data[k:k + PIECE_BYTES] + PADDING for k in range(0, len(data), PIECE_BYTES)]
    return np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors], float)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes],
                       margin: float = MARGIN) -> DataFrame:
    """Add lang_pred, score and accepted to ``docs`` (doc_id, text; other columns are kept).

    lang_pred is the language that compresses best, or ``und`` for a null text, one without a
    letter, and where nothing was learned; ties go to the first language by name. score is its
    share against the others, by relative size (0 for ``und``). accepted is false for ``und`` and
    where the second best size is within ``margin`` of the best.
    """
    languages = list(dictionaries)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for data in dictionaries.values():
            words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False))
        for block in blocks(batches):
            names, scores, accepted = [], [], []
            for text, letters in zip(block.column("text").to_pylist(),
                                     block.column("_letters").to_pylist(), strict=True):
                if not letters or not compressors:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    accepted.append(False)
                    continue
                sizes = compressed_sizes(text, compressors)
                best = int(sizes.argmin())
                names.append(languages[best])
                scores.append(float(1 / np.exp(-40 * (sizes / sizes[best] - 1)).sum()))
                accepted.append(len(sizes) == 1
                                or bool(np.sort(sizes)[1] > sizes[best] * (1 + margin)))
            block = block.drop_columns(["_letters"])
            for name, values in (("lang_pred", pa.array(names, pa.string())),
                                 ("score", pa.array(scores, pa.float64())),
                                 ("accepted", pa.array(accepted, pa.bool_()))):
                block = block.append_column(name, values)
            yield block

    docs = docs.drop("lang_pred", "score", "accepted", "_letters")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_letters", letters).mapInArrow(
        run, schema + ", lang_pred string, score double, accepted boolean")


def identify_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones.

    Returns doc_id, held_out (the fourth fold), lang_pred, score and accepted.
    """
    docs = read_texts(spark, source_dir)
    dictionaries = learn_dictionaries(docs.where(remainder(4) != 2))
    return (identify_languages(docs.select("doc_id", "text"), dictionaries)
            .select("doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score",
                    "accepted"))
