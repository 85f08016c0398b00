"""Token counts of texts of any length, by overlapping chunks joined where both encodings agree.

A long text is encoded in chunks that overlap. Two neighbouring encodings are joined at a position
inside the overlap where both start a token and a space or line break follows a character that is
not white space. The tokenizer's word pattern never puts white space after other characters into
one word, so such a position always separates two words: the tokens before it depend only on the
text before it, and those after it only on the text after it. Without such a position the overlap
is widened, up to the whole chunk.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from slowlink.llm.common import blocks, read_texts

#: Characters of a chunk and of the first overlap tried.
CHUNK, OVERLAP = 50_000, 500
TOKEN_LIMIT = 1024
#: Word pattern of the byte-level vocabulary, and its one special token.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def load_encoder(folder: str) -> tuple[Callable[[str], list[int]], np.ndarray]:
    """The byte-level encoder of ``byte_bpe_50k`` in ``folder``, and the bytes of each token."""
    import tiktoken
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks,
                                 special_tokens=SPECIAL)
    sizes = np.zeros(encoding.n_vocab, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    for token, rank in SPECIAL.items():
        sizes[rank] = len(token)
    return lambda text: encoding.encode(text, allowed_special="all"), sizes


def _common_start(text: str, start: int, end: int, before: np.ndarray,
                  after: np.ndarray) -> tuple[int, int] | None:
    """Tokens to keep of the first encoding and to skip of the second, or None.

    ``before`` and ``after`` are the byte positions, from ``start`` on, at which their tokens
    start; the first encoding ends at ``end``.
    """
    for at in range(end - 1, start, -1):
        if text[at] in " \n" and not text[at - 1].isspace():
            byte = len(text[start:at].encode())
            a, b = np.searchsorted(before, byte), np.searchsorted(after, byte)
            if a < len(before) and b < len(after) and before[a] == byte == after[b]:
                return int(a), int(b)
    return None


def encode_long(text: str, encode: Callable[[str], list[int]], sizes: np.ndarray,
                chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """The tokens of ``text``, as encoding it at once gives them."""
    done: list[int] = []  # tokens before the current chunk, final
    left, end = 0, min(chunk, len(text))  # the current chunk
    tokens = encode(text[:end])
    while end < len(text):
        width, size = overlap, chunk
        while True:
            start = max(left, end - width)
            stop = min(len(text), start + max(size, end - start + overlap))
            following = encode(text[start:stop])
            if start == left:  # nothing in the chunk separates words: it is encoded anew, longer
                tokens, end = following, stop
                break
            starts = np.cumsum(sizes[tokens]) - sizes[tokens] - len(text[left:start].encode())
            found = _common_start(text, start, end, starts,
                                  np.cumsum(sizes[following]) - sizes[following])
            if found:
                keep, skip = found
                done += tokens[:keep]
                tokens = following[skip:]
                left = start + len(text[start:stop].encode()[:int(sizes[following[:skip]].sum())]
                                   .decode())
                end = stop
                break
            width *= 2
            size = max(size, 2 * width)
    return done + tokens


def count_tokens(docs: DataFrame, tokenizer_dir: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every text: doc_id, n_bytes, n_tokens, over_limit (more than ``limit``).

    A null text counts as empty. The special token's string inside a text counts as that one
    token. Other columns are ignored; repeated rows give repeated results.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sizes = load_encoder(tokenizer_dir)
        for block in blocks(batches):
            texts = [text or "" for text in block.column("text").to_pylist()]
            counts = np.array([len(encode_long(text, encode, sizes)) for text in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(counts), pa.array(counts > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of the whole documents table, with the tokenizer files in TOKENIZER_DIR."""
    return count_tokens(read_texts(spark, source_dir), os.environ["TOKENIZER_DIR"])
