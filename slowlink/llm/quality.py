"""Quality scores of texts by a small convolutional network over their bytes, in numpy.

A text is cut into overlapping chunks that cover all of it. In each chunk learned filters slide
over learned byte vectors, and each filter keeps its largest response. The mean and the maximum of
these over all chunks go through one logistic layer to the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.llm.common import blocks, read_texts, text_bytes
from slowlink.llm.sampling import labelled_sample, remainder

#: Bytes of a chunk, distance between chunks, bytes a filter sees, distance between its positions.
CHUNK, HOP, WIDTH, STRIDE = 512, 448, 8, 2
VECTOR, FILTERS = 6, 32
#: Training documents of each label, at most about; passes over them.
SAMPLE_DOCS, EPOCHS, BATCH, RATE = 1500, 8, 16, 0.004
#: Pieces a longer training text is cut down to, from all over it, and their code points.
SAMPLE_PIECES, SAMPLE_CHARS = 16, 4096
#: Chunks whose responses are held at once.
CHUNKS_AT_ONCE = 64
ACCEPT = 0.3
F32 = np.float32
Weights = dict[str, np.ndarray]


def chunks_of(data: np.ndarray) -> np.ndarray:
    """All overlapping chunks of a text's bytes, the last one filled up with zeros."""
    n = max(1, -(-(len(data) - (CHUNK - HOP)) // HOP))
    padded = np.zeros((n - 1) * HOP + CHUNK, np.uint8)
    padded[:len(data)] = data
    return sliding_window_view(padded, CHUNK)[::HOP]


def _responses(chunks: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (chunk, position, WIDTH * VECTOR) and responses (chunk, position, FILTERS)."""
    vectors = w["bytes"][chunks].reshape(len(chunks), CHUNK * VECTOR)
    seen = np.ascontiguousarray(
        sliding_window_view(vectors, WIDTH * VECTOR, axis=1)[:, ::STRIDE * VECTOR])
    return seen, seen @ w["filters"]


def pooled(chunks: np.ndarray, w: Weights) -> np.ndarray:
    """The largest response of each filter in each chunk, at least 0."""
    return np.concatenate([
        np.maximum(_responses(chunks[k:k + CHUNKS_AT_ONCE], w)[1].max(1) + w["bias"], 0)
        for k in range(0, len(chunks), CHUNKS_AT_ONCE)])


def _strongest(chunks: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each filter's largest response in each chunk, its position, and the input there."""
    parts = []
    for k in range(0, len(chunks), CHUNKS_AT_ONCE):
        seen, response = _responses(chunks[k:k + CHUNKS_AT_ONCE], w)
        at = response.argmax(1)
        parts.append((np.take_along_axis(response, at[:, None], 1)[:, 0], at,
                      seen[np.arange(len(at))[:, None], at]))
    top, at, inputs = map(np.concatenate, zip(*parts, strict=True))
    return top, at, inputs


def probability(data: np.ndarray, w: Weights) -> float:
    top = pooled(chunks_of(data), w)
    z = np.concatenate([top.mean(0), top.max(0)]) @ w["out"] + w["offset"][0]
    return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def _gradients(batch: list[tuple[np.ndarray, int]], w: Weights) -> Weights:
    """Gradients of the log loss over a batch of (bytes, label)."""
    g = {name: np.zeros_like(value) for name, value in w.items()}
    for data, label in batch:
        chunks = chunks_of(data)
        top, at, inputs = _strongest(chunks, w)  # inputs: (chunk, filter, WIDTH * VECTOR)
        top = top + w["bias"]
        live, top = top > 0, np.maximum(top, 0)
        features = np.concatenate([top.mean(0), top.max(0)])
        z = np.clip(features @ w["out"] + w["offset"][0], -50, 50)
        error = F32((1 / (1 + np.exp(-z)) - label) / len(batch))
        g["out"] += error * features
        g["offset"] += error
        back = np.repeat(w["out"][None, :FILTERS] / len(chunks), len(chunks), 0)
        back[top.argmax(0), np.arange(FILTERS)] += w["out"][FILTERS:]
        back = back * error * live
        g["bias"] += back.sum(0)
        rows = np.arange(len(chunks))[:, None]
        g["filters"] += np.einsum("cfi,cf->if", inputs, back)
        to_vectors = (back[..., None] * w["filters"].T).reshape(-1, VECTOR)
        where = at[..., None] * STRIDE + np.arange(WIDTH)
        np.add.at(g["bytes"], chunks[rows[..., None], where].reshape(-1), to_vectors)
    return g


def train(samples: list[tuple[bytes, int]], seed: int = 0) -> Weights:
    """Fit the network by Adam; without samples of both labels it always gives their share."""
    rng = np.random.default_rng(seed)
    w = {"bytes": rng.normal(0, 0.5, (256, VECTOR)), "bias": np.zeros(FILTERS),
         "filters": rng.normal(0, (2 / (WIDTH * VECTOR)) ** 0.5, (WIDTH * VECTOR, FILTERS)),
         "out": np.zeros(2 * FILTERS), "offset": np.zeros(1)}
    w = {name: value.astype(F32) for name, value in w.items()}
    good = sum(label for _, label in samples)
    w["offset"][:] = np.log((good + 0.5) / (len(samples) - good + 0.5))
    if not 0 < good < len(samples):
        return w
    data = [(np.frombuffer(text, np.uint8), label) for text, label in samples]
    first, second = ({name: np.zeros_like(v) for name, v in w.items()} for _ in range(2))
    steps, total = 0, EPOCHS * -(-len(data) // BATCH)
    for _ in range(EPOCHS):
        order = rng.permutation(len(data))
        for k in range(0, len(data), BATCH):
            steps += 1
            rate = RATE * (1 - steps / (total + 1))
            for name, g in _gradients([data[i] for i in order[k:k + BATCH]], w).items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                w[name] -= rate * (first[name] / (1 - 0.9 ** steps)
                                   / (np.sqrt(second[name] / (1 - 0.99 ** steps)) + 1e-8))
    return w


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """doc_id, score and predicted (1 from a score of ACCEPT on) of every text.

    Null and empty texts are scored as a chunk of zeros. Other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, at = text_bytes(block.column("text"))
            scores = np.array([probability(data[a:b], weights)
                               for a, b in zip(at[:-1], at[1:], strict=True)], float)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(scores),
                 pa.array((scores >= ACCEPT).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def learn_quality(docs: DataFrame, labels: DataFrame) -> Weights:
    """Train on a bounded sample of the documents (doc_id, text) that have a label (doc_id,
    quality): whole texts, or pieces from all over very long ones.

    Both labels are sampled up to SAMPLE_DOCS; their true shares are put back into the offset, so
    that the scores stay probabilities.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where(
        "label in (0, 1)")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    samples = [(row["text"].encode(), row["label"])
               for row in labelled_sample(docs, known, SAMPLE_DOCS, SAMPLE_PIECES,
                                          SAMPLE_CHARS)]
    weights = train(samples)
    if len(counts) == 2:
        good = max(1, sum(label for _, label in samples))
        bad = max(1, len(samples) - good)
        weights["offset"] += F32(np.log(counts[1] / counts[0]) - np.log(good / bad))
    return weights


def score_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labelled ones.

    Returns doc_id, held_out (the fifth fold), score and predicted.
    """
    docs, labels = read_texts(spark, source_dir), read_texts(spark, source_dir, "labels")
    weights = learn_quality(docs, labels.where(remainder(5) != 0))
    return (score_quality(docs, weights)
            .select("doc_id", (remainder(5) == 0).alias("held_out"), "score", "predicted"))
