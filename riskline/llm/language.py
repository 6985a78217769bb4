"""Tell the language of whole texts with a small convolutional network over their bytes.

A text is cut into windows of fixed length. Filters two, three and four bytes wide run over a
window, each keeps its strongest response, and a softmax over these gives the languages'
probabilities. The text's answer is the mean over all its windows, weighted by how full they are.
The network is trained here, in NumPy, on windows of a bounded sample of labelled texts.

Texts without any letter, null and empty ones are ``und`` with score 0. Rows without a label are not
learnt from. With a single labelled language the answer is always that one; with none, ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbytes import flat, slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Labelled texts of each language, and windows of each text, that the network is trained on at most.
SAMPLE = 400
TEXT_WINDOWS = 4
EPOCHS = 15
UNKNOWN = "und"

_CLASSES = 64


def _byte_classes() -> np.ndarray:
    """0 for anything but letters, 1 to 26 for a-z, and 27 on for the bytes of other letters."""
    classes = np.zeros(256, np.int32)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    classes[0x80:] = 27 + np.arange(128) % 37
    return classes


_BYTE_CLASSES = _byte_classes()


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all windows (rows of WINDOW, short ones filled with 0), and the text of each."""
    data, starts = flat(pc.utf8_lower(texts))
    sizes = np.diff(starts)
    count = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), count)
    out = np.zeros((len(text), WINDOW), np.int32)
    row = np.repeat(np.cumsum(count) - count, sizes)
    at = np.arange(len(data)) - np.repeat(starts[:-1], sizes)
    out[row + at // WINDOW, at % WINDOW] = _BYTE_CLASSES[data]
    return out, text


@dataclass
class ByteNetwork:
    """Filters by width (width x byte classes x filters), and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def pooled(self, x: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of each filter in each window, and where it was."""
        top, where = [], []
        x = np.ascontiguousarray(x.T)  # places first: the maximum over them is then fast
        for width, w in zip(WIDTHS, self.filters):
            n = WINDOW - width + 1
            pairs = (w[0][:, None] + w[1][None]).reshape(-1, w.shape[2])  # responses to two bytes at once
            total = pairs.take(x[:n] * _CLASSES + x[1 : n + 1], axis=0, mode="clip")
            for k in range(2, width):
                total += w[k].take(x[k : n + k], axis=0, mode="clip")
            if places:
                where.append(total.argmax(axis=0))
            top.append(total.max(axis=0))
        return np.concatenate(top, axis=1), where

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        z = np.maximum(self.pooled(x)[0], 0) @ self.dense + self.bias
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        n = len(texts)
        total = np.zeros((n, len(self.languages)))
        x, text = windows_of(texts)
        for k in range(0, len(x), 64):  # small blocks stay in the processor's cache
            part = x[k : k + 64]
            np.add.at(total, text[k : k + 64], self.log_probabilities(part) * (part > 0).sum(axis=1, keepdims=True) / WINDOW)
        size = np.bincount(text, (x > 0).sum(axis=1) / WINDOW, n)
        mean = total / np.maximum(size, 1e-9)[:, None]
        p = np.exp(mean - mean.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        best = p.argmax(axis=1)
        return ([self.languages[b] if a else UNKNOWN for a, b in zip(lettered.tolist(), best.tolist())],
                np.where(lettered, p[np.arange(n), best], 0.0))


def train_network(x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
    """Adam on the cross entropy; only the place of a filter's strongest response gets its gradient."""
    random = np.random.default_rng(seed)
    net = ByteNetwork(languages, [random.normal(0, 0.3, (w, _CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS],
                      random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    parameters = [*net.filters, net.dense, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    weight = (len(y) / len(languages) / np.maximum(np.bincount(y, minlength=len(languages)), 1))[y]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for k in range(0, len(x), 64):
            b = order[k : k + 64]
            pooled, where = net.pooled(x[b], places=True)
            hidden = np.maximum(pooled, 0)
            z = hidden @ net.dense + net.bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(b)), y[b]] -= 1
            p *= weight[b, None] / len(b)
            back = (p @ net.dense.T) * (pooled > 0)
            gradients = []
            for g, (width, at) in enumerate(zip(WIDTHS, where)):
                gradient = np.zeros_like(net.filters[g])
                part = back[:, g * FILTERS : (g + 1) * FILTERS]
                for j in range(width):
                    np.add.at(gradient[j], (np.take_along_axis(x[b], at + j, axis=1), np.arange(FILTERS)[None]), part)
                gradients.append(gradient)
            gradients += [hidden.T @ p, p.sum(axis=0)]
            step += 1
            for value, g, (m, v) in zip(parameters, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                value -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_language(docs: DataFrame, usable: Column | None = None, sample: int = SAMPLE, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "lang") -> ByteNetwork | None:
    """Train on at most ``sample`` texts of each language, chosen by a hash of their ids.

    ``usable`` is a condition on the column ``doc_id``: rows that may be learnt from.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("string").alias("lang"),
                       F.col(text_col).cast("string").alias("text"))
    rows = rows.where(usable) if usable is not None else rows
    rows = rows.where("lang is not null and text is not null")
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    if not languages:
        return None
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    # A share of each language by hash first, so that only about the sample is sorted.
    share = F.lit(None)
    for lang in languages:
        share = F.when(F.col("lang") == lang, min(1.0, 2 * (sample + 50) / counts[lang])).otherwise(share)
    near = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    parts = []
    for k, lang in enumerate(languages):
        chosen = near.where(F.col("lang") == lang).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        texts = pa.array([r.text for r in chosen.select("text").collect()], pa.string())
        x, text = windows_of(texts)
        order = np.random.default_rng(k).permutation(len(x))
        nth = np.zeros(len(x), np.int64)
        by_text = order[np.argsort(text[order], kind="stable")]
        nth[by_text] = np.arange(len(x)) - np.searchsorted(text[by_text], text[by_text])
        x = x[nth < TEXT_WINDOWS]
        parts.append((x, np.full(len(x), k)))
    return train_network(np.concatenate([x for x, _ in parts]), np.concatenate([y for _, y in parts]), languages)


def identify_language(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                n = part.num_rows
                best, score = network.predict(part.column(1)) if network else ([UNKNOWN] * n, np.zeros(n))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "lang_pred": best, "score": pa.array(score, pa.float64())})

    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def learnable() -> Column:
    """Rows that the network may learn from; the others are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, and whether its label was held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return identify_language(docs, fit_language(docs, learnable())).select(
        "doc_id", F.coalesce(~learnable(), F.lit(False)).alias("held_out"), "lang_pred", "score")
