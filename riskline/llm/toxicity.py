"""Score texts for toxicity with a string-kernel support vector machine over their words.

Two words are alike by the letter triples they share in order, where letters may stand between:
the gap-weighted subsequence kernel. An insult with inserted letters, other endings or marks
between its letters stays close to the one that was learnt. Letters that stand alone between spaces
are also read together, as one more word. Landmark words (Nyström) give the
kernel a small coordinate system in which a support vector machine is trained: words of toxic
sentences against words of clean ones. Since the kernel is a sum over letter triples, the machine
folds into one table of triple weights, and whole texts are scored at the cost of a few lookups a
byte.

A text's score is a calibrated probability from how many of its words look insulting and how
densely they stand. Words and calibration are learnt from different halves of a bounded sample of
labelled texts; every text is scored whole.

Null and empty texts get the score of a text without insults. Rows without a label, or whose text
is missing, are not learnt from; repeated labels of a text count once, as toxic if one is. With
labels of one kind only, that kind's share is the score of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbytes import NOT_SPACE, flat, lower, slices, words

#: Labelled texts of each kind that a model is fitted on at most.
SAMPLE = 10_000
#: Distinct words that the machine is trained on at most, the most frequent ones.
TRAIN_WORDS = 40_000
LANDMARKS = 160
#: Weight of each letter that a triple spans.
DECAY = 0.7
#: Places of a triple's second and third letter after its first one.
STEPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
#: Long runs of single letters are read in stretches of twice as many letters, each this far after the last.
STRETCH = 6
THRESHOLD = 0.3
#: Word scores from which a word counts as insulting, from mild to sure.
CUTS = (0.2, 0.35, 0.5, 0.65, 0.8)

_LETTERS = 64


def _letter_codes() -> np.ndarray:
    """6-bit letters: a-z, digits and the second bytes of accented letters; 0 for bytes that are skipped."""
    codes = np.zeros(256, np.uint32)
    codes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    codes[ord("0") : ord("9") + 1] = np.arange(27, 37)
    codes[0x80:0xC0] = 37 + np.arange(64) % 26
    return codes


_CODES = _letter_codes()
_START = 63


def _triples(data: np.ndarray, starts: np.ndarray) -> tuple[Iterator, np.ndarray, np.ndarray]:
    """Letter triples of all words: (their ids, their weight, the place of their first letter) for each
    step; how many letters each word has, with a mark for its start; and the word's row. Words read from
    single letters come last."""
    data = lower(data)
    begin, _, row = words(data, starts, NOT_SPACE)
    letters = _CODES[data]
    letters = np.insert(letters, begin, _START)  # the start counts as a letter
    word_at = begin + np.arange(len(begin))
    kept = np.flatnonzero(letters)
    word = np.searchsorted(word_at, kept, side="right") - 1
    letters = letters[kept]
    first = np.searchsorted(kept, word_at)
    sizes = np.diff(np.append(first, len(letters)))
    more, more_word, more_row = _spelled(letters, first, sizes, row)
    letters, word = np.append(letters, more), np.append(word, more_word + len(row))
    sizes, row = np.append(sizes, np.bincount(more_word, minlength=len(more_row))), np.append(row, more_row)

    def steps() -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
        for second, third in STEPS:
            at = np.flatnonzero(word[:-third] == word[third:])
            yield (letters[at] * _LETTERS + letters[at + second]) * _LETTERS + letters[at + third], DECAY ** third, word[at]

    return steps(), sizes, row


def _spelled(letters: np.ndarray, first: np.ndarray, sizes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words spelled in single letters: their letters after a start mark, the word of each letter, and each word's row.

    Words of marks alone do not end a run of letters."""
    some = np.flatnonzero(sizes > 1)
    single = sizes[some] == 2
    follows = np.zeros(len(some), bool)
    follows[1:] = single[1:] & single[:-1] & (row[some[1:]] == row[some[:-1]])
    some, follows = some[single], follows[single]
    begin = np.flatnonzero(~follows)
    size = np.diff(np.append(begin, len(some)))
    run = np.repeat(np.arange(len(begin)), size)
    place = np.arange(len(some)) - begin[run]
    # Each letter belongs to the stretch that begins last before it and to the one before that.
    pieces = np.where(size > 1, np.maximum(-(-size // STRETCH) - 1, 1), 0)
    piece = np.concatenate([place // STRETCH, place // STRETCH - 1])
    letter = np.tile(np.arange(len(some)), 2)
    valid = (piece >= 0) & (piece < pieces[run[letter]])
    number = (np.cumsum(pieces) - pieces)[run[letter[valid]]] + piece[valid]
    order = np.lexsort((letter[valid], number))
    number, letter = number[order], some[letter[valid][order]]
    opens = np.searchsorted(number, np.arange(pieces.sum()))
    return (np.insert(letters[first[letter] + 1], opens, _START), np.insert(number, opens, np.arange(len(opens))),
            row[letter[opens]])


def _spelled_words(found: list[str]) -> list[str]:
    """The words that ``_spelled`` reads, from a text's words without the marks around them."""
    out, run = [], []
    for w in [*filter(None, found), "end"]:
        if len(w) == 1 and w < "\u0800":
            run.append(w)
        elif run:
            if len(run) > 1:
                out += ["".join(run[k : k + 2 * STRETCH]) for k in range(0, max(len(run) - STRETCH, 1), STRETCH)]
            run = []
    return out


def _norm(sizes: np.ndarray) -> np.ndarray:
    """What a word's sums are divided by, so that long words weigh no more than short ones."""
    total = np.zeros(len(sizes))
    for _, third in STEPS:
        total += np.maximum(sizes - third, 0) * DECAY ** (2 * third)
    return np.sqrt(np.maximum(total, DECAY**4))


def word_scores(data: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The machine's value for every word of the texts, and the row of each."""
    if len(data) == 0:
        return np.zeros(0), np.zeros(0, np.int64)
    steps, sizes, row = _triples(data, starts)
    total = np.zeros(len(row))
    for ids, weight, word in steps:
        total += weight * np.bincount(word, weights[ids], len(row))
    return total / _norm(sizes), row


def _kernel_rows(texts: list[str], table: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Kernel values of single words with the landmarks whose triple weights are the columns of ``table``."""
    out = []
    for k in range(0, len(texts), 4000):
        data, starts = flat(pa.array(texts[k : k + 4000]))
        steps, sizes, row = _triples(data, starts)
        total = np.zeros((len(row), table.shape[1]))
        for ids, weight, word in steps:
            near = known[ids] > 0
            np.add.at(total, word[near], weight * table[known[ids[near]]])
        total /= _norm(sizes)[:, None]
        by_text = np.zeros((len(starts) - 1, table.shape[1]))
        by_text[row] = total
        out.append(by_text)
    return np.concatenate(out)


def _landmark_table(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Triple weights of each landmark as columns, for the triples that any has, and where each triple's row is."""
    data, starts = flat(pa.array(texts))
    steps, sizes, row = _triples(data, starts)
    parts = [(ids, weight / _norm(sizes)[word], row[word]) for ids, weight, word in steps]
    ids, value, column = (np.concatenate(x) for x in zip(*parts))
    seen, place = np.unique(ids, return_inverse=True)
    table = np.zeros((len(seen) + 1, len(texts)))
    np.add.at(table, (place + 1, column), value)
    known = np.zeros(_LETTERS**3, np.int32)
    known[seen] = np.arange(1, len(seen) + 1)
    return table, known


def fit_words(texts: list[str], toxic: np.ndarray, clean: np.ndarray, landmarks: int = LANDMARKS,
              cost: float = 5000.0) -> np.ndarray:
    """Triple weights of a squared-hinge machine between the words' toxic and clean shares."""
    # Landmarks: words that toxic texts have most beyond chance, and common words for contrast.
    expected = (toxic + clean) * toxic.sum() / max(toxic.sum() + clean.sum(), 1)
    lean = np.argsort((expected - toxic) / np.sqrt(expected + 0.1), kind="stable")[: landmarks * 3 // 4]
    usual = np.argsort(-clean, kind="stable")[: landmarks // 4]
    toxic, clean = toxic / max(toxic.sum(), 1), clean / max(clean.sum(), 1)
    chosen = [texts[k] for k in dict.fromkeys([*lean.tolist(), *usual.tolist()])]
    table, known = _landmark_table(chosen)
    values, vectors = np.linalg.eigh(_kernel_rows(chosen, table, known))
    kept = values > 1e-6 * values[-1]
    to_space = vectors[:, kept] / np.sqrt(values[kept])
    x = _kernel_rows(texts, table, known) @ to_space
    beta = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps; the loss is piecewise quadratic
        f = x @ beta
        wrong_toxic, wrong_clean = toxic * (f < 1), clean * (f > -1)
        weight = cost * (wrong_toxic + wrong_clean)
        slope = beta + x.T @ (cost * (wrong_toxic * (f - 1) + wrong_clean * (f + 1)))
        step = np.linalg.solve(np.eye(len(beta)) + (x * weight[:, None]).T @ x, slope)
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    weights = np.zeros(_LETTERS**3)
    weights[known > 0] = (table @ (to_space @ beta))[known[known > 0]]
    return weights.astype(np.float32)


def text_features(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Per text: how many words pass each cut and how densely (both on a log scale), and the largest value."""
    data, starts = flat(texts)
    score, row = word_scores(data, starts, weights)
    n = len(texts)
    size = np.maximum(np.bincount(row, minlength=n), 1)
    counts = np.stack([np.bincount(row[score >= cut], minlength=n) for cut in CUTS], axis=1)
    top = np.full(n, -1.0)
    np.maximum.at(top, row, np.clip(score, -1, 2))
    return np.concatenate([np.log1p(counts), np.log1p(300 * counts / size[:, None]), top[:, None]], axis=1)


@dataclass
class ToxicityModel:
    """Triple weights of the word machine and the calibration of a text's features."""

    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    beta: np.ndarray
    share: float

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.beta is None:
            return np.full(len(texts), self.share)
        x = (text_features(texts, self.weights) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.beta[0] + x @ self.beta[1:], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    x = np.concatenate([np.ones((len(x), 1)), x], axis=1)
    beta, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty @ beta
        step = np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, slope)
        beta -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``sample`` texts of either label, chosen by a hash of their ids.

    ``usable`` is a condition on the column ``doc_id``: rows that may be learnt from.
    """
    known = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
             .where("doc_id is not null and toxic in (0, 1)"))
    known = known.where(usable) if usable is not None else known
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    nothing = ToxicityModel(None, None, None, None, share)
    if len(counts) < 2:
        return nothing
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("toxic") == t).orderBy(*order).limit(sample) for t in (0, 1)]
    chosen = chosen[0].unionAll(chosen[1])
    texts = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
             .where("text is not null").join(F.broadcast(chosen), "doc_id"))
    half = F.pmod(F.xxhash64(F.lit(7), F.col("doc_id")), F.lit(2))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = [w.strip("\"'().,;:!?$%&*#|") for w in text.lower().split()]
                found = sorted({*found, *_spelled_words(found)} - {""})
                yield pa.RecordBatch.from_pydict({"word": found, "toxic": pa.array([toxic] * len(found), pa.int32())})

    learnt = (texts.where(half == 0).select("text", "toxic").mapInArrow(count_words, "word string, toxic int")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
              .orderBy(F.desc(F.col("toxic") + F.col("clean")), "word").limit(TRAIN_WORDS).toPandas())
    if not learnt.toxic.sum() or not learnt.clean.sum():
        return nothing
    weights = fit_words(learnt.word.tolist(), learnt.toxic.to_numpy(float), learnt.clean.to_numpy(float))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                x = text_features(part.column(0), weights)
                yield pa.RecordBatch.from_pydict({"toxic": part.column(1), "x": pa.array(x.tolist())})

    seen = texts.where(half == 1).select("text", "toxic").mapInArrow(features, "toxic int, x array<double>").toPandas()
    if seen.toxic.nunique() < 2:
        return nothing
    x, y = np.stack(seen.x), seen.toxic.to_numpy(float)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    weight = np.where(y > 0, share / y.mean(), (1 - share) / (1 - y.mean()))  # as often as among all labels
    return ToxicityModel(weights, centre, scale, _logistic((x - centre) / scale, y, weight), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "score": model.score(part.column(1))})

    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text").mapInArrow(
        run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, that score below ``threshold``."""
    column = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield part.filter(pa.array(model.score(part.column(column)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def fold_of(doc_id: str, folds: int) -> Column:
    """CRC-32 of an id's text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def learnable() -> Column:
    """Rows that the model may learn from; the others are held out."""
    return fold_of("doc_id", 4) != 2


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was held out of the fit."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"), learnable())
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(~learnable(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
