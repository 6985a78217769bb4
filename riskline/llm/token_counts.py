"""Count tokens per section of a text while encoding the text only once.

Sections are lines. Encoding them one by one would miscount, since tokens form across their
borders. Here each text is encoded whole; the vocabulary tells how many bytes each token spans, and
the spans are joined with the sections' spans. A section ends after its line break. A token that
crosses a border counts for the section that holds most of its bytes, the earlier one if equal, so
the sections' counts always add up to the text's.

Null and empty texts have one empty section. Repeated rows are counted each. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .tokens import WordCache, default_tokenizer, tokenizer_json

SECTION_SCHEMA = "doc_id long, section long, start_byte long, end_byte long, tokens long, crossing_tokens long, doc_tokens long"


def token_bytes(cache: WordCache) -> np.ndarray:
    """How many bytes of text each token id stands for."""
    size = np.zeros(cache.tokenizer.get_vocab_size(with_added_tokens=True), np.int64)
    for token, k in cache.tokenizer.get_vocab(with_added_tokens=False).items():
        size[k] = len(token)  # the vocabulary writes each byte as one letter
    for k, token in cache.tokenizer.get_added_tokens_decoder().items():
        size[k] = len(token.content.encode())
    return size


def allocate(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, by most bytes and then the earlier one; and which tokens cross a border."""
    starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends - 1, side="right")
    section = first.copy()
    crossing = first != last
    for t in np.flatnonzero(crossing).tolist():
        edges = np.concatenate([[starts[t]], section_ends[first[t] : last[t]], [token_ends[t]]])
        section[t] = first[t] + int(np.argmax(np.diff(edges)))
    return section, crossing


def count_section_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row and line: its place in the text's UTF-8 bytes and its tokens."""
    definition = tokenizer_json(tokenizer)
    names = [part.split()[0] for part in SECTION_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache.shared(definition)
        span = token_bytes(cache)
        for batch in batches:
            ids, out = batch.column(0).to_pylist(), []
            for doc_id, text in zip(ids, batch.column(1)):
                text = text.as_py() or ""
                raw = np.frombuffer(text.encode(), np.uint8)
                ends = np.flatnonzero(raw == 10) + 1
                if not len(ends) or ends[-1] < len(raw):
                    ends = np.append(ends, len(raw))
                tokens = np.frombuffer(cache.encode(text), "<u4")
                section, crossing = allocate(np.cumsum(span[tokens]), ends) if len(tokens) else (tokens.astype(int), tokens > 0)
                n = len(ends)
                out.append((np.full(n, -1 if doc_id is None else doc_id), np.arange(n), np.append(0, ends[:-1]), ends,
                            np.bincount(section, minlength=n), np.bincount(section[crossing], minlength=n),
                            np.full(n, len(tokens)), np.full(n, doc_id is None)))
            if out:
                *columns, unknown = (np.concatenate(c) for c in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64(), mask=unknown if k == 0 else None) for k, c in enumerate(columns)], names=names)

    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text").mapInArrow(run, SECTION_SCHEMA)


def section_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer())
