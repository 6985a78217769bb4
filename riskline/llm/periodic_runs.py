"""Find stretches of a text that repeat a phrase over and over, and collapse them to one copy.

A run is a stretch of consecutive words in which words ``period`` apart are identical, which holds
at least two periods and ``SHORTEST`` words, and which no neighbouring word extends. The period is
the smallest one.

Two copies of a phrase that stand ``lag`` words apart lie on one diagonal of the text compared with
itself. In a run of that period the diagonal matches over max(lag, SHORTEST - lag) words at least, so:

1. Index. Lags fall into levels, each twice as far as the one before. A level's grams are half as
   long as the match it guarantees, so every run holds one that starts at a multiple of its length.
2. Seed. Such a gram is paired with its later occurrences in the same document within the level's
   lags. That is at most two pairs a word and level, however repetitive a text is.
3. Extend. Pairs are sorted by lag and place. Each covers its diagonal as far as its gram reaches; a
   pair that starts there continues the same match and is not extended again. The others grow to both
   sides by whole grams, the longest first.

Every document is judged by itself: nothing is shuffled. Null and empty texts have no words and no
runs; repeated rows are reported each; an empty table gives no rows. Words are told apart by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textbytes import NOT_SPACE, ORDER_CODES, flat, mix, rolling, slices, span_hash, words

#: Words of the shortest run.
SHORTEST = 12
#: Text bytes compared at a time; a longer text is taken alone.
SLICE = 512 << 10

RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def repeated_grams(word: np.ndarray, row: np.ndarray, gap: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, places, names) for grams of 3, 6, 12, .. words, as long as any occurs twice in its document.

    ``places`` are the starts of repeated grams; ``names`` has one entry for each word, equal for equal grams of one
    document and unique below 0 for all others. ``gap`` is the number of words from each place to its document's end.
    """
    n, size = len(word), 3
    places = np.flatnonzero(gap >= size)
    with np.errstate(over="ignore"):
        values = mix(sum(word[places + k] * ORDER_CODES[k] for k in range(size)) + row[places].astype(np.uint64) * ORDER_CODES[size])
    while len(places):
        _, name, times = np.unique(values, return_inverse=True, return_counts=True)
        again = times[name] > 1
        places, name = places[again], name[again]
        if not len(places):
            return
        names = np.arange(-n, 0)
        names[places] = name
        yield size, places, names
        longer = places[gap[places] >= 2 * size]
        places = longer[names[longer + size] >= 0]
        values = names[places] * n + names[places + size]
        size *= 2


def seed_pairs(size: int, places: np.ndarray, names: np.ndarray, place: np.ndarray, lags: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """(lag, start) of equal grams ``lags`` apart, of which the first starts at a multiple of ``size`` in its document."""
    n = len(names)
    key = np.sort(names[places] * n + places)
    first = places[place[places] % size == 0]
    base = names[first] * n
    low = np.searchsorted(key, base + np.minimum(first + lags[0], n))
    count = np.searchsorted(key, base + np.minimum(first + lags[1], n)) - low
    start = np.repeat(first, count)
    within = np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)
    return key[np.repeat(low, count) + within] % n - start, start


def find_periodic(word: np.ndarray, row: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and period. ``word`` holds the words' hashes, one document after
    another, and ``row`` the number of each one's document."""
    n = len(word)
    none = np.zeros(0, np.int64)
    if n < shortest:
        return none, none, none
    edges = np.flatnonzero(np.diff(row, prepend=row[0] - 1, append=row[-1] + 1))
    opens, closes = (np.repeat(e, np.diff(edges)) for e in (edges[:-1], edges[1:]))
    gap, place = closes - np.arange(n), np.arange(n) - opens
    levels, start, lag = [], [none], [none]
    for size, places, names in repeated_grams(word, row, gap):
        d, s = seed_pairs(size, places, names, place, (2 * size if levels else 1, 4 * size))
        order = np.lexsort((s, d))
        d, s = d[order], s[order]
        # The pair before covers its diagonal as far as its gram reaches; one that starts there goes on with its match.
        fresh = np.ones(len(s), bool)
        fresh[1:] = (d[1:] != d[:-1]) | (s[1:] > s[:-1] + size)
        start.append(s[fresh])
        lag.append(d[fresh])
        levels.append((size, names))
    start, lag = np.concatenate(start), np.concatenate(lag)
    if not len(start):
        return none, none, none

    begin, end = start.copy(), start.copy()
    for size, names in [*levels[::-1], (1, word)]:
        for edge, back in ((end, 0), (begin, size)):
            moving = np.arange(len(start))
            while len(moving):
                at = edge[moving] - back
                other = at + lag[moving]
                inside = at >= opens[start[moving]] if back else other + size <= closes[start[moving]]
                moving, at, other = moving[inside], at[inside], other[inside]
                same = names[at] == names[other]
                moving = moving[same]
                edge[moving] += -size if back else size
    length = end - begin + lag
    good = length >= np.maximum(shortest, 2 * lag)
    begin, length, lag = begin[good], length[good], lag[good]
    # A multiple of the smallest period spans the same words: the smallest stays.
    order = np.lexsort((lag, length, begin))
    begin, length, lag = begin[order], length[order], lag[order]
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] != begin[:-1]) | (length[1:] != length[:-1])
    begin, length, lag = begin[new], length[new], lag[new]
    order = np.lexsort((lag, begin))
    return begin[order], length[order], lag[order]


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: its words' number, its runs by start and period, and its words joined by one space,
    without those that only repeat: every word that some run holds after its first period. Other columns are ignored."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                data, starts = flat(part.column(1))
                begin, end, row = words(data, starts, NOT_SPACE)
                start, length, period = find_periodic(span_hash(rolling(data), begin, end), row)
                counts = np.bincount(row, minlength=part.num_rows)
                first = np.concatenate([[0], np.cumsum(counts)])
                of = row[start]
                extra = np.zeros(len(begin) + 1, np.int64)
                np.add.at(extra, start + period, 1)
                np.add.at(extra, start + length, -1)
                repeated = np.cumsum(extra[:-1]) > 0
                hit = np.zeros(part.num_rows, bool)
                hit[of] = True
                raw, kept = data.tobytes(), []
                for k, (low, high) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                    text = raw[low:high].split()  # bytes split at exactly the white space that separates words
                    if hit[k]:
                        text = [text[i] for i in np.flatnonzero(~repeated[first[k] : first[k + 1]]).tolist()]
                    kept.append(b" ".join(text))
                runs = pa.StructArray.from_arrays([pa.array(start - first[of]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                edges = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=part.num_rows))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text").mapInArrow(search, RUNS_SCHEMA)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    The longest run is the first, and then the one of the smallest period, of those with most words; without runs its
    columns are null. The digest of runs covers a line ``start,length,period`` for each.
    """
    longest = F.get(F.array_sort("runs", _longest_first), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_repeats(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def _longest_first(a: Column, b: Column) -> Column:
    def key(r: Column) -> Column:
        return F.struct(-r["length"], r["start"], r["period"])

    return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)
