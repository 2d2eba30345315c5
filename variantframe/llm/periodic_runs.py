"""Stretches of words that repeat with a fixed period, found with an enhanced suffix array.

Menus, boilerplate and broken generators write the same few words over and
over.  Such a run ends in a branching square: two equal halves of ``depth``
words, the second of which is followed by another word than the first.  The
suffixes at the two halves then meet in an LCP interval of just that depth.
So for every interval the suffixes in its smaller part look up (in the inverse
suffix array) whether the suffix ``depth`` words before or after them lies in
the other part.  Rotating the square to the left as far as it goes gives the
whole run; squares of several periods merge into the run of their smallest.

Texts are taken in slices of bounded size, all texts of a slice in one array:
every text has word numbers of its own, so nothing matches across texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text that a task works on at a time; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Suffix array, LCP array and ranks of a sequence, by prefix doubling.

    ``ranks[k]`` orders positions by the 2**k symbols from there on, equal ones
    alike; it has one more entry, -1, for the end.  ``lcp[b]`` belongs to the
    suffixes at places b - 1 and b, and is -1 at both ends.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.r_[True, np.diff(symbols[order]) != 0]
    born = np.where(new, 0, -1)  # the doubling that told the suffixes at places b - 1 and b apart
    rank = np.full(n + 1, -1)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    ranks, step = [rank], 1
    while not new.all():
        shared = ~new | ~np.r_[new[1:], True]
        places = np.flatnonzero(shared)
        at = order[places]
        key = rank[at] * (n + 1) + rank[np.minimum(at + step, n)] + 1
        by_key = np.argsort(key, kind="stable")
        order[places], key = at[by_key], key[by_key]
        first = np.r_[True, np.diff(key) != 0]
        fresh = places[first & ~new[places]]
        born[fresh], new[fresh] = len(ranks), True
        rank = rank.copy()
        rank[order[places]] = places[first][np.cumsum(first) - 1]
        ranks.append(rank)
        step *= 2
    lcp = np.full(n + 1, -1)
    lcp[1:n] = 0
    for level in range(1, len(ranks)):
        b = np.flatnonzero(born == level)
        left, right = order[b - 1], order[b]
        size = np.full(len(b), 1 << (level - 1))
        for k in range(level - 2, -1, -1):
            size += (ranks[k][left + size] == ranks[k][right + size]) << k
        lcp[b] = size
    return order, lcp, ranks


def intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(low, split, high) of each LCP interval above depth 0, cut in two at ``split``.

    An interval with more than two children is cut once for each border between
    them, so that every two suffixes stand on different sides of one cut.
    """
    minima = [lcp]
    while 2 << (len(minima) - 1) <= len(lcp):
        half = 1 << (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    split = np.flatnonzero(lcp > 0)
    low, high, depth = split.copy(), split + 1, lcp[split]
    for k in range(len(minima) - 1, -1, -1):
        table, half = minima[k], 1 << k
        low -= np.where((low >= half) & (table[np.maximum(low - half, 0)] >= depth), half, 0)
        inside = high + half <= len(lcp)
        high += np.where(inside & (table[np.where(inside, high, 0)] > depth), half, 0)
    return low - 1, split, high


def branching_squares(order: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, depth) of all squares whose two halves share no more than ``depth`` symbols."""
    n = len(order)
    place = np.full(n + 1, -1)
    place[order] = np.arange(n)
    low, split, high = intervals(lcp)
    left_smaller = split - low <= high - split
    first = np.where(left_smaller, low, split)
    size = np.where(left_smaller, split, high) - first
    other_low, other_high = np.where(left_smaller, split, low), np.where(left_smaller, high, split)
    interval = np.repeat(np.arange(len(split)), size)
    suffix = order[np.arange(len(interval)) - np.repeat(np.cumsum(size) - size, size) + first[interval]]
    depth = lcp[split][interval]
    found = []
    for start, partner in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        at = place[np.where((partner >= 0) & (partner < n), partner, n)]
        hit = (at >= other_low[interval]) & (at < other_high[interval])
        found.append((start[hit], depth[hit]))
    return tuple(map(np.concatenate, zip(*found)))


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence, by start, then period.

    ``period`` is the smallest one; a run has at least ``min_length`` symbols
    and ``min_repeats`` (2 or more) periods, and can't be extended.
    """
    # Each symbol of a run is there as often as the run has full periods; nothing else needs sorting.
    counts = np.bincount(symbols)
    often = np.r_[False, counts[symbols] >= min_repeats, False]
    starts, ends = np.flatnonzero(often[1:] & ~often[:-1]), np.flatnonzero(~often[1:] & often[:-1])
    long = ends - starts >= min_length
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return np.empty((0, 3), np.int64)
    # One place more for each stretch, with a symbol of its own, keeps the stretches apart.
    size = ends - starts + 1
    borders = np.cumsum(size) - 1
    source = np.arange(size.sum()) + np.repeat(starts - (borders + 1 - size), size)
    stretch = symbols[np.minimum(source, len(symbols) - 1)]
    stretch[borders] = len(counts) + np.arange(len(borders))

    order, lcp, ranks = suffix_order(stretch)
    start, period = branching_squares(order, lcp)
    end = start + 2 * period
    for k in range(len(ranks) - 1, -1, -1):
        left = start - (1 << k)
        rotates = (left >= 0) & (ranks[k][np.maximum(left, 0)] == ranks[k][np.maximum(left, 0) + period])
        start = np.where(rotates, left, start)
    enough = end - start >= np.maximum(min_length, min_repeats * period)
    start, end, period = start[enough], end[enough], period[enough]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    smallest = np.r_[True, (np.diff(start) != 0) | (np.diff(end) != 0)][:len(start)]
    runs = np.stack([source[start], end - start, period], axis=1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` with at most ``limit`` bytes, or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield texts[at:end]
        at = end


def collapse(texts: pa.Array, min_length: int, min_repeats: int) -> tuple[pa.Array, pa.Array]:
    """Runs of every text, and its words without the repeats."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, text = split.flatten(), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty word
    words, text = words.filter(filled), text.filter(filled).to_numpy().astype(np.int64)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    if len(words):
        known = words.dictionary_encode()
        number = text * len(known.dictionary) + known.indices.to_numpy()
        runs = find_runs(np.unique(number, return_inverse=True)[1], min_length, min_repeats)
    else:
        runs = np.empty((0, 3), np.int64)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(covered)[:-1] == 0
    left = np.r_[0, np.cumsum(kept)][first]
    texts_left = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
    owner = text[runs[:, 0]]
    columns = [pa.array(c) for c in (runs[:, 0] - first[owner], runs[:, 1], runs[:, 2])]
    found = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
                                     pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return found, texts_left


def periodic_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """doc_id, runs and collapsed for every row of ``docs`` (doc_id, text).

    Words stand between ASCII white space and count from 0.  ``runs`` holds
    start, length and (smallest) period of every run, by start, then period;
    ``collapsed`` is the text's words, joined by spaces, with only the first
    period of each run.  Null and empty texts have no runs and collapse to an
    empty text.  Repeated rows and rows without doc_id are searched each;
    other columns are ignored.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"]):
                ids = batch["doc_id"][done:done + len(texts)]
                done += len(texts)
                yield pa.RecordBatch.from_arrays([ids, *collapse(texts, min_length, min_repeats)],
                                                 names=["doc_id", "runs", "collapsed"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {ids}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
