"""Numpy helpers that cut the texts of an Arrow batch into tokens and hash runs of them.

A batch is worked on in slices of a few hundred kilobytes, so that the temporary arrays stay small
whatever the batch size; a text is never cut.  Hashes are 64-bit polynomials over a fixed
odd base, the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
WORD = 2**64

# White space that separates words: the space and the controls from tab to carriage return.
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible multiply-and-shift mixer)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, bounds) of consecutive rows: text i is bytes[bounds[i]:bounds[i + 1]].
    A null text is empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right")) - 1)
        yield batch.slice(start, end - start), data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, word_bounds): the words of all texts, those of text i being
    word_bounds[i] to word_bounds[i + 1]."""
    member = IS_WORD[data]
    before = np.concatenate([[False], member[:-1]]) if len(data) else member
    after = np.concatenate([member[1:], [False]]) if len(data) else member
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    starts = np.flatnonzero(member & ~before)
    return starts, np.flatnonzero(member & ~after) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), BASE, dtype=np.uint64))
    values = BYTE_HASH[data[within + np.repeat(starts, lengths)]] * powers[within]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def run_hashes(tokens: np.ndarray, *widths: int) -> list[np.ndarray]:
    """For each width, the hash of every run of so many tokens, by its first token's position."""
    counts = [max(0, len(tokens) - width + 1) for width in widths]
    totals, done = [np.zeros(count, dtype=np.uint64) for count in counts], [0] * len(widths)
    block, span = tokens, 1
    while done != list(widths):
        for i, (width, count) in enumerate(zip(widths, counts)):
            if width & span:
                if count:
                    totals[i] += block[done[i]:done[i] + count] * np.uint64(pow(BASE, done[i], WORD))
                done[i] += span
        if done != list(widths):
            longer = block[span:] * np.uint64(pow(BASE, span, WORD))
            longer += block[:len(longer)]
            block, span = longer, span * 2
    return totals


def whole_runs(bounds: np.ndarray, width: int) -> np.ndarray:
    """Which runs of ``width`` tokens, by their first token, lie within one text."""
    lengths = np.diff(bounds)
    left = np.repeat(bounds[1:], lengths) - np.arange(bounds[-1])
    return left[:max(0, bounds[-1] - width + 1)] >= width


def hash_rows(rows: pa.RecordBatch, bounds: np.ndarray, hashes: np.ndarray, wanted: np.ndarray) -> pa.RecordBatch:
    """The wanted hashes, each once a document, beside their doc_id."""
    at = np.flatnonzero(wanted)
    owner = np.searchsorted(bounds, at, side="right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[at].view(np.int64)), rows.column("doc_id").take(pa.array(owner))], ["hash", "doc_id"])


def listed(rows: pa.RecordBatch, bounds: np.ndarray, hashes: np.ndarray, column: str = "hashes") -> np.ndarray:
    """Which hashes, placed by ``bounds``, are in the list that their own row has in ``column``."""
    lists, found = rows.column(column), np.zeros(len(hashes), dtype=bool)
    for i in np.flatnonzero(np.asarray(lists.is_valid())):
        part = slice(bounds[i], min(bounds[i + 1], len(hashes)))
        found[part] = np.isin(hashes[part], lists[int(i)].values.to_numpy().view(np.uint64))
    return found


def spread(marks: np.ndarray, after: int, before: int) -> np.ndarray:
    """Marks spread over the ``after`` next and ``before`` previous positions."""
    steps = np.zeros(len(marks) + 1, dtype=np.int64)
    at = np.flatnonzero(marks)
    np.add.at(steps, np.maximum(at - before, 0), 1)
    np.add.at(steps, np.minimum(at + after + 1, len(marks)), -1)
    return np.cumsum(steps)[:-1] > 0
