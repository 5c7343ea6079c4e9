"""Words of whole UTF-8 texts as numpy arrays, without a Python object per word.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. All six are single bytes in UTF-8, so texts split safely as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

# Letters and digits only: ASCII punctuation parts words too.
IN_TERM = np.zeros(256, bool)
IN_TERM[128:] = IN_TERM[48:58] = IN_TERM[65:91] = IN_TERM[97:123] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Masks that keep the first 0 to 8 bytes of a number, and the length up to which words are hashed so.
FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
LONG = 64


class Words(NamedTuple):
    """Words of several texts: ``data`` holds all texts' bytes, word i is
    ``data[starts[i]:ends[i]]`` and row r has the words ``rows[r]`` to ``rows[r + 1]``.
    ``letters`` holds the words' bytes alone."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    letters: np.ndarray


def batches_of(batches: Iterator[pa.RecordBatch], column: str,
               max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` of text in each; a
    single longer text stays whole."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow text column, and where each row starts; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, in_word: np.ndarray = IN_WORD) -> Words:
    """The words of every text; ``lower`` maps A-Z (and nothing else) to a-z, ``in_word``
    tells for each byte value whether it belongs to words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = in_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    begins[first], stops[last] = inside[first], inside[last]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets),
                 data[inside])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _multipliers(count: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes in every task.

    Words are taken eight bytes at a time, very long ones by a hash of all their bytes."""
    lengths = words.ends - words.starts
    # The eight bytes from every place of the text on, as one number each.
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, np.uint64, padded, strides=(1,))
    hashes = mix((eight[words.starts] & FIRST_BYTES[np.minimum(lengths, 8)])
                 ^ mix(np.arange(LONG + 1, dtype=np.uint64) + np.uint64(seed << 32))[np.minimum(lengths, LONG)])
    at = np.flatnonzero(lengths > 8)
    for done in range(8, LONG, 8):
        at = at[lengths[at] > done]
        if not len(at):
            return hashes
        part = eight[words.starts[at] + done] & FIRST_BYTES[np.minimum(lengths[at] - done, 8)]
        hashes[at] = mix(hashes[at] * np.uint64(3) + part)
    for i in at[lengths[at] > LONG].tolist():
        hashes[i] = xxh64_intdigest(words.data[words.starts[i]:words.ends[i]], seed)
    return hashes


def joined(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words with one space between neighbours, and where each word starts and ends."""
    lengths = words.ends - words.starts
    starts = np.cumsum(lengths + 1) - lengths - 1
    inside = np.ones(int(lengths.sum()) + len(lengths), bool)
    inside[starts + lengths] = False
    text = np.full(len(inside), 32, np.uint8)
    text[inside] = words.letters
    return text.tobytes(), starts, starts + lengths


def shingle_spans(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run of ``k`` words, and where each row's runs start. A row with
    fewer words (but some) has one run: all its words."""
    counts = np.diff(rows)
    runs = np.where(counts >= k, counts - k + 1, counts > 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    return np.arange(first[-1]) + np.repeat(rows[:-1] - first[:-1], runs), first


def shingle_hashes(hashes: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``k`` words (see ``shingle_spans``), and where rows start."""
    at, first = shingle_spans(rows, k)
    stop = np.repeat(rows[1:], np.diff(first))
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(k, np.uint64)])
    for j, weight in enumerate(_multipliers(k, 3)):
        total += np.where(at + j < stop, padded[at + j], np.uint64(j)) * weight
    return mix(total), first
