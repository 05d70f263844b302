"""Splitting whole batches of texts into words with Arrow and NumPy, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in slices of about this size, so that a task's memory does not depend on the batch.
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds at most ``most`` bytes; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, end - at)
        at = end


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(number of words of each text, all words in order); words are parted by the space and \\x09 to \\x0D."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return np.bincount(text[real.to_numpy(zero_copy_only=False)], minlength=len(texts)), flat.filter(real)


def numbered(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(number of each word's spelling, the spellings)."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def mix(a: np.ndarray, b) -> np.ndarray:
    """Hash of two 64-bit numbers, element by element."""
    with np.errstate(over="ignore"):
        h = a.astype(np.uint64) ^ (np.asarray(b).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x7F4A7C15))
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return h ^ (h >> np.uint64(33))


def word_keys(spellings: pa.Array, seed: str = "") -> np.ndarray:
    """A 64-bit hash of every spelling, never 0; each ``seed`` gives hashes of its own."""
    own = pd.util.hash_array(np.array([seed], dtype=object), categorize=False)
    keys = mix(pd.util.hash_array(spellings.to_numpy(zero_copy_only=False).astype(object), categorize=False), own)
    return np.maximum(keys, np.uint64(1))
