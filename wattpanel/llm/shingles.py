"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wattpanel.llm.text import to_list_array, concat_ranges, with_text_columns

_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
_LONG_WORD = 32


def shingle_sets(
    docs: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return each row's `doc_id`, shingle set `size`, 128-bit `fingerprint` and `shingles`.

    Only shingles in the lowest `sample_fraction` of the hash range are returned; size and
    fingerprint always cover the full set. A text with fewer than `width` words produces one
    shingle, and a text with no words produces none.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1)

    def compute_shingle_columns(texts: pa.Array) -> dict:
        sets = _sorted_shingle_sets(texts, width)
        sampled = [
            shingles[: shingles.searchsorted(np.uint64(max_hash), side="right")]
            for shingles in sets
        ]
        return {
            "size": [len(shingles) for shingles in sets],
            "fingerprint": [xxh3_128_digest(shingles) for shingles in sets],
            "shingles": to_list_array(
                np.concatenate(sampled).view(np.int64), list(map(len, sampled))
            ),
        }

    schema = "size bigint, fingerprint binary, shingles array<bigint>"
    return with_text_columns(
        docs.select("doc_id", "text"), compute_shingle_columns, "text", schema
    ).drop("text")


def _sorted_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that one with fewer than `width` words still fills a single shingle.
    starts = np.cumsum(word_counts + width) - word_counts - width
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), dtype=np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    hashes = np.zeros(len(padded) - width, dtype=np.uint64)
    for offset in range(width):
        hashes = _mix_hashes(hashes + padded[offset : offset + len(hashes)])

    sets = []
    for start, n_words in zip(starts.tolist(), word_counts.tolist()):
        shingles = np.sort(
            hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        is_duplicate = shingles[1:] == shingles[:-1]
        sets.append(
            shingles[np.append(True, ~is_duplicate)] if is_duplicate.any() else shingles
        )
    return sets


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, computed in 8-byte chunks, and the word count of each text."""
    text_bytes = texts.cast(pa.binary()).to_pylist()
    buffer = b" ".join([b"", *text_bytes, b" " * 8]).translate(_NORMALIZATION_TABLE)
    in_word = np.frombuffer(buffer, dtype=np.uint8) != ord(" ")
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    chunks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    def read_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return chunks[start] << (np.maximum(start + 8 - end, 0) << 3).view(np.uint64)

    hashes = _mix_hashes(
        read_chunk(starts, ends) + _mix_hashes((ends - starts).view(np.uint64))
    )
    pending_idx = np.flatnonzero(ends - starts > 8)
    for offset in range(8, _LONG_WORD, 8):
        hashes[pending_idx] = _mix_hashes(
            _mix_hashes(hashes[pending_idx])
            + read_chunk(starts[pending_idx] + offset, ends[pending_idx])
        )
        pending_idx = pending_idx[ends[pending_idx] - starts[pending_idx] > offset + 8]
    hashes[pending_idx] = [
        xxh3_64_intdigest(buffer[starts[i] : ends[i]]) for i in pending_idx
    ]
    return hashes, np.diff(
        np.searchsorted(starts, np.cumsum([1, *[len(t) + 1 for t in text_bytes]]))
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in place."""
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values
