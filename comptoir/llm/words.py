"""Words of whole texts as 64-bit hashes, computed for many texts at once.

Texts are joined into one byte buffer, so splitting and hashing are a handful
of NumPy passes whatever the number of words. Equal words always have equal
hashes, in every process and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SPACE = 32
# texts are joined up to this size, which fits a processor's cache
_GROUP_BYTES = 1 << 16
_UPPER_TO_LOWER = {code: code + 32 for code in range(65, 91)}


def byte_table(separators: Sequence[int]) -> bytes:
    """Translation table that lower-cases A-Z and turns separators into spaces."""
    return bytes(_SPACE if code in separators else _UPPER_TO_LOWER.get(code, code)
                 for code in range(256))


# words are runs of anything but ASCII white space
WHITE_SPACE = byte_table([32, *range(9, 14)])
# words are runs of ASCII letters and digits and of all characters beyond ASCII
PUNCTUATION = byte_table([*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (one-to-one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: Sequence[str | None], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and ``len(texts) + 1`` offsets of each text's words.

    Null and empty texts have no words.
    """
    hashes, counts, group, size = [], [np.zeros(1, np.int64)], [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size > _GROUP_BYTES:
            _hash_group(group, table, hashes, counts)
            group, size = [], 0
    _hash_group(group, table, hashes, counts)
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def _hash_group(encoded: list[bytes], table: bytes, hashes: list, counts: list) -> None:
    """Add the word hashes and word counts of some texts to the two lists."""
    codes = np.frombuffer(b" ".join([*encoded, b""]).translate(table), np.uint8)
    ends = np.cumsum([0, *(len(piece) + 1 for piece in encoded)])
    inside = codes != _SPACE
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    counts.append(np.diff(np.searchsorted(starts, ends)))
    if not len(starts):
        hashes.append(np.empty(0, np.uint64))
        return
    # each byte counts by its place in its word: a polynomial with an odd base
    place = np.zeros(len(codes), np.int64)
    place[starts] = starts
    place = np.arange(len(codes)) - np.maximum.accumulate(place)
    place[~inside] = 0
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    terms = powers[place] * (codes.astype(np.uint64) + np.uint64(1))
    terms[~inside] = 0
    hashes.append(mix(np.add.reduceat(terms, starts)))


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    runs = np.zeros(count, np.uint64)
    for offset in range(length):
        runs = mix(runs * np.uint64(0x100000001B3) + words[offset:offset + count])
    return runs


def text_slices(texts: Sequence[str | None], chars: int = 1 << 21) -> Iterator[slice]:
    """Cut a column of texts into slices of about ``chars`` characters, whole texts each."""
    begin = size = 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield slice(begin, at + 1)
            begin, size = at + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
