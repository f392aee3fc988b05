"""Vectorised views of text columns: UTF-8 bytes, words and word hashes.

Text operators receive Arrow batches.  The bytes of all texts of a batch lie
one after the other in a single buffer, so NumPy can fold case, find words and
hash them for many texts at once without creating a Python string.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cased byte of ASCII letters and digits, the byte itself above ASCII, 0 for what separates words.
FOLD = np.array(
    [ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 0 for b in range(256)], dtype=np.uint8
)
#: Blocks of the scripts that put no spaces between words: from South East Asia, then kana, Han and Yi characters.
UNSPACED = (
    (0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x1950, 0x1A00), (0x1A20, 0x1AB0), (0x1B00, 0x1B80), (0xA980, 0xAAE0),
    (0x3005, 0x3008), (0x3040, 0x3130), (0x31A0, 0x31C0), (0x31F0, 0x3200), (0x3400, 0x4DC0), (0x4E00, 0xA4D0),
    (0xF900, 0xFB00), (0xFF66, 0xFFA0), (0x1AFF0, 0x1B170), (0x20000, 0x33480),
)
# Kinds of characters: what separates words, what words consist of, words of their own, and marks on these.
BETWEEN, INSIDE, ALONE, MARK = range(4)
with np.errstate(over="ignore"):
    POWERS = np.multiply.accumulate(np.full(1024, 0x9E3779B97F4A7C15, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from scrambled 64-bit integers."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def text_runs(column: pa.Array | pa.ChunkedArray, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of consecutive rows of about ``limit`` bytes: first row, end row, bytes, and where each text starts.

    The starts have one entry more than there are rows, the number of bytes.
    A null counts as an empty text; a text longer than the limit is a run of its own.
    """
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if part.null_count:
            part = pc.fill_null(part, "")
        part = part.cast(pa.large_string())
        n = len(part)
        if not n:
            continue
        _, offsets, data = part.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[part.offset : part.offset + n + 1]
        every = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield first, end, every[at[first] : at[end]], at[first : end + 1] - at[first]
            first = end


@cache
def _character_kinds() -> np.ndarray:
    """Kind of every code point."""
    kinds = np.array([BETWEEN if unicodedata.category(chr(i))[0] in "ZPS" else INSIDE for i in range(0x110000)], np.uint8)
    kinds[0x80:0xA0] = kinds[[0x200B, 0xFEFF]] = BETWEEN
    for low, high in UNSPACED:
        for i in range(low, high):
            if kinds[i] == INSIDE:
                kinds[i] = MARK if unicodedata.category(chr(i))[0] == "M" else ALONE
    return kinds


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, number of bytes and kind of each character beyond ASCII."""
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
    point = data[lead] & (0x7F >> size)
    for i in range(1, 4):
        more = size > i
        point[more] = point[more] << 6 | (data[lead[more] + i] & 0x3F)
    return lead, size, _character_kinds()[point]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins, the text it belongs to, and its 64-bit hash.

    A word is a run of letters, digits and marks, ASCII letters case folded.  In scripts without spaces
    between words, each character is a word, together with the marks on it.
    """
    low = FOLD[data]
    lead, size, kind = _wide_characters(data)
    for i in range(4):
        low[lead[(kind == BETWEEN) & (size > i)] + i] = 0
    inside = low != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    after = (lead + size)[kind >= ALONE]
    after = after[after < len(data)]
    opens[after] = inside[after]
    opens[lead[kind == ALONE]] = True
    mark = lead[kind == MARK]
    opens[mark] = (mark == 0) | ~inside[mark - 1]
    begin = starts[:-1][starts[:-1] < len(data)]
    opens[begin] = inside[begin]
    first = np.flatnonzero(opens)
    if not len(first):
        return first, first, np.zeros(0, np.uint64)
    length = np.diff(np.append(first, len(data)))
    place = np.arange(first[0], len(data)) - np.repeat(first, length)
    with np.errstate(over="ignore"):
        value = np.add.reduceat(low[first[0] :] * POWERS[place & 1023], first - first[0])
    return first, np.searchsorted(starts[:-1], first, "right") - 1, mix(value)


def shingles(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words: text, 48-bit hash, and how often the text holds it.

    A text with fewer words has one shingle of all its words, a text without words has none.
    At most 65,535 texts at a time; sorted by text, then hash.
    """
    _, text, word = word_hashes(data, starts)
    if not len(word):
        return text, word, text
    with np.errstate(over="ignore"):
        full = max(0, len(word) - size + 1)
        total = np.zeros(full, np.uint64)
        for i in range(size):
            total += word[i : i + full] * POWERS[i]
        ok = text[:full] == text[size - 1 : size - 1 + full] if full else np.zeros(0, bool)
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        count = np.diff(np.append(first, len(text)))
        short = np.repeat(count < size, count)
        place = np.arange(len(text)) - np.repeat(first, count)
        rest = np.add.reduceat(np.where(short, word * POWERS[np.minimum(place, size)], np.uint64(0)), first)
    few = count < size
    key = np.concatenate([
        (text[:full][ok].astype(np.uint64) << np.uint64(48)) | (mix(total[ok]) >> np.uint64(16)),
        (text[first[few]].astype(np.uint64) << np.uint64(48)) | (mix(rest[few]) >> np.uint64(16)),
    ])
    key.sort()
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    often = np.diff(np.append(new, len(key)))
    key = key[new]
    return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1), often
