"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WIDTH = 5
#: Bytes of text that are hashed at a time.
BLOCK_BYTES = 1 << 19
_rng = np.random.default_rng(20)
#: Random odd multipliers for the place of a word in its shingle.
_PLACES = _rng.integers(1, 1 << 63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_rng.integers(1, 1 << 63)) * 2 + 1
_BYTES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as many as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            inverse = pow(_BASE, -1, 1 << 64)
            cls.up, cls.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)])) for b in (_BASE, inverse)
            )
        return cls.up[:n], cls.down[:n]


def word_starts_and_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``raw``. A word's polynomial is cut out
    of the running sum over all bytes."""
    edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
    starts, stops = edges[::2], edges[1::2]
    up, down = _Powers.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * up[:-1], out=sums[1:])
    return starts, mixed((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of five words, sorted. Words are
    runs of other than ASCII white space, A-Z read as a-z. A shorter text is
    one shingle; one without words, or null, has none."""
    some, size = [], 0
    for text in texts:
        some.append((text or "").encode("utf-8", "replace").lower())
        size += len(some[-1])
        if size > BLOCK_BYTES:
            yield from _sets_of(some)
            some, size = [], 0
    yield from _sets_of(some)


def _sets_of(texts: list[bytes]) -> Iterator[np.ndarray]:
    if not texts:
        return
    starts, words = word_starts_and_hashes(np.frombuffer(b" ".join(texts) + b" ", np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    whole = np.full(max(0, len(words) - WIDTH + 1), WIDTH, np.uint64)
    for k in range(WIDTH):
        whole += words[k : k + len(whole)] * _PLACES[k]
    whole = mixed(whole)
    for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
        if end - start >= WIDTH:
            found = np.sort(whole[start : end - WIDTH + 1])
            distinct = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=distinct[1:])
            yield found[distinct]
        else:
            n = end - start
            short = np.uint64(n) + (words[start:end] * _PLACES[:n]).sum(dtype=np.uint64)
            yield mixed(np.full(1, short)) if n else np.zeros(0, np.uint64)
