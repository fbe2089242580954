"""A range coder for token ids that mixes predictions of order 0, 1 and 2.

The last two ids, and the last one alone, each predict the id that followed them last time.
An adaptive model, chosen by how often either was right of late, gives the probabilities
that the one, the other or neither holds. If neither does, the id is coded by order 0: an
adaptive class of ids of like size, then its place in the class.

Blocks start from an empty model, so each can be read alone, and many are coded side by
side: every step codes one id of each block. Words of 32 bits leave the coder whole; where
a range would straddle two of them it is cut short, so no carry ever runs back.
"""

from __future__ import annotations

import numpy as np

WORD = np.uint64(32)
LOW = np.uint64((1 << 32) - 1)
TABLE = 10  # log2 of the slots for contexts of either order, per block
REFRESH = 64  # steps between updates of the order-0 ranges
LARGEST = 1 << 24  # ids are smaller
IDS = np.uint32(LARGEST - 1)
HALVES = (128, 64, 32, 16, 8, 4, 2, 1)
CLASSES = 256  # places for classes in the order-0 ranges; a power of two, for the search
ODD, ODDER = np.uint32(0x9E3779B1), np.uint32(0xC2B2AE35)
SURER = np.array([1, 2, 3, 3], np.uint32) << 24  # after one more hit


def id_classes(largest: int = LARGEST) -> tuple[np.ndarray, np.ndarray]:
    """First id and log2 size of every class: single ids up to 16, then eight classes per power of two."""
    first, bits = list(range(16)), [0] * 16
    for e in range(4, largest.bit_length() - 1):
        first += [(1 << e) + (i << e - 3) for i in range(8)]
        bits += [e - 3] * 8
    return np.array(first), np.array(bits, np.uint64)


FIRST, BITS = id_classes()
CLASS = np.repeat(np.arange(len(FIRST), dtype=np.uint8), 1 << BITS.astype(np.int64))  # of every id


class Coder:
    """The arithmetic of ``n`` blocks. Encoding collects words; decoding reads them."""

    def __init__(self, n: int, words: np.ndarray | None = None, capacity: int = 0):
        self.low, self.range = np.zeros(n, np.uint64), np.full(n, (1 << 64) - 1, np.uint64)
        self.decoding = words is not None
        self.words = words if self.decoding else np.zeros((n, capacity), np.uint32)
        self.at = np.zeros(n, np.int64)
        self.code = np.zeros(n, np.uint64)
        if self.decoding:
            for _ in range(2):
                self.code = self.code << WORD | self._next(np.arange(n))

    def _next(self, lanes: np.ndarray) -> np.ndarray:
        out = self.words[lanes, self.at[lanes]].astype(np.uint64)
        self.at[lanes] += 1
        return out

    def ahead(self, lanes: np.ndarray | slice) -> np.ndarray:
        """How far into its range each block's code points."""
        return self.code[lanes] - self.low[lanes]

    def narrow(self, lanes: np.ndarray | slice, below: np.ndarray, width: np.ndarray) -> None:
        """Go on with the ``width`` of each range that begins at ``below``. A slice takes the first blocks."""
        low = self.low[lanes] + below
        fixed = (low ^ (low + width)) <= LOW
        short = width <= LOW
        width = np.where(short & ~fixed, (np.uint64(0) - low) & LOW, width)
        out = np.flatnonzero(fixed | short)
        if len(out):
            own = out if isinstance(lanes, slice) else lanes[out]
            if self.decoding:
                self.code[own] = self.code[own] << WORD | self._next(own)
            else:
                self.words[own, self.at[own]] = low[out] >> WORD
                self.at[own] += 1
            low[out] <<= WORD
            width[out] <<= WORD
        self.low[lanes], self.range[lanes] = low, width

    def finish(self) -> None:
        for _ in range(2):
            self.words[np.arange(len(self.at)), self.at] = self.low >> WORD
            self.low <<= WORD
            self.at += 1


def run(coder: Coder, lengths: np.ndarray, ids: np.ndarray) -> None:
    """Code ``ids`` (a row per step, a column per block), or fill it when decoding.

    ``lengths`` descend, so the blocks still running are the first ones.
    """
    n, classes = len(lengths), len(FIRST)
    # Per block and context: the id that followed last and, above it, how often in a row it did.
    follower = [np.zeros(n << TABLE, np.uint32) for _ in range(2)]
    mix = np.ones((n * 32, 3), np.int64)  # order 2, order 1, neither
    held = np.ones((n, classes), np.uint32)
    sums = np.full((n, CLASSES), 1 << 31, np.uint32)  # past the last class: more than any sum
    sums[:, 0] = 0
    flat = sums.reshape(-1)
    last, before = np.zeros(n, np.uint32), np.zeros(n, np.uint32)
    running = n - np.searchsorted(lengths[::-1], np.arange(len(ids)), "right")
    slots, contexts = np.arange(n) << TABLE, np.arange(n) << 5
    for step, k in enumerate(running):
        if step % REFRESH == 0:
            np.cumsum(held, axis=1, out=sums[:, 1 : classes + 1], dtype=np.uint32)
        last, before = last[:k], before[:k]
        alone = last * ODD
        place = [slots[:k] + (h >> 32 - TABLE) for h in (alone + before * ODDER, alone)]
        cells = [follower[o].take(place[o]) for o in (0, 1)]
        guess = [c & IDS for c in cells]
        sure = [c >> 24 for c in cells]
        context = contexts[:k] + (sure[0] * 8 + sure[1] * 2 + (guess[0] == guess[1]))
        odds = mix.take(context, axis=0)
        first, second = odds[:, 0], odds[:, 0] + odds[:, 1]
        total = second + odds[:, 2]
        part = coder.range[:k] // total.astype(np.uint64)
        first, second = part * first.astype(np.uint64), part * second.astype(np.uint64)
        if coder.decoding:
            ahead = coder.ahead(slice(k))
            which = (ahead >= first).astype(np.int64) + (ahead >= second)
            now = np.where(which == 0, guess[0], guess[1])
        else:
            now = ids[step, :k]
            which = np.where(now == guess[0], 0, np.where(now == guess[1], 1, 2))
        begin = np.where(which == 0, np.uint64(0), np.where(which == 1, first, second))
        end = np.where(which == 0, first, np.where(which == 1, second, part * total.astype(np.uint64)))
        coder.narrow(slice(k), begin, end - begin)
        rest = np.flatnonzero(which == 2)
        if len(rest):
            row = rest * CLASSES
            whole = flat.take(row + classes)
            part = coder.range[rest] // whole
            if coder.decoding:
                point = np.minimum(coder.ahead(rest) // part, whole - np.uint32(1)).astype(np.uint32)
                at = row
                for half in HALVES:
                    at = at + half * (flat.take(at + half) <= point)
                kind = at - row
            else:
                kind = CLASS.take(now[rest])
                at = row + kind
            begin = flat.take(at)
            coder.narrow(rest, part * begin, part * (flat.take(at + 1) - begin))
            bits = BITS.take(kind)
            part = coder.range[rest] >> bits
            if coder.decoding:
                offset = np.minimum(coder.ahead(rest) // part, (np.uint64(1) << bits) - np.uint64(1))
            else:
                offset = (now[rest] - FIRST.take(kind)).astype(np.uint64)
            coder.narrow(rest, part * offset, part)
            if coder.decoding:
                now[rest] = FIRST.take(kind) + offset.astype(np.int64)
            held.reshape(-1)[rest * classes + kind] += 24
        if coder.decoding:
            ids[step, :k] = now
        mix.reshape(-1)[context * 3 + which] += 24
        full = context[total > 1 << 14]
        if len(full):
            mix[full] = mix[full] // 2 + 1
        for o in (0, 1):
            follower[o][place[o]] = now | SURER.take(sure[o]) * (guess[o] == now)
        last, before = now, last


def block_lengths(n: int, block: int) -> np.ndarray:
    return np.array([block] * (n // block) + [n % block] * (n % block > 0), np.int64)


def encode(ids: np.ndarray, block: int) -> list[bytes]:
    """Code ``ids`` in blocks of ``block`` ids, the last one shorter."""
    if not len(ids):
        return []
    if ids.max() >= LARGEST:
        raise ValueError(f"ids must be below {LARGEST}")
    lengths = block_lengths(len(ids), block)
    steps = np.zeros((len(lengths), int(lengths[0])), np.uint32)
    steps.reshape(-1)[: len(ids)] = ids
    coder = Coder(len(lengths), capacity=int(lengths[0]) * 2 + 8)
    run(coder, lengths, np.ascontiguousarray(steps.T))
    coder.finish()
    return [w[:n].astype("<u4").tobytes() for w, n in zip(coder.words, coder.at)]


def decode(blocks: list[bytes], n: int, block: int) -> np.ndarray:
    """The ``n`` ids that :func:`encode` was given."""
    if not n:
        return np.zeros(0, np.uint32)
    lengths = block_lengths(n, block)
    words = np.zeros((len(blocks), max(map(len, blocks)) // 4 + 4), np.uint32)
    for row, data in zip(words, blocks):
        row[: len(data) // 4] = np.frombuffer(data, "<u4")
    steps = np.zeros((int(lengths[0]), len(lengths)), np.uint32)
    run(Coder(len(lengths), words), lengths, steps)
    return np.ascontiguousarray(steps.T).reshape(-1)[:n]
