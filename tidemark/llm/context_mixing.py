"""A language model that mixes the bit predictions of several hashed contexts.

Each byte of text is coded as the bits of a prefix code. For every bit, each
context (the bytes before it, or the word so far) looks up how often 0 and 1
followed it in the training corpus. The predictions are added as log-odds with
weights that depend on how well the contexts are known. The weights are a logistic
regression over all bits of the corpus, of which only the number of bits with each
combination of predictions is needed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cache

import numpy as np

#: Ends every text; no UTF-8 text has this byte.
END = 0xFF
#: Bytes before the current one in each context; 0 stands for the word so far.
ORDERS = (2, 4, 0)
SLOT_BITS = 22
SLOTS, _SHIFT = 1 << SLOT_BITS, np.uint32(32 - SLOT_BITS)
_MIX, _NODE = np.uint32(2654435761), np.uint32(2246822519)
_BASE = np.uint32(0x01000193)
#: Log-odds are kept in 64 steps between -8 and 8, with 2 bits that say how often the context was seen.
_LEVELS = np.tile(np.linspace(-8, 8, 64, dtype=np.float32), 4)
_SEEN = np.repeat(np.arange(4, dtype=np.uint8), 64)
#: Combinations of a bit and its predictions: those of the last two contexts in full, the first without how often it was seen.
MEETINGS = 1 << 6 + 8 + 8 + 1


def normal(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; white space is ASCII."""
    return (text or "").encode().lower().split()


def joined(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of several texts, words one space apart and each text ended, and where each begins."""
    parts = [b" ".join(words) + b"\xff" for words in texts]
    starts = np.cumsum([0, *map(len, parts)])
    return np.frombuffer(b"".join(parts), np.uint8), starts[:-1]


@dataclass
class Code:
    """A prefix code for bytes: for each depth, which bytes reach it, from which inner node, and their bit there."""

    reach: list[bytes]
    nodes: list[bytes]
    bits: list[bytes]

    @classmethod
    def of(cls, counts: np.ndarray) -> Code:
        """The shortest code for these byte counts; bytes never seen have one too."""
        heap = [(int(c) + 1, b, (b,)) for b, c in enumerate(counts)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        for node in range(1, 256):
            (m, _, a), (n, _, b) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, side in ((0, a), (1, b)):
                for byte in side:
                    paths[byte].insert(0, (node, bit))
            heapq.heappush(heap, (m + n, 256 + node, a + b))
        depths = range(max(map(len, paths)))
        pick = lambda get: [bytes(get(p[d]) if d < len(p) else 0 for p in paths) for d in depths]
        return cls(pick(lambda step: 1), pick(lambda step: step[0]), pick(lambda step: step[1]))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, of which a text of up to ``size`` bytes takes the first."""
    return tuple(np.cumprod(np.full(size, base, np.uint32), dtype=np.uint32) for base in (_BASE, pow(int(_BASE), -1, 1 << 32)))


def _contexts(data: np.ndarray) -> list[np.ndarray]:
    """A hash of each context at each byte; no context reaches into the text before."""
    n, found = len(data), {}
    starts = np.append(0, np.flatnonzero(data[:-1] == END) + 1)
    h = np.full(n, 3, np.uint32)
    for back in range(1, max(ORDERS) + 1):
        before = np.full(n, END, np.uint8)
        before[back:] = data[:-back]
        for i in range(back):
            before[starts[starts + i < n] + i] = END
        h *= _BASE
        h += before
        if back in ORDERS:
            found[back] = h * _MIX
    # the word so far: a rolling hash of the bytes since the last space or end
    power, inverse = _powers(1 << n.bit_length())
    sums = np.zeros(n + 1, np.uint32)
    np.cumsum(data * power[:n], dtype=np.uint32, out=sums[1:])
    after = np.zeros(n, np.int64)
    breaks = np.flatnonzero((data[:-1] == 32) | (data[:-1] == END)) + 1
    after[breaks] = breaks
    after = np.maximum.accumulate(after)
    found[0] = ((sums[:n] - sums[after]) * inverse[after] + np.uint32(1)) * _MIX
    return [found[order] for order in ORDERS]


def _mapped(symbols: np.ndarray, table: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(symbols.tobytes().translate(table), kind)


def _events(data: np.ndarray, code: Code, bounds: np.ndarray):
    """For each depth of the code: the bits of the bytes that reach it, a slot per context, and where texts begin."""
    contexts, symbols = _contexts(data), data
    for reach, nodes, bits in zip(code.reach, code.nodes, code.bits):
        kept = _mapped(symbols, reach, bool)
        if not kept.all():
            bounds = np.concatenate(([0], np.cumsum(kept)))[bounds]
            places = np.flatnonzero(kept)
            symbols, contexts = symbols.take(places), [c.take(places) for c in contexts]
        if not len(symbols):
            return
        node = _mapped(symbols, nodes, np.uint8) * _NODE
        yield _mapped(symbols, bits, bool), [((c ^ node) * _MIX) >> _SHIFT for c in contexts], bounds


def count(data: np.ndarray, code: Code, into: np.ndarray) -> None:
    """Add the bits of some texts to the counts ``into[context, 2 * slot + bit]``."""
    one = into.dtype.type(1)
    for bits, slots, _ in _events(data, code, np.zeros(1, int)):
        for row, s in zip(into, slots):
            s *= np.uint32(2)
            s += bits
            np.add.at(row, s.astype(np.intp), one)  # numpy adds fastest with indices of its own kind


def _predictions(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds of a 1 and how well the context is known, in one byte."""
    seen = zeros + ones
    odds = np.log((ones + 0.4) / (zeros + 0.4))
    level = np.clip(np.rint((odds + 8) * (63 / 16)), 0, 63).astype(np.uint8)
    return level | (np.searchsorted([1, 4, 32], seen, side="right").astype(np.uint8) << 6)


def without_one(counts: np.ndarray) -> np.ndarray:
    """The prediction for each counted bit, ``[context, 2 * slot + bit]``, once that bit is taken out of the counts.

    Weights are fitted to these, so contexts seen only here earn no trust.
    """
    left = np.empty(counts.shape, np.uint8)
    for row, into in zip(counts, left):
        zeros, ones = row[0::2], row[1::2]
        into[0::2] = _predictions(np.maximum(zeros - 1, 0), ones)
        into[1::2] = _predictions(zeros, np.maximum(ones - 1, 0))
    return left


def meet(data: np.ndarray, code: Code, left: np.ndarray, into: np.ndarray) -> None:
    """Count in ``into`` the bits of some texts by their predictions ``left``; see ``MEETINGS``."""
    one = into.dtype.type(1)
    for bits, slots, _ in _events(data, code, np.zeros(1, int)):
        at = np.zeros(len(bits), np.uint32)
        for table, s, size in zip(left, slots, (6, 8, 8)):
            s *= np.uint32(2)
            s += bits
            at <<= np.uint32(size)
            at |= table.take(s, mode="clip") & np.uint8((1 << size) - 1)
        at *= np.uint32(2)
        at += bits
        np.add.at(into, at.astype(np.intp), one)


def _weights(odds: np.ndarray, bits: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Logistic regression of ``bits``, each seen ``n`` times, on the log-odds of each context, by Newton's method."""
    start = weights = np.full(odds.shape[1], 0.4)
    loss = lambda w: n @ np.logaddexp(0, odds @ w * (1 - 2 * bits)) + ((w - start) ** 2).sum() / 2
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(odds @ weights, -30, 30)))
        slope = odds.T @ (n * (bits - chance)) - (weights - start)
        step = np.linalg.solve((odds.T * (n * chance * (1 - chance))) @ odds + np.eye(len(weights)), slope)
        while np.abs(step).max() > 1e-4 and loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= 1e-4:
            break
    return weights


@dataclass
class Model:
    """Code, prediction tables and mixing weights; small enough to send to every worker."""

    code: Code
    tables: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, code: Code, counts: np.ndarray, met: np.ndarray) -> Model:
        """Tables from the bit counts of the training corpus, weights from how often its bits ``met`` each combination of predictions."""
        cells = np.flatnonzero(met)
        packed = [cells >> 17, cells >> 9 & 255, cells >> 1 & 255]
        odds, gate = np.stack([_LEVELS[p] for p in packed], axis=1).astype(float), _SEEN[packed[-1]] * 4 + _SEEN[packed[-2]]
        weights = [_weights(odds[gate == g], (cells & 1)[gate == g], met[cells[gate == g]]) for g in range(16)]
        return cls(code, np.stack([_predictions(row[0::2], row[1::2]) for row in counts]), np.array(weights, np.float32))

    @classmethod
    def learn(cls, code: Code, counts: np.ndarray, texts: list[np.ndarray]) -> Model:
        """The model of a training corpus at hand, as ``texts`` and their bit counts."""
        left, met = without_one(counts), np.zeros(MEETINGS, np.int64)
        for data in texts:
            meet(data, code, left, met)
        return cls.of(code, counts, met)

    def log10_words(self, texts: list[list[bytes]]) -> np.ndarray:
        """Log10 of the probability of each word together with the space or end after it; a text without words is one end."""
        data, _ = joined(texts)
        ends = np.flatnonzero((data == 32) | (data == END)) + 1
        total = np.zeros(len(ends))
        weighted = (self.weights.T[:, :, None] * _LEVELS).reshape(len(ORDERS), -1)  # by context, gate and level
        for bits, slots, bounds in _events(data, self.code, np.append(0, ends)):
            packed = [table.take(s, mode="clip") for table, s in zip(self.tables, slots)]
            gate = (packed[-1] & 0xC0).astype(np.uint16) * 16 + (packed[-2] & 0xC0).astype(np.uint16) * 4
            odds = weighted[0].take(gate + packed[0], mode="clip")
            for table, p in zip(weighted[1:], packed[1:]):
                odds += table.take(gate + p, mode="clip")
            odds *= np.float32(1) - np.float32(2) * bits
            np.exp(odds, out=odds)
            odds += np.float32(1)
            sums = np.zeros(len(odds) + 1)
            np.cumsum(np.log(odds, out=odds), dtype=np.float64, out=sums[1:])
            total += np.diff(sums[bounds])
        return -total / np.log(10)
