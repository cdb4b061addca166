"""Finding known passages in texts, verbatim or slightly edited, in one pass.

A passage of m characters that occurs with at most k edits still shares at least
m - q + 1 - k * q of its q-grams with the text (the q-gram lemma), and all of them lie
on neighbouring diagonals (position in the text minus position in the passage). So
shared q-grams are counted in overlapping bands of diagonals, and only bands that
reach the bound are aligned. Passages shorter than q characters have no q-gram and are
looked up whole.

A run of one blank or sign counts as a single one, so that indentation and drawn lines
look alike nowhere. Q-grams found in many passages say little but cost much: where enough
others remain, only those are counted. With r of them, at least r - k * q stay shared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np

Q = 10

# Edits allowed per character of a passage.
EDIT_RATE = 0.08

# Texts are searched in stretches of about this many characters.
_STRETCH = 1 << 17

# Q-grams that occur more often than this in the passages are common.
_COMMON = 16

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 21

# One edit outweighs any start position when both are packed into one number.
_EDIT = 1 << 40

_FOLDED = np.arange(128, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[9:14] = 32
_SIGN = np.array([not chr(code).isalnum() for code in range(128)])


def characters(text: str) -> np.ndarray:
    """Code points, with A-Z in lower case and any ASCII white space as a blank.

    Offsets stay those of the text.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where(codes < 128, _FOLDED[codes & 127], codes)


def single(codes: np.ndarray) -> np.ndarray:
    """Positions of the characters that remain when ASCII signs and blanks repeated in a row
    count once."""
    again = (codes[1:] == codes[:-1]) & (codes[1:] < 128) & _SIGN[codes[1:] & 127]
    return np.flatnonzero(np.append(True, ~again)[: len(codes)])


def _qgrams(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """A hash of the q characters from each position on.

    It is the polynomial of the characters modulo 2^64, joined from the hashes of
    1, 2, 4, ... characters.
    """
    count = len(codes) - q + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    piece, width = codes.astype(np.uint64), 1
    joined, length = np.zeros(len(codes) + 1, np.uint64), 0
    while True:
        if q & width:
            rest = joined[width:]
            joined = piece[: len(rest)] * _power(length) + rest[: len(piece)]
            length += width
        if 2 * width > q:
            return joined[:count] * _FACTOR
        piece = piece[:-width] * _power(width) + piece[width:]
        width *= 2


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_FACTOR), exponent, 1 << 64))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


@dataclass(frozen=True)
class Match:
    """Where a passage lies in a text (end exclusive), and how many edits apart."""

    passage: int
    start: int
    end: int
    edits: int


class PassageIndex:
    """The q-grams of a set of passages, ready to search texts for them.

    Passages shorter than ``Q`` characters are found verbatim only, also within words. A run
    of one sign or blank matches a run of any length.
    """

    def __init__(self, passages: Iterable[str]):
        folded = [characters(p) for p in passages]
        self.passages = [codes[single(codes)] for codes in folded]
        length = np.array([len(p) for p in self.passages], dtype=np.int64)
        self.budget = np.clip((length - Q) // Q, 0, (length * EDIT_RATE).astype(np.int64))
        grams = [_qgrams(p) for p in self.passages]
        found = np.concatenate([*grams, np.empty(0, np.uint64)])
        counts = np.array([len(g) for g in grams], np.int64)
        owner = np.repeat(np.arange(len(grams)), counts)
        offset = np.concatenate([*(np.arange(n) for n in counts), np.empty(0, np.int64)])
        _, same, occurrences = np.unique(found, return_inverse=True, return_counts=True)
        rare = occurrences[same] <= _COMMON
        enough = np.bincount(owner[rare], minlength=len(grams)) - self.budget * Q
        counted = rare | (enough < 1)[owner]
        self.needed = np.where(enough < 1, np.maximum(counts - self.budget * Q, 1), enough)
        order = np.flatnonzero(counted)[np.argsort(found[counted], kind="stable")]
        self.grams, self.owner, self.offset = found[order], owner[order], offset[order]
        self.slots = np.zeros(1 << _SLOT_BITS, bool)
        self.slots[_slot(self.grams)] = True
        # Short passages by length and hash.
        self.short: dict[int, dict[int, list[int]]] = {}
        for p, codes in enumerate(self.passages):
            if 0 < len(codes) < Q:
                same_length = self.short.setdefault(len(codes), {})
                same_length.setdefault(int(_qgrams(codes, len(codes))[0]), []).append(p)

    def search(self, texts: Iterable[str | None]) -> Iterator[tuple[int, list[Match]]]:
        """The closest match of every passage in each text that has any, with the
        text's number."""
        stretch: list[np.ndarray] = []
        places: list[np.ndarray] = []
        first = size = 0

        def found() -> Iterator[tuple[int, list[Match]]]:
            for at, matches in self._search_stretch(stretch):
                place = places[at]
                yield (
                    first + at,
                    [replace(m, start=int(place[m.start]), end=int(place[m.end])) for m in matches],
                )

        for number, text in enumerate(texts):
            codes = characters(text or "")
            kept = single(codes)
            stretch.append(codes[kept])
            places.append(np.append(kept, len(codes)))
            size += len(codes)
            if size >= _STRETCH:
                yield from found()
                first, size, stretch, places = number + 1, 0, [], []
        yield from found()

    def _shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage and diagonal of every q-gram that the characters share with one."""
        owners, diagonals = [], []
        for start in range(0, len(codes), _STRETCH):
            grams = _qgrams(codes[start : start + _STRETCH + Q - 1])
            at = np.flatnonzero(self.slots.take(_slot(grams), mode="clip"))
            low = np.searchsorted(self.grams, grams[at], "left")
            count = np.searchsorted(self.grams, grams[at], "right") - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            owners.append(self.owner[entry])
            diagonals.append(np.repeat(at + start, count) - self.offset[entry])
        return np.concatenate(owners), np.concatenate(diagonals)

    def _short_matches(self, codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text number, passage and position of each short passage's first occurrence in
        every text; the texts are joined in ``codes`` and end at ``ends``."""
        for length, passages in self.short.items():
            grams = _qgrams(codes, length)
            at = np.flatnonzero(np.isin(grams, np.array(list(passages), np.uint64)))
            number = np.searchsorted(ends, at, "right")
            whole = at + length <= ends[number]
            at, number = at[whole], number[whole]
            pairs = np.stack([number.astype(np.uint64), grams[at]], axis=1)
            for i in np.unique(pairs, axis=0, return_index=True)[1]:
                for p in passages[int(grams[at[i]])]:
                    yield int(number[i]), p, int(at[i])

    def _search_stretch(self, texts: list[np.ndarray]) -> Iterator[tuple[int, list[Match]]]:
        if not self.passages or not any(len(t) for t in texts):
            return
        codes = np.concatenate(texts)
        ends = np.cumsum([len(t) for t in texts])
        owner, diagonal = self._shared(codes)
        width = self.budget[owner] + 1
        band = diagonal // width
        # Bands start at -1 - len(passage) at least, so they are shifted to be positive.
        shift = 1 << 39
        keys, counts = np.unique(
            (np.tile(owner, 2) << 40) + np.concatenate([band, band - 1]) + shift, return_counts=True
        )
        keys = keys[counts >= self.needed[keys >> 40]]
        best: dict[int, dict[int, Match]] = {}
        for p, b in zip(keys >> 40, (keys & ((1 << 40) - 1)) - shift, strict=True):
            # The band may touch two texts; the passage lies in the one at its middle.
            low, high = b * (self.budget[p] + 1), (b + 2) * (self.budget[p] + 1)
            middle = (low + high + len(self.passages[p])) // 2
            number = int(np.searchsorted(ends, middle, "right"))
            if number == len(texts):
                continue
            begin = ends[number] - len(texts[number])
            match = self._align(int(p), texts[number], int(low - begin), int(high - begin))
            known = best.setdefault(number, {}).get(int(p))
            if match and (known is None or match.edits < known.edits):
                best[number][int(p)] = match
        for number, p, at in self._short_matches(codes, ends):
            start = at - int(ends[number]) + len(texts[number])
            best.setdefault(number, {})[p] = Match(p, start, start + len(self.passages[p]), 0)
        for number in sorted(best):
            if best[number]:
                yield number, list(best[number].values())

    def _align(self, p: int, text: np.ndarray, low: int, high: int) -> Match | None:
        """The best alignment of passage ``p`` that stays on diagonals near ``low`` to
        ``high``, if it is within the edit budget."""
        passage, budget = self.passages[p], int(self.budget[p])
        low, high = low - budget, high + budget
        outside = np.iinfo(np.uint32).max
        region = np.full(len(passage) + high - low, outside, np.uint32)
        a, b = max(low, 0), min(low + len(region), len(text))
        if a >= b:
            return None
        region[a - low : b - low] = text[a:b]
        starts = np.arange(high - low, dtype=np.int64)
        probes = np.linspace(0, len(passage) - 1, 8, dtype=np.int64)
        alike = (region[starts[:, None] + probes] == passage[probes]).all(axis=1)
        for start in np.flatnonzero(alike).tolist():
            if np.array_equal(region[start : start + len(passage)], passage):
                return Match(p, low + start, low + start + len(passage), 0)
        cost = starts.copy()
        steps = starts * _EDIT
        for i, character in enumerate(passage):
            row = cost + (region[i : i + len(cost)] != character) * _EDIT
            np.minimum(row[:-1], cost[1:] + _EDIT, out=row[:-1])
            cost = np.minimum.accumulate(row - steps) + steps
            if i % 16 == 0 and cost.min() >= (budget + 1) * _EDIT:
                return None
        last = int(cost.argmin())
        edits, start = divmod(int(cost[last]), _EDIT)
        if edits > budget:
            return None
        return Match(p, low + start, low + len(passage) + last, edits)
