"""Words of texts as arrays, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text cut into words at a time; the arrays take some ten times as much. A
# longer text is cut alone.
SLICE_BYTES = 4 << 20
SPACE, BREAK = 0x20, 0x0A


class Words(NamedTuple):
    """The words of some texts, in order."""

    data: np.ndarray  # the bytes of all words, A-Z in lower case, each word with one space behind it
    at: np.ndarray  # where each word begins in ``data``, then the length of ``data``
    text: np.ndarray  # the number of the word's text
    piece: np.ndarray  # equal for words of one text without a break between them
    starts: np.ndarray  # the word's first byte in its text
    stops: np.ndarray  # the byte behind its last one


class WordCutter:
    """Cuts UTF-8 texts at the given ASCII characters. Breaks also separate
    pieces of text; spaces only separate words."""

    def __init__(self, spaces: str, breaks: str = ""):
        self.table = bytearray(range(256)).lower()
        for character in spaces:
            self.table[ord(character)] = SPACE
        for character in breaks:
            self.table[ord(character)] = BREAK

    def cut(self, texts: list[bytes]) -> Words:
        joined = b"\n".join([*texts, b""]).translate(self.table)
        sizes = np.fromiter((len(text) + 1 for text in texts), "i8", len(texts))
        ends = np.cumsum(sizes)
        raw = np.frombuffer(joined, "u1")
        inside = (raw != SPACE) & (raw != BREAK)
        inside[ends - 1] = False
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, stops = edges[::2], edges[1::2]
        inside[stops] = True
        data, at = raw[inside], np.concatenate([[0], np.cumsum(stops - starts + 1)])
        data[at[1:] - 1] = SPACE
        text = np.searchsorted(ends, starts, side="right")
        breaks = raw == BREAK
        breaks[ends - 1] = True
        piece = np.cumsum(breaks, dtype="i4")[starts]
        begins = (ends - sizes)[text]
        return Words(data, at, text, piece, starts - begins, stops - begins)


def in_slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8, null as empty, in lists of about ``size`` bytes."""
    waiting, held = [], 0
    for text in texts.cast(pa.binary()):
        waiting.append(text.as_py() or b"")
        held += len(waiting[-1])
        if held >= size:
            yield waiting
            waiting, held = [], 0
    if waiting:
        yield waiting
