"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over a few bytes decides where a text is cut, so the cuts follow
the content: an insertion moves them along and changes only the pieces that it
touches. Each piece gives one character of the signature. The block size, the
mean distance of two possible cuts and the least length of a piece, grows with
the text, and a signature for twice the block size is kept too, so that texts of
different lengths stay comparable. The least length keeps a repetitive part,
which can have a possible cut every few bytes, from outweighing the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import free_name

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WINDOW = 7
SMALLEST_BLOCK = 3
# A signature has at least half as many pieces if the text allows; repetitive
# texts can have many more.
LENGTH = 64
# Most characters of a signature.
LONGEST = 1 << 14
# Signatures without a common run of this many pieces are unrelated: single
# pieces of unrelated texts are often equal by chance.
COMMON_RUN = 4
BYTES_AT_ONCE = 1 << 20
FACTORS = np.array([pow(0x9E3779B1, n, 2**32) for n in range(WINDOW)], "u4")


def _cuts(data: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``block`` can end, and which ends hold for twice the block."""
    ends, doubled = [], []
    for at in range(0, len(data) - WINDOW + 1, BYTES_AT_ONCE):
        part = data[at : at + BYTES_AT_ONCE + WINDOW - 1].astype("u4")
        size = len(part) - WINDOW + 1
        rolling = part[:size] * FACTORS[0]
        for n in range(1, WINDOW):
            rolling += part[n : n + size] * FACTORS[n]
        rolling ^= rolling >> np.uint32(15)
        found = np.flatnonzero(rolling % np.uint32(block) == block - 1)
        ends.append(found + at + WINDOW)
        doubled.append(rolling[found] % np.uint32(2 * block) == 2 * block - 1)
    return np.concatenate([*ends, np.empty(0, "i8")]).astype("i8"), np.concatenate([*doubled, np.empty(0, bool)]).astype(bool)


def _apart(ends: np.ndarray, least: int) -> np.ndarray:
    """The ends without those that would close a piece of under ``least`` bytes."""
    kept, last = [], 0
    for end in ends.tolist():
        if end - last >= least:
            kept.append(end)
            last = end
    return np.array(kept, "i8")


def _signature(data: bytes, ends: np.ndarray) -> str:
    """One character for each piece. With more than ``LONGEST`` pieces, each
    character covers 2, 4, 8 or more neighbours, so that all parts of the text
    count alike."""
    together = 1
    while len(ends) >= LONGEST * together:
        together *= 2
    bounds = [0, *ends[together - 1 :: together].tolist(), len(data)]
    return "".join(ALPHABET[xxhash.xxh3_64_intdigest(data[i:j]) & 63] for i, j in zip(bounds, bounds[1:], strict=False) if j > i)


def fingerprint(text: str | None) -> str:
    """``<block size>:<signature>:<signature for twice the block size>``. Null
    counts as the empty text, whose signatures are empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    view = np.frombuffer(data, "u1")
    block = SMALLEST_BLOCK
    while block * LENGTH < len(data):
        block *= 2
    ends, doubled = _cuts(view, block)
    while len(own := _apart(ends, block)) < LENGTH // 2 and block > SMALLEST_BLOCK:
        block //= 2
        ends, doubled = _cuts(view, block)
    return f"{block}:{_signature(data, own)}:{_signature(data, _apart(ends[doubled], 2 * block))}"


def _edit_likeness(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) as a share of both
    lengths; 0 without a common run. Bits of ``row`` hold a row of the table."""
    if not a or not b:
        return 0.0
    run = min(COMMON_RUN, len(a), len(b))
    runs = {a[n : n + run] for n in range(len(a) - run + 1)}
    if not any(b[n : n + run] in runs for n in range(len(b) - run + 1)):
        return 0.0
    places: dict[str, int] = {}
    for n, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << n
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        match = row & places.get(c, 0)
        row = (row + match | row - match) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness_of(a: str, b: str) -> float:
    """From 0 (unrelated, or block sizes too far apart) to 1 (equal fingerprints)."""
    if a == b:
        return 1.0
    (block_a, *own_a), (block_b, *own_b) = a.split(":"), b.split(":")
    sizes_a, sizes_b = ({int(x) * (n + 1): s for n, s in enumerate(y)} for x, y in ((block_a, own_a), (block_b, own_b)))
    return max((_edit_likeness(sizes_a[size], sizes_b[size]) for size in sizes_a.keys() & sizes_b.keys()), default=0.0)


def piecewise_hash(text: Column) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("string")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t) for t in batch], dtype=object)

    return of(text)


def compare_versions(texts: DataFrame, text_col: str = "text", others: tuple[str, ...] = ("edited_text",)) -> DataFrame:
    """Add ``fingerprint`` of ``text_col`` and, for each other text column
    ``x``, ``x_fingerprint`` and ``x_likeness`` to the first one.

    Null counts as the empty text. No row is dropped; an empty table stays
    empty, and columns of these names are replaced."""
    fields = ["fingerprint", *(f"{x}_fingerprint" for x in others), *(f"{x}_likeness" for x in others)]

    # One function for all columns: each one more would start more Python workers.
    @F.pandas_udf(", ".join(f"`{f}` {'double' if f.endswith('_likeness') else 'string'}" for f in fields))
    def compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            own, *rest = ([fingerprint(t) for t in column] for column in columns)
            alike = ([likeness_of(a, b) for a, b in zip(own, other, strict=True)] for other in rest)
            yield pd.DataFrame(dict(zip(fields, [own, *rest, *alike], strict=True)))

    found = free_name(texts, "compared")
    return texts.withColumn(found, compare(text_col, *others)).withColumns({f: F.col(found)[f] for f in fields}).drop(found)
