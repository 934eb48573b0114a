"""BPE encoding and decoding through a table of the corpus's distinct words.

Texts are dealt to blocks and cut into words at white space. The distinct words
of all blocks come together by word, where each is encoded once. Their ids
return to the blocks and are joined back by the positions of the words.
Decoding joins ids with their pieces. A block sends each of its words once,
however often its texts repeat it, in one packed list for each range of hashes.

This holds for tokenizers that drop white space, never merge across it and cut
words from punctuation, as word-level BPE does. The
vocabulary is read from a file of the ``tokenizers`` library.
"""

from __future__ import annotations

import copy
import json
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import read_table
from fleetlens.llm.storage import free_name, give_back_memory

VOCABULARY = "word_bpe_49k.json"
# Text cut into words at a time; the arrays take some thirty times as much.
CHARS_AT_ONCE = 4_000_000
ROWS_AT_ONCE = 500
# Text of a block; a longer document is a block of its own size.
BLOCK_BYTES = 16 << 20
# Distinct words after which a worker's table drops those that are not in use.
WORDS_KEPT = 1_000_000
# An apostrophe is none of them: it can begin an ending such as 's.
PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names. The driver reads it and sends it to
    the tasks, so executors need no such file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class WordTable:
    """Distinct words with their ids, filled as words appear.

    A word is parted from the punctuation at its end, and case is folded if the
    tokenizer folds it, so that ``Word,`` takes its ids from ``word`` and ``,``.
    A dictionary holds the words, so a look-up takes no longer as it grows."""

    _shared: dict[int, WordTable] = {}

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.folds_case = '"Lowercase"' in json.dumps(json.loads(vocabulary)["normalizer"])
        self.special = tuple(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.id_type = np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        self.words_kept = WORDS_KEPT
        self.parted = {c: c.isalnum() for c in map(chr, range(128))}
        self._fill({})

    @classmethod
    def of(cls, vocabulary: str) -> WordTable:
        """The table of this worker process, which outlives a task."""
        key = hash(vocabulary)
        if key not in cls._shared:
            cls._shared = {key: cls(vocabulary)}
        return cls._shared[key]

    def with_words(self, ids: dict[str, bytes]) -> WordTable:
        """This table with the given words in place of its own."""
        other = copy.copy(self)
        other._fill(ids)
        other.words_kept = float("inf")
        return other

    def _fill(self, ids: dict[str, bytes]) -> None:
        self.words, self.ids, self.ends = {}, np.zeros(0, "u4"), np.zeros(1, "i8")
        self._add(ids)

    def _add(self, ids: dict[str, bytes]) -> None:
        self.words.update(zip(ids, range(len(self.words), len(self.words) + len(ids)), strict=True))
        sizes = np.fromiter(map(len, ids.values()), "i8", len(ids)) // 4
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids.values()), "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _keep(self, words: list[str]) -> None:
        """Drop all words but these, which must be in the table."""
        self.ids, self.ends = _gather(self.ids, self.ends, np.fromiter(map(self.words.get, words), "i8", len(words)))
        self.words = dict(zip(words, range(len(words)), strict=True))

    def _is_parted(self, last: str) -> bool:
        """Whether the tokenizer cuts between this character and punctuation.
        Some letters turn into a letter and a mark, which joins what follows."""
        if last not in self.parted:
            text = self.tokenizer.normalizer.normalize_str(f"{last},")
            self.parted[last] = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[-1][0] == ","
        return self.parted[last]

    def _stems_and_ends(self, words: pa.StringArray) -> pa.StringArray:
        """Two strings for each word, which together are the word: its stem and
        the punctuation at its end. Either can be empty."""
        stems = pc.ascii_rtrim(words, PUNCTUATION)
        last = pc.utf8_slice_codeunits(stems, -1)
        joins = [c for c in last.unique().to_pylist() if c and not self._is_parted(c)]
        whole = pc.is_in(last, value_set=pa.array(joins, pa.string()))
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(words, token))
        # Both halves of a word lie side by side in its own bytes, so one more bound parts them.
        bounds = np.frombuffer(words.buffers()[1], "<i4")[words.offset :][: len(words) + 1]
        halves = np.empty(2 * len(words) + 1, "<i4")
        halves[::2] = bounds
        halves[1::2] = bounds[:-1] + pc.binary_length(pc.if_else(whole, words, stems)).to_numpy()
        parted = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(halves), words.buffers()[2])
        return pc.if_else(pc.ascii_is_alpha(parted), pc.ascii_lower(parted), parted) if self.folds_case else parted

    def distinct(self, texts: pa.ChunkedArray) -> set[str]:
        """The words that must be in the table to encode the texts."""
        found: set[str] = set()
        for part in _slices_of(texts):
            words = pc.ascii_split_whitespace(pa.array(part, pa.string())).flatten().unique()
            found.update(_strings(self._stems_and_ends(words).unique()))
        return found - {""}

    def encode_words(self, words: list[str]) -> list[bytes]:
        # Neither normaliser nor pre-tokenizer changes a word of a-z, so the model can have it at once.
        model, found, rest = self.tokenizer.model, {}, []
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():
                found[word] = array("I", [token.id for token in model.tokenize(word)]).tobytes()
            else:
                rest.append(word)
        for at in range(0, len(rest), 10_000):
            part = rest[at : at + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            found.update((word, array("I", e.ids).tobytes()) for word, e in zip(part, encoded, strict=True))
        return [found[word] for word in words]

    def look_up(self, words: list[str]) -> np.ndarray:
        """The place of each word in the table. What it lacks is encoded and added."""
        new = [word for word in words if word not in self.words]
        if new:
            if len(self.words) > self.words_kept:
                self._keep([word for word in words if word in self.words])
            self._add(dict(zip(new, self.encode_words(new), strict=True)))
        return np.fromiter(map(self.words.get, words), "i8", len(words))

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """The ids of each text, in order; none for null."""
        long: list[np.ndarray] = []
        for part, goes_on in _slices_with_ends(texts):
            found = list(self._encode(part))
            if goes_on or long:
                long += found
                if not goes_on:
                    yield np.concatenate(long)
                    long = []
            else:
                yield from found

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        distinct = words.flatten().dictionary_encode()
        halves = self._stems_and_ends(distinct.dictionary).dictionary_encode()
        places = self.look_up(_strings(halves.dictionary))
        joined, ends = _gather(self.ids, self.ends, places[halves.indices.to_numpy()])
        joined, ends = _gather(joined, ends[::2], distinct.indices.to_numpy())
        bounds = ends[words.offsets.to_numpy()]
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            yield joined[start:stop]


def _strings(values: pa.StringArray) -> list[str]:
    """As ``to_pylist``, in a tenth of the time."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _gather(values: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists of values, stored end to end, at the given places, stored likewise."""
    starts, sizes = ends[places], np.diff(ends)[places]
    to = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(starts - to[:-1], sizes) + np.arange(to[-1])], to


def _slices_with_ends(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[list[str], bool]]:
    """The texts in lists of limited size, null as empty. A longer text comes
    alone and in parts, each but the last marked as going on."""
    waiting: list[str] = []
    size = 0
    for text in texts:
        text = text.as_py() or ""
        if waiting and size + len(text) > CHARS_AT_ONCE:
            yield waiting, False
            waiting, size = [], 0
        if len(text) > CHARS_AT_ONCE:
            parts = list(_parts(text))
            yield from (([part], at < len(parts)) for at, part in enumerate(parts, start=1))
            continue
        waiting.append(text)
        size += len(text)
    if waiting:
        yield waiting, False


def _slices_of(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    return (part for part, _ in _slices_with_ends(texts))


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that end at white space."""
    start = 0
    while start < len(text):
        stop = start + CHARS_AT_ONCE
        while stop < len(text) and text[stop] not in " \t\n\v\f\r":
            stop += 1
        yield text[start:stop]
        start = stop


def _by_bucket(words: set[str], buckets: int) -> dict[int, list[str]]:
    """The words by ranges of a hash, each list in order."""
    dealt = defaultdict(list)
    for word in sorted(words):
        dealt[zlib.crc32(word.encode()) % buckets].append(word)
    return dealt


def _pack(words: list[bytes], id_type: np.dtype) -> tuple[bytes, bytes]:
    """The ids of all words, and bits that say where each word ends: a zero for
    each of its ids, then a one."""
    ends = np.cumsum([len(ids) // 4 for ids in words]) + np.arange(len(words))
    bits = np.zeros(ends[-1] + 1, bool)
    bits[ends] = True
    return np.frombuffer(b"".join(words), "<u4").astype(id_type).tobytes(), np.packbits(bits).tobytes()


def _unpack(ids: bytes, ends: bytes, id_type: np.dtype) -> list[bytes]:
    data = np.frombuffer(ids, id_type).astype("<u4").tobytes()
    at = np.flatnonzero(np.unpackbits(np.frombuffer(ends, "u1")))
    stops = (4 * (at - np.arange(len(at)))).tolist()
    return [data[start:stop] for start, stop in zip([0, *stops], stops, strict=False)]


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of a binary column of token ids: their pieces, joined by single
    spaces. An empty value has an empty text, null has null."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(vocabulary)
        for batch in batches:
            yield _in_slices(batch, pa.string(), lambda part: (_joined(v.as_buffer(), pieces) if v.is_valid else None for v in part))

    return texts(ids)


def _pieces(vocabulary: str) -> pa.Array:
    """The vocabulary's pieces by id, each with the space that joins it to the next."""
    content = json.loads(vocabulary)
    pieces = {i: piece for piece, i in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
    return pa.array([pieces.get(i, "") + " " for i in range(max(pieces) + 1)])


def _in_slices(batch: pa.Array, kind: pa.DataType, convert: Callable[[pa.Array], Iterable]) -> pa.Array:
    """Convert a batch in slices, so that few of its values are Python objects at a time."""
    parts = [pa.array(list(convert(batch.slice(at, ROWS_AT_ONCE))), kind) for at in range(0, len(batch), ROWS_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def _joined(ids: pa.Buffer, by_id: pa.Array) -> str:
    found = by_id.take(pa.array(np.frombuffer(ids, "<u4")))
    # A new string array holds its values end to end, so they need no joining.
    end = np.frombuffer(found.buffers()[1], "<i4")[len(found)]
    return found.buffers()[2][: max(0, end - 1)].to_pybytes().decode()


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, text_col: str = "text", ids_col: str = "token_ids",
                     decoded_col: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with one more column: the token ids of its texts, as unsigned
    32-bit little-endian numbers in a binary value, which is empty for null and
    empty texts. ``decoded_col`` takes the text decoded from them. Columns of
    these names are replaced. No row is dropped, repeated rows stay, and an
    empty table stays empty."""
    vocabulary = read_vocabulary(vocabulary_path)
    added = [(ids_col, "binary")] + ([(decoded_col, "string")] if decoded_col else [])
    kept = docs.drop(*(name for name, _ in added if name != text_col))
    same = [name for name in kept.columns if name not in dict(added)]
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // block_bytes + 1
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks)
    hashed = [name for name, kind in kept.dtypes if "map<" not in kind and "variant" not in kind]
    block = free_name(kept, "block")
    # Both steps group this frame by block, so Spark moves the texts once and reuses that exchange.
    dealt = kept.withColumn(block, F.pmod(F.xxhash64(*hashed), F.lit(blocks))).groupBy(block)

    def distinct_words(rows: pa.Table) -> pa.Table:
        give_back_memory()
        asked = _by_bucket(WordTable.of(vocabulary).distinct(rows.column(text_col)), buckets)
        # Distinct words have little in common that the shuffle's own compression could find.
        lists = [zlib.compress(" ".join(words).encode(), 1) for words in asked.values()]
        return pa.table({"block": pa.repeat(rows.column(block)[0], len(asked)), "bucket": pa.array(asked, pa.int64()), "words": pa.array(lists, pa.binary())})

    def encode_once(asked: pa.Table) -> pa.Table:
        table = WordTable.of(vocabulary)
        lists = [zlib.decompress(words).decode().split(" ") for words in asked.column("words").to_pylist()]
        distinct = list(set().union(*lists))
        ids = dict(zip(distinct, table.encode_words(distinct), strict=True))
        packed = [_pack([ids[word] for word in words], table.id_type) for words in lists]
        return asked.select(["block", "bucket"]).append_column("ids", pa.array([i for i, _ in packed], pa.binary())).append_column("ends", pa.array([e for _, e in packed], pa.binary()))

    def join_by_position(rows: pa.Table, words: pa.Table) -> pa.Table:
        give_back_memory()  # what the block before has used
        table = WordTable.of(vocabulary)
        asked, known = _by_bucket(table.distinct(rows.column(text_col)), buckets), {}
        for bucket, ids, ends in zip(*(words.column(name).to_pylist() for name in ("bucket", "ids", "ends")), strict=True):
            known.update(zip(asked[bucket], _unpack(ids, ends, table.id_type), strict=True))
        table = table.with_words(known)
        ids = pa.array((found.tobytes() for found in table.encode(rows.column(text_col))), pa.binary())
        rows = rows.select(same).append_column(ids_col, ids)
        if decoded_col:
            pieces = _pieces(vocabulary)
            rows = rows.append_column(decoded_col, pa.array((_joined(v.as_buffer(), pieces) for v in ids), pa.string()))
        return rows

    words = dealt.applyInArrow(distinct_words, "block long, bucket long, words binary")
    encoded = words.groupBy("bucket").applyInArrow(encode_once, "block long, bucket long, ids binary, ends binary")
    schema = kept.select(*same).schema
    for name, kind in added:
        schema = schema.add(name, kind)
    return dealt.cogroup(encoded.groupBy("block")).applyInArrow(join_by_position, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents``: the number of its tokens, and digests of
    its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, decoded_col="text").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
