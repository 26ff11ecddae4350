"""Pack tokenized documents into as few sequences of fixed length as possible.

Each document is turned into token ids that end with an end mark. Only documents
longer than a sequence are cut. The pieces are packed by best-two-fit: a sequence
is filled greedily with the longest pieces that fit; then its shortest piece is
taken out again if two waiting pieces fill the wider gap more tightly.

Packing needs lengths only. Pieces are dealt at random into groups that are packed
on their own; a group is large, so that its last, half-empty sequences hardly
count, yet bounded, so that any number of tasks share the work.

Texts are tokenized word by word: each distinct word is encoded once in a task
and then looked up by its hash. Punctuation after a letter or digit counts
as a word of its own, which halves the number of distinct words.

Defined results: a null or empty text is the end mark alone; rows that repeat an id
are packed as documents of their own; a null id is kept; an empty table gives no
sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabprep.llm.text_hashes import PUNCTUATION, SPACE, range_hashes, string_bytes, word_bounds
from tabprep.sources.storage import checkpoint_table

SEQUENCE = 4096
END_ID = 1
# Tokens in a packing group: sequences by the thousand, and a few MB in a task.
GROUP_TOKENS = SEQUENCE * 2000
# Distinct words that a task remembers at most; beyond that it starts anew.
WORDS_KEPT = 1_000_000
# Words that are encoded at once.
WORDS_ENCODED = 5000
# Text that is tokenized at once.
TEXT_BYTES = 4 << 20


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_bounds``, with a cut before each ASCII punctuation that follows an ASCII letter or digit."""
    starts, ends, first = word_bounds(data, offsets)
    plain = ~PUNCTUATION & (np.arange(256) < 128)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = plain[data[:-1]] & (PUNCTUATION & ~SPACE)[data[1:]]
    cut[offsets] = False
    cuts = np.flatnonzero(cut)
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        first = np.searchsorted(starts, offsets)
    return starts, ends, first


@lru_cache(maxsize=1)
def _loaded(path: str) -> Tokenizer:
    """The tokenizer of a file, which a worker reads only once."""
    return Tokenizer.from_file(path)


class WordTokenizer:
    """Token ids of many texts.

    It is for tokenizers that ignore case and join no token across white space, nor
    from a letter or digit to punctuation after it.
    """

    def __init__(self, path: str):
        self.tokenizer = _loaded(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)  # hashes in order
        self.place = np.empty(0, dtype=np.int64)  # where the word's ids start
        self.size = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has."""
        ids, size = [np.empty(0, dtype=np.uint32)], [np.empty(0, dtype=np.int64)]
        for low in range(0, len(words), WORDS_ENCODED):
            part = words[low : low + WORDS_ENCODED]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, dtype=np.uint32))
            size.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(size)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.known) + len(hashes) > WORDS_KEPT:
            self._forget()
        flat, size = self.encoded(words)
        place = len(self.ids) + np.cumsum(size) - size
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, place)
        self.size, self.ids = np.insert(self.size, at, size), np.concatenate([self.ids, flat])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's start (one more at the end)."""
        starts, ends, first = _units(data, offsets)
        hashes = range_hashes(data, starts, ends)
        distinct, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), dtype=bool)
        if len(self.known) + new.sum() > WORDS_KEPT:
            self._forget()
            new[:] = True
        if new.any():
            raw = data.tobytes()
            self._learn(
                distinct[new],
                [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[one[new]], ends[one[new]], strict=True)],
            )
        at = np.searchsorted(self.known, distinct)[which]
        size = self.size[at]
        until = np.concatenate([[0], np.cumsum(size)])
        index = np.arange(until[-1]) + np.repeat(self.place[at] - until[:-1], size)
        return self.ids[index], until[first]


def _marked(data: np.ndarray, offsets: np.ndarray) -> set[int]:
    """Texts with the mark that starts special tokens: those are case-sensitive, so their texts are encoded whole."""
    at = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    return set((np.searchsorted(offsets, at, side="right") - 1).tolist())


_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(
    batches: Iterator[pa.RecordBatch], path: str, most: int, end_id: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    encode = WordTokenizer(path)
    for batch in batches:
        data, offsets = string_bytes(batch["text"])
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + TEXT_BYTES, side="right")) - 1)
            part, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            ids, first = encode(part, bounds)
            each = [ids[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            for i in _marked(part, bounds):
                whole = encode.tokenizer.encode(batch["text"][low + i].as_py(), add_special_tokens=False)
                each[i] = np.array(whole.ids, dtype=np.uint32)
            rows = []
            for doc, own in zip(batch["doc_id"][low:high].to_pylist(), each, strict=True):
                own = np.append(own, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), most)):
                    cut = own[start : start + most].tobytes()
                    rows.append((doc, piece, start, len(cut) // 4, zlib.crc32(cut), cut if with_ids else None))
            columns = list(zip(*rows, strict=True))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays[: 5 + with_ids], names=list(names[: 5 + with_ids]))
            low = high


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    most: int = SEQUENCE,
    end_id: int = END_ID,
    with_ids: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pieces of at most ``most`` tokens: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids.

    The ids are unsigned little-endian 32-bit numbers. ``tokenizer`` is the path
    of a tokenizer file that every executor can read.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(
        lambda batches: _pieces(batches, tokenizer, most, end_id, with_ids), _PIECE + ", ids binary" * with_ids
    )


class _Waiting:
    """Numbers of waiting pieces by length."""

    def __init__(self, lengths: np.ndarray, most: int):
        self.count = np.bincount(lengths, minlength=most + 1)
        self.index = np.arange(most + 1)
        self.longest = np.maximum.accumulate(np.where(self.count > 0, self.index, 0))

    def add(self, length: int, n: int) -> None:
        before, self.count[length] = self.count[length], self.count[length] + n
        if (before > 0) != (self.count[length] > 0):
            # Up to the next length that waits, the longest fitting one has changed.
            new = length if n > 0 else self.longest[length - 1]
            later = self.longest[length:]
            stop = int(np.searchsorted(later, length, side="right"))
            later[:stop] = new

    def two(self, gap: int) -> tuple[int, int]:
        """The two waiting pieces that together fill most of the gap; (0, 0) if no two fit."""
        first = self.index[1 : gap // 2 + 1]
        first = first[self.count[first] > 0]
        if not len(first):
            return 0, 0
        second = self.longest[gap - first]
        # A length can be its own partner only if it waits twice.
        alone = (second == first) & (self.count[first] < 2)
        total = np.where(alone, 0, first + second)
        best = int(np.argmax(total))
        return (int(first[best]), int(second[best])) if total[best] else (0, 0)


def best_two_fit(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Lengths of the pieces in each sequence."""
    waiting, left, out = _Waiting(lengths, most), len(lengths), []
    while left:
        gap, own = most, []
        while gap and (length := int(waiting.longest[gap])):
            own.append(length)
            waiting.add(length, -1)
            gap -= length
        if gap and len(own) > 1:
            shortest = own[-1]
            a, b = waiting.two(gap + shortest)
            if a + b > shortest:
                own[-1:] = [b, a]
                waiting.add(a, -1)
                waiting.add(b, -1)
                waiting.add(shortest, 1)
        left -= len(own)
        out.append(own)
    return out


def _packed(pieces: pd.DataFrame, group: int, most: int) -> pd.DataFrame:
    """Give pieces of the planned lengths to the sequences."""
    plan = best_two_fit(pieces["length"].to_numpy(), most)
    sequence = np.repeat(np.arange(len(plan)), [len(s) for s in plan])
    length = np.concatenate([np.array(s) for s in plan])
    offset = np.cumsum(length) - length
    offset -= np.repeat(offset[np.flatnonzero(np.diff(sequence, prepend=-1))], [len(s) for s in plan])
    order = np.lexsort((sequence, length))
    pieces = pieces.sort_values(["length", "doc_id", "piece"], kind="stable")
    return pieces.assign(sequence_id=(np.int64(group) << 32) + sequence[order], offset=offset[order])


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset. It is read twice and should be a written table."""
    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    groups = max(1, total // group_tokens)
    # Copies of a row go different ways, so that a text of very many documents spreads over all groups.
    dealt = pieces.withColumn("group", F.floor(F.rand(0) * groups).cast("int"))
    names = pieces.columns

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _packed(rows, key[0], most)[[*names, "sequence_id", "offset"]]

    schema = ", ".join(f"{n} {kind}" for n, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = False, **columns: str) -> DataFrame:
    """Where each piece of each document lies: its sequence_id and the offset there, gapless from 0."""
    return pack_pieces(checkpoint_table(token_pieces(docs, tokenizer, with_ids=with_ids, **columns), "token-pieces"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
