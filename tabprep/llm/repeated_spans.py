"""Remove passages that occur more than once anywhere in a corpus, byte by byte.

Every window of ``least`` bytes that starts at two places or more is a repeat, and all
bytes it covers go. Suffix arrays find the repeats, yet no array spans the corpus:

1. Each window has an anchor: of the short strings in it, the one with the smallest
   hash. Equal windows have equal anchors, so an anchor that occurs once rules out
   repeats around it. That leaves small regions of few documents.
2. Regions are dealt to shards by their anchors, so equal windows come together. Each
   shard gets a suffix array by Larsson-Sadakane refinement, and the lengths of the
   common prefixes of neighbours by Kasai's rule.
3. An anchor with somewhat more text than a shard holds is spread over several; their
   arrays are merged by binary search of the windows of one in those of another.
4. An anchor with so many regions that no few shards hold them, such as a footer of
   most documents, brings its windows together by their own hashes instead. Those
   go to all tasks, and of equal windows each block of texts sends one.

Documents with equal texts are one throughout: all their bytes repeat.

Defined results: a null text is an empty one; texts shorter than a window keep all
bytes; rows that repeat an id, with equal texts or not, are documents of their own;
matches never span two documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.postings import BUCKETS, PACKED, pack, runs, text_blocks, unpack
from tabprep.llm.text_hashes import window_hashes
from tabprep.sources.storage import checkpoint_table

LEAST = 200
# Bytes of an anchor: long enough to be rare by chance, short enough to leave few anchors.
ANCHOR = 50
# Bytes of regions in a suffix array; a task holds about 80 bytes for each of them.
SHARD_BYTES = 1 << 20
# Spans that a task collects before it hands them on.
SPANS = 100_000


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest value of each run of ``width``, by doubling the width that is covered."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[: len(values) - step], values[step:])
        have += step
    return values


def anchors(text: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's short strings, and the smallest of each window."""
    hashes = window_hashes(text, ANCHOR)
    width = least - ANCHOR + 1
    return hashes, _sliding(np.minimum, hashes, width) if len(hashes) >= width else hashes[:0]


def anchor_places(hashes: np.ndarray, smallest: np.ndarray) -> np.ndarray:
    """Every place where a string starts that has the smallest hash of a window around it."""
    width = len(hashes) - len(smallest) + 1
    if not len(smallest):
        return np.empty(0, np.int64)
    edge = np.zeros(width - 1, dtype=np.uint64)
    return np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, smallest, edge]), width) == hashes)


def _anchor_postings(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        found = {}
        for key, a, b in zip(rows["key"].to_pylist(), offsets[:-1], offsets[1:], strict=True):
            if b - a >= least and key not in found:
                hashes, smallest = anchors(data[a:b], least)
                places = anchor_places(hashes, smallest)
                found[key] = hashes[places], places
        owners = np.repeat(np.fromiter(found, np.int64, len(found)), [len(h) for h, _ in found.values()])
        keys = np.concatenate([*(h for h, _ in found.values()), np.empty(0, np.uint64)])
        places = np.concatenate([*(p for _, p in found.values()), np.empty(0, np.int64)])
        yield pack(keys, owners, places)


def _repeated_anchors(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Owner and place of each anchor that occurs elsewhere too, and whether it has more than ``most`` places."""
    keys, owners, places = unpack(batches)
    order = np.lexsort((places, owners, keys))
    keys, owners, places = keys[order], owners[order], places[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]) | (places[1:] != places[:-1])
    keys, owners, places = keys[new], owners[new], places[new]
    _, length = runs(keys)
    often = np.repeat(length, length)
    again = often > 1
    yield pa.RecordBatch.from_pydict(
        {"key": owners[again], "place": places[again].astype(np.int32), "common": often[again] > most}
    )


_REGIONS = "key long, start long, windows int, anchor long, again boolean, region binary"
_REGION_SCHEMA = pa.schema(
    [
        ("key", pa.int64()),
        ("start", pa.int64()),
        ("windows", pa.int32()),
        ("anchor", pa.int64()),
        ("again", pa.bool_()),
        ("region", pa.binary()),
    ]
)


def _repeated_windows(
    hashes: np.ndarray, keys: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The index of one window of each hash; key, start and number of successive windows that occur more than once."""
    order = np.argsort(hashes, kind="stable")
    begin, length = runs(hashes[order])
    again = order[np.repeat(length, length) > 1]
    again = again[np.lexsort((starts[again], keys[again]))]
    key, start = keys[again], starts[again]
    new = np.ones(len(again), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)
    cuts = np.flatnonzero(new)
    number = np.diff(np.append(cuts, len(again)))
    return order[begin], list(zip(key[cuts].tolist(), start[cuts].tolist(), number.tolist(), strict=True))


def _window_rows(found: list[tuple[np.ndarray, int, np.ndarray]]) -> Iterator[dict]:
    """Rows for the windows around common anchors, given as hashes, key and starts: packed by hash, without ``windows``."""
    hashes = np.concatenate([h for h, _, _ in found])
    keys = np.repeat(np.array([k for _, k, _ in found], dtype=np.int64), [len(h) for h, _, _ in found])
    starts = np.concatenate([s for _, _, s in found]).astype(np.int32)
    one, known = _repeated_windows(hashes, keys, starts)
    for key, start, number in known:
        yield {"key": key, "start": start, "windows": number, "anchor": key ^ start, "again": True, "region": None}
    bucket = (hashes[one] % np.uint64(BUCKETS)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    begin, length = runs(bucket[order])
    for a, n in zip(begin.tolist(), length.tolist(), strict=True):
        at = one[order[a : a + n]]
        packed = hashes[at].tobytes() + keys[at].tobytes() + starts[at].tobytes()
        yield {"key": 0, "start": 0, "windows": 0, "anchor": int(bucket[order[a]]), "again": False, "region": packed}


def _unpacked_windows(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, keys and starts from several packed rows."""
    columns: tuple[list, ...] = ([], [], [])
    for row in packed:
        n = len(row) // 20
        for out, kind, at in zip(columns, (np.uint64, np.int64, np.int32), (0, 8 * n, 16 * n), strict=True):
            out.append(np.frombuffer(row, kind, n, at))
    return tuple(np.concatenate(c) for c in columns)


def _regions(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The text around each repeated anchor, or the hashes of its windows if the anchor is common.

    Of equal ones in a block of texts one goes on; the others are repeats already.
    """
    for rows, data, offsets in text_blocks(batches):
        out: dict[tuple[int, bytes], dict] = {}
        known: list[dict] = []
        crowded: list[tuple[np.ndarray, int, np.ndarray]] = []
        for i, (key, places, common) in enumerate(zip(rows["key"].to_pylist(), rows["places"], rows["common"], strict=True)):
            text = data[offsets[i] : offsets[i + 1]]
            hashes, smallest = anchors(text, least)
            first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
            last = np.append(first[1:], len(smallest))
            wanted = np.isin(smallest[first], hashes[np.array(places.as_py(), dtype=np.int64)])
            if len(common):
                often = np.isin(smallest[first], hashes[np.array(common.as_py(), dtype=np.int64)])
                starts = np.flatnonzero(np.repeat(often, last - first))
                crowded.append((window_hashes(text, least)[starts], key, starts))
                wanted &= ~often
            raw, names = text.tobytes(), smallest[first[wanted]].view(np.int64)
            # Windows that follow each other and have one anchor make one region.
            for anchor, a, b in zip(names.tolist(), first[wanted].tolist(), last[wanted].tolist(), strict=True):
                region = raw[a : b + least - 1]
                row = {"key": key, "start": a, "windows": b - a, "anchor": anchor, "again": False, "region": region}
                one = out.setdefault((anchor, region), row)
                if one is not row:
                    one["again"] = True
                    known.append(row | {"anchor": key ^ a, "again": True, "region": None})
        windows = _window_rows(crowded) if crowded else ()
        yield pa.RecordBatch.from_pylist([*out.values(), *known, *windows], schema=_REGION_SCHEMA)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``depth`` bytes or more.

    A suffix's rank is the place of the first suffix that equals it so far. Each
    round sorts only groups of equal ones, by the rank of what follows, and doubles
    the number of bytes compared.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    value = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        value = (value << np.uint64(8)) | padded[i : i + n]
    order = np.argsort(value, kind="stable")
    ordered = value[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:n]
    head = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order], rank[n] = head, -1
    have = 8
    while have < depth:
        # Places in the order whose suffix isn't alone in its group.
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        suffix = order[open_]
        after = rank[np.minimum(suffix + have, n)]
        sort = np.lexsort((after, head[open_]))
        suffix, after, group = suffix[sort], after[sort], head[open_]
        order[open_] = suffix
        split = np.concatenate([[True], (after[1:] != after[:-1]) | (group[1:] != group[:-1])])
        new[open_] = split
        head[open_] = np.maximum.accumulate(np.where(split, open_, 0))
        rank[suffix] = head[open_]
        have *= 2
    return order


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b, up to ``most``."""
    length = np.zeros(len(a), dtype=np.int64)
    going = np.arange(len(a))
    padded = np.concatenate([text, np.zeros(1, np.uint8)])
    while len(going):
        x, y = a[going] + length[going], b[going] + length[going]
        equal = (np.maximum(x, y) < len(text)) & (length[going] < most)
        equal &= padded[np.minimum(x, len(text))] == padded[np.minimum(y, len(text))]
        going = going[equal]
        length[going] += 1
    return length


def common_prefixes(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For each suffix in order, whether it shares ``least`` bytes with the one before.

    By Kasai's rule, a suffix shares at most one byte less with its neighbour than
    the suffix one byte before it does, and exactly one less if the two bytes before
    them are equal. So only the others are compared, and one in ``least`` besides,
    which keeps every comparison short.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    previous = np.where((at > 0) & (before > 0), text[np.maximum(before, 1) - 1], 0)
    follows = (at > 0) & (before > 0) & (text[np.maximum(at, 1) - 1] == previous)
    # The rule needs the same neighbour, one byte on.
    follows[1:] &= before[1:] == before[:-1] + 1
    told = np.flatnonzero(~follows | (at % least == 0))
    length = np.zeros(len(told), dtype=np.int64)
    real = before[told] >= 0
    length[real] = _common(text, told[real], before[told[real]], 2 * least)
    last = np.maximum.accumulate(np.where(np.isin(at, told, assume_unique=True), at, 0))
    shared = np.zeros(n, dtype=np.int64)
    shared[told] = length
    return (shared[last] - (at - last) >= least)[order]


class _Shard:
    """Regions with a suffix array over all of them."""

    def __init__(self, rows: list[dict], least: int):
        self.rows, self.least = rows, least
        size = np.array([len(r["region"]) for r in rows])
        self.text = np.frombuffer(b"".join(r["region"] for r in rows), dtype=np.uint8)
        begin = np.cumsum(size) - size
        self.window = np.zeros(len(self.text), dtype=bool)
        self.again = np.zeros(len(self.text), dtype=bool)
        self.begin = begin
        for row, a in zip(rows, begin, strict=True):
            self.window[a : a + row["windows"]] = True
            self.again[a : a + row["windows"]] = row["again"]
        order = suffix_array(self.text, least)
        group = np.cumsum(~common_prefixes(self.text, order, least))
        real = self.window[order]
        self.order, group = order[real], group[real]
        # A window repeats if another one is in its group.
        same = group[1:] == group[:-1]
        self.again[self.order[1:][same]] = self.again[self.order[:-1][same]] = True

    def merge(self, other: _Shard) -> None:
        """Mark the windows of this shard that are in the other too, by binary search among those."""
        mine, low = self.order, np.zeros(len(self.order), dtype=np.int64)
        high = np.full(len(mine), len(other.order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            less = self._less(other, other.order[middle], mine[open_])
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        inside = np.flatnonzero(low < len(other.order))
        equal = ~self._differs(other, other.order[low[inside]], mine[inside])[0]
        self.again[mine[inside[equal]]] = True

    def _differs(self, other: _Shard, theirs: np.ndarray, mine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether the windows differ, and whether the other shard's is less."""
        differs, less = np.zeros(len(mine), dtype=bool), np.zeros(len(mine), dtype=bool)
        going = np.arange(len(mine))
        for i in range(self.least):
            a, b = other.text[theirs[going] + i], self.text[mine[going] + i]
            new = a != b
            differs[going[new]], less[going[new]] = True, a[new] < b[new]
            going = going[~new]
            if not len(going):
                break
        return differs, less

    def _less(self, other: _Shard, theirs: np.ndarray, mine: np.ndarray) -> np.ndarray:
        return self._differs(other, theirs, mine)[1]

    def spans(self) -> Iterator[tuple[int, int, int]]:
        """Key, start and end of each run of bytes that repeated windows cover."""
        for row, a in zip(self.rows, self.begin.tolist(), strict=True):
            again = np.concatenate([[False], self.again[a : a + row["windows"]], [False]])
            turns = np.flatnonzero(again[1:] != again[:-1])
            for first, last in zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True):
                yield row["key"], row["start"] + first, row["start"] + last - 1 + self.least


def _spans_of(parts: list[_Shard]) -> list[tuple[int, int, int]]:
    """The spans of shards that share an anchor."""
    for i, part in enumerate(parts):
        for other in parts[i + 1 :]:
            part.merge(other)
            other.merge(part)
    return [s for part in parts for s in part.spans()]


def _span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([s[i] for s in spans], pa.int64()) for i in range(3)], names=["key", "start", "end"]
    )


def _spans(batches: Iterator[pa.RecordBatch], least: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """The repeated spans of regions that come in order of their anchors; no more than a few shards are held."""
    done: list[tuple[int, int, int]] = []
    waiting: list[dict] = []
    size = 0
    ordered = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(ordered, key=itemgetter("anchor")):
        own: dict[bytes, dict] = {}
        packed: list[bytes] = []
        for row in group:
            region = row["region"]
            if region is not None and not row["windows"]:
                packed.append(region)
            elif region is not None and region not in own:
                own[region] = row
            else:
                if region is not None:
                    own[region]["again"] = True
                done.append((row["key"], row["start"], row["start"] + row["windows"] - 1 + least))
        if packed:
            _, known = _repeated_windows(*_unpacked_windows(packed))
            done += [(key, start, start + number - 1 + least) for key, start, number in known]
        regions = list(own.values())
        total = sum(len(r["region"]) for r in regions)
        if total > shard_bytes:
            parts = -(-total // shard_bytes)
            done += _spans_of([_Shard(regions[i::parts], least) for i in range(parts)])
        else:
            waiting += regions
            size += total
        if size >= shard_bytes:
            done += _Shard(waiting, least).spans()
            waiting, size = [], 0
        if len(done) >= SPANS:
            yield _span_batch(done)
            done = []
    if waiting:
        done += _Shard(waiting, least).spans()
    yield _span_batch(done)


def _cut(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        out = []
        for i, (key, spans) in enumerate(zip(rows["key"].to_pylist(), rows["spans"].to_pylist(), strict=True)):
            text = data[offsets[i] : offsets[i + 1]]
            edge = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(edge, [s["start"] for s in spans], 1)
            np.add.at(edge, [s["end"] for s in spans], -1)
            gone = np.cumsum(edge)[:-1] > 0
            kept = text[~gone].tobytes()
            number = int((gone & ~np.concatenate([[False], gone[:-1]])).sum())
            out.append((key, int(gone.sum()), number, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = ["key", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], kind) for k, kind in enumerate(kinds)], names=names)


def remove_repeats(
    docs: DataFrame, least: int = LEAST, with_text: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and, if asked for, the bytes kept.

    The bytes kept are null where nothing was removed.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    sizes = checkpoint_table(
        rows.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")),
        "document-texts",
    )
    long_enough = F.col("n_bytes") >= least
    classes = sizes.where(long_enough).groupBy("key").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("docs"))
    classes = checkpoint_table(classes, "text-classes")

    packed = rows.select("key", "text").mapInArrow(lambda b: _anchor_postings(b, least), PACKED)
    # Each region has ``least`` bytes or more, so those of a common anchor don't fit a shard.
    shard_bytes = SHARD_BYTES
    places = packed.repartition("bucket").mapInArrow(
        lambda b: _repeated_anchors(b, shard_bytes // least), "key long, place int, common boolean"
    )
    places = places.groupBy("key").agg(
        F.collect_list("place").alias("places"), F.collect_list(F.when(F.col("common"), F.col("place"))).alias("common")
    )
    wanted = checkpoint_table(
        places.join(classes, "key").select(F.col("key").alias("own"), "id", "places", "common"), "repeated-anchors"
    )
    # The narrow side is hashed, so the texts are shuffled once and never sorted.
    found = rows.join(wanted.hint("shuffle_hash"), rows["doc_id"].eqNullSafe(F.col("id")) & (F.col("key") == F.col("own")))
    found = checkpoint_table(found.select("key", "places", "common", "text"), "texts-with-repeats")
    regions = found.mapInArrow(lambda b: _regions(b, least), _REGIONS)
    regions = regions.repartition("anchor").sortWithinPartitions("anchor")
    spans = regions.mapInArrow(lambda b: _spans(b, least, shard_bytes), "key long, start long, end long")
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = checkpoint_table(spans.withColumnRenamed("key", "own"), "repeated-spans")
    cut = found.join(spans.hint("shuffle_hash"), F.col("key") == F.col("own")).select("key", "spans", "text")
    kinds = "key long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = cut.mapInArrow(lambda b: _cut(b, with_text), kinds).dropDuplicates(["key"])

    nothing = F.sha2(F.lit(""), 256)
    copies = classes.where("docs > 1").select(
        "key", F.lit(True).alias("copied")
    )
    cut = checkpoint_table(cut.join(copies, "key", "full"), "cut-texts")
    copied = F.coalesce("copied", F.lit(False))
    columns = [
        "doc_id",
        "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, nothing).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
        F.when(copied, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
    ]
    return sizes.join(cut, "key", "left").select(*columns[: 5 + with_text])
