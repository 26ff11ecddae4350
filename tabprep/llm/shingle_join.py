"""Join documents whose sets of word shingles are nearly equal, and name each group of them.

Two documents link when their sets' Jaccard similarity reaches a threshold. Then
nearly all shingles of one occur in the other (T-occurrence), which is used twice:

1. Documents of which too many shingles occur nowhere else link with nothing. A
   fixed part of all shingles is enough to prove that for most documents.
2. Of the rest, two that link share at least one of their rarest shingles. Documents
   joined by those, directly or not, meet in one task. There each document merges
   the shortest inverted lists of its shingles, and probes the longest ones by
   binary search for the candidates only (DivideSkip).

Documents with equal sets are one throughout, and pairs are never listed: a task
returns links between documents that it hasn't joined yet.

Sets are known by 64-bit hashes, as are shingles.

Defined results: a null or empty text, or one of white space, has no shingles and
stays alone; a text shorter than a shingle is one shingle; rows that repeat an id
are compared on their own and share the id; a row with a null id is linked like any other,
but names no group, unless all of its group have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.components import connected_components
from tabprep.llm.postings import PACKED, pack, runs, text_blocks, unpack
from tabprep.llm.text_hashes import range_hashes, shingle_hashes, word_bounds
from tabprep.sources.storage import checkpoint_table

WORDS = 5
PERCENT = 80
# Shingles whose hash is below this part of all hashes prove most documents to be alone.
PROVING = 0.3
# Documents of a group that are compared with as many others in one task.
TILE = 1000
# Size up to which sets are told apart when their rarest shingles are chosen; larger ones count as this.
LARGEST = (1 << 26) - 1
# Weight of merging against probing, from which follows how many lists count as long.
MERGE_COST = 0.01


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The ordered distinct shingles of each text."""
    starts, ends, first = word_bounds(data, offsets)
    hashes = range_hashes(data, starts, ends)
    runs_of_words = shingle_hashes(hashes, words)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = runs_of_words[a : b - words + 1] if b - a >= words else shingle_hashes(hashes[a:b], max(1, b - a))
        own = np.sort(own)
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return sets


def set_key(shingles: np.ndarray) -> int:
    """A hash of the whole set; its members are hashes already, so their sum tells sets apart."""
    return int(shingles.sum(dtype=np.uint64).view(np.int64)) ^ len(shingles)


def _sizes(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        sets = shingle_sets(data, offsets, words)
        limit = np.uint64(PROVING * 2**64)
        columns = [[len(s) for s in sets], [set_key(s) for s in sets], [int((s < limit).sum()) for s in sets]]
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "n", "key", "proving"]
        )


def _proving(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    limit = np.uint64(PROVING * 2**64)
    for _, data, offsets in text_blocks(batches):
        sets = {set_key(s): s[s < limit] for s in shingle_sets(data, offsets, words)}
        owners = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in sets.values()])
        yield pack(np.concatenate([*sets.values(), np.empty(0, np.uint64)]), owners, np.zeros(len(owners), np.int32))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of each owner's keys that another owner has too."""
    keys, owners, _ = unpack(batches)
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, owners = keys[new], owners[new]
    _, length = runs(keys)
    owner, count = np.unique(owners[np.repeat(length, length) > 1], return_counts=True)
    yield pa.RecordBatch.from_pydict({"key": owner, "shared": count.astype(np.int64)})


def _own_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        sets = [s for s, key in zip(shingle_sets(data, offsets, words), rows["key"].to_pylist(), strict=True) if set_key(s) == key]
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_key(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
            names=["key", "shingles"],
        )


def _all_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings of all shingles; the place is the size of the set."""
    for batch in batches:
        sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in batch["shingles"]]
        size = np.array([len(s) for s in sets], dtype=np.int64)
        shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
        yield pack(shingles, np.repeat(batch["key"].to_numpy(), size), np.repeat(np.minimum(size, LARGEST), size))


def _with_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings of keys with several owners, dealt by owner; the number of owners leads the place, as a power of two."""
    keys, owners, sizes = unpack(batches)
    order = np.lexsort((owners, keys))
    keys, owners, sizes = keys[order], owners[order], sizes[order]
    _, length = runs(keys)
    often = np.repeat(length, length)
    several = often > 1
    keys, owners = keys[several], owners[several]
    places = np.log2(often[several]).astype(np.int64) * (LARGEST + 1) + sizes[several]
    order = np.argsort(owners, kind="stable")
    yield pack(keys[order], owners[order], places[order], by=owners[order])


def links_within(keys: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the given sets into their groups; no pair within a group already joined."""
    size = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), size)
    shingle = np.concatenate([*sets, np.empty(0, np.uint64)])
    order = np.lexsort((owner, shingle))
    start, length = runs(shingle[order])
    owners = owner[order]
    # The number of the list of each shingle, in the order of the sets.
    which = np.empty(len(shingle), dtype=np.int64)
    which[order] = np.repeat(np.arange(len(start)), length)
    begin = np.concatenate([[0], np.cumsum(size)])
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for query in range(len(sets)):
        least = -(-percent * size[query] // 100)
        lists = which[begin[query] : begin[query + 1]]
        lists = lists[length[lists] > 1]
        if len(lists) < least or not least:
            continue
        lists = lists[np.argsort(length[lists], kind="stable")]
        long = min(int(least / (MERGE_COST * np.log2(length[lists[-1]]) + 1)), least - 1)
        short, rest = lists[: len(lists) - long], lists[len(lists) - long :]
        # Merge the short lists, and count how often each document occurs.
        total = length[short].sum()
        at = np.arange(total) + np.repeat(start[short] - np.cumsum(length[short]) + length[short], length[short])
        found, count = np.unique(owners[at], return_counts=True)
        enough = (found < query) & (count >= least - long)
        probe = np.sort(shingle[order[start[rest]]])
        for other, common in zip(found[enough].tolist(), count[enough].tolist(), strict=True):
            if root(other) == root(query):
                continue
            own = sets[other]
            place = np.minimum(np.searchsorted(own, probe), len(own) - 1)
            common += int((own[place] == probe).sum())
            if 100 * common >= percent * (size[query] + size[other] - common):
                parent[max(root(other), root(query))] = min(root(other), root(query))
                yield keys[query], keys[other]


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each pair of tiles, whose rows follow each other. Small ones are compared together."""
    sets: dict[int, np.ndarray] = {}
    last = None

    def linked() -> pa.RecordBatch:
        found = list(links_within(list(sets), list(sets.values()), percent))
        columns = zip(*found, strict=True) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    for batch in batches:
        tiles = zip(*(batch[name].to_pylist() for name in ("group", "i", "j")), strict=True)
        for tile, key, shingles in zip(tiles, batch["key"].to_pylist(), batch["shingles"], strict=True):
            if tile != last and len(sets) >= TILE:
                yield linked()
                sets.clear()
            last = tile
            sets[key] = np.frombuffer(shingles.as_py(), dtype=np.uint64)
    yield linked()


def _candidates(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest keys of each owner, as many as it takes for two owners that link to share one."""
    keys, owners, places = unpack(batches)
    order = np.lexsort((keys, places // (LARGEST + 1), owners))
    keys, owners, size = keys[order], owners[order], places[order].astype(np.int64) % (LARGEST + 1)
    start, length = runs(owners)
    nth, several = np.arange(len(keys)) - np.repeat(start, length), np.repeat(length, length)
    # Of n shingles, any n - least + 1 hold one that is shared; those found nowhere else come first and need no row.
    needed = nth < several - -(-percent * size // 100) + 1
    yield pa.RecordBatch.from_pydict({"shingle": keys[needed].view(np.int64), "key": owners[needed]})


def near_duplicates(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's n_shingles and component_id, the least id of those it is linked with, itself included."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sizes = rows.mapInArrow(lambda b: _sizes(b, words), "doc_id long, n long, key long, proving long")
    sizes = checkpoint_table(sizes, "shingle-sizes")
    # One row for each distinct set.
    classes = sizes.where("n > 0").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.max("proving").alias("proving"), F.count("n").alias("docs")
    )
    classes = checkpoint_table(classes, "shingle-classes")

    packed = rows.select("text").mapInArrow(lambda b: _proving(b, words), PACKED)
    shared = packed.repartition("bucket").mapInArrow(_shared, "key long, shared long")
    shared = shared.groupBy("key").agg(F.sum("shared").alias("shared"))
    alone = F.col("proving") - F.coalesce("shared", F.lit(0))
    open_ = classes.join(shared, "key", "left").where(100 * alone <= (100 - percent) * F.col("n"))
    open_ = checkpoint_table(open_.select("key", F.col("doc_id").alias("id"), "n"), "open-documents")

    # The narrow side is hashed, so the texts are shuffled once and never sorted.
    texts = rows.join(open_.hint("shuffle_hash"), F.col("doc_id") == F.col("id")).select("key", "text")
    sets = checkpoint_table(texts.mapInArrow(lambda b: _own_sets(b, words), "key long, shingles binary"), "shingle-sets")

    postings = sets.mapInArrow(_all_postings, PACKED).repartition("bucket")
    by_owner = postings.mapInArrow(_with_frequency, PACKED).repartition("bucket")
    rare = checkpoint_table(by_owner.mapInArrow(lambda b: _candidates(b, percent), "shingle long, key long"), "rare-shingles")
    # All documents with a shingle meet at the least of them. The join can be split, however many there are.
    hubs = rare.groupBy("shingle").agg(F.min("key").alias("hub"), F.max("key").alias("last")).where("hub < last")
    hubs = checkpoint_table(hubs.select("shingle", "hub"), "shingle-hubs")
    groups = connected_components(rare.join(hubs, "shingle").select(F.col("key").alias("a"), F.col("hub").alias("b")))
    groups = groups.select(F.col("node").alias("key"), F.col("root").alias("group"))

    # A large group is dealt into tiles, and each pair of tiles is compared on its own.
    tiles = groups.groupBy("group").agg(F.ceil(F.count("key") / TILE).cast("int").alias("tiles"))
    dealt = groups.join(tiles, "group").withColumn("tile", F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    pairs = dealt.select("key", "group", "tile", other)
    pairs = pairs.select("key", "group", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    met = sets.join(pairs, "key").select("group", "i", "j", "key", "shingles")
    met = met.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j")
    links = connected_components(met.mapInArrow(lambda b: _links(b, percent), "a long, b long"))

    # Only sets held by several documents, or linked with one of a smaller id, need a name.
    named = classes.join(links.withColumnRenamed("node", "key"), "key", "left")
    named = checkpoint_table(named.select("key", "doc_id", "docs", F.coalesce("root", "key").alias("root")), "component-roots")
    least = checkpoint_table(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "component-ids")
    named = named.join(least, "root").where("docs > 1 OR NOT component_id <=> doc_id").select("key", "component_id")
    named = checkpoint_table(named, "component-names")
    return sizes.join(named, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies: that with the least id, or any of those if rows repeat it.

    Rows are told apart by a number of their own, so null and repeated ids are fine.
    """
    rows = checkpoint_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates(rows, doc_id="_row", text=text).select(F.col("doc_id").alias("_row"), "component_id")
    ids = rows.select("_row", F.col(doc_id).alias("id"))
    first = F.min_by("_row", F.struct(F.col("id").isNull(), "id", "_row"))
    kept = found.join(ids, "_row").groupBy("component_id").agg(first.alias("kept")).select("kept")
    return rows.join(kept.hint("shuffle_hash"), F.col("_row") == F.col("kept"), "left_semi").drop("_row")
