"""Score documents for toxicity by insulting words, misspelled ones included.

The lexicon is learned from labelled documents: words that toxic documents hold
far more often than others, each with its evidence (log-odds). Texts are matched
against all terms at once by an automaton: the trie of the lexicon intersected
with Levenshtein automata, so that a word with one wrong, missing or extra letter
still finds its term. The words around a match decide how much it counts: within
quotation marks, or beside words of reporting, it counts as quotation; otherwise as abuse.

Defined results: a null or empty text has no matches and gets the score of such
texts, which is the base rate; without labelled documents, that is 0.5; rows that
repeat an id are scored one by one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.llm.text_hashes import PUNCTUATION, range_hashes, string_bytes, word_bounds
from tabprep.sources.storage import checkpoint_table

# Labelled documents of each class that the lexicon is learned from, at most.
TRAINING_DOCUMENTS = 6000
# A term is in so many toxic documents at least, and in this share of them.
LEAST_DOCUMENTS = 3
LEAST_SHARE = 0.005
LEAST_EVIDENCE = 3.0
SMOOTHING = 2.0
SNIPPET = 40
# Shorter terms must match exactly, since one edit makes them other words.
LEAST_MISSPELLED = 5
# Bytes of context on either side of a match.
CONTEXT = 80
QUOTED = 0.25
REJECT = 0.7
TEXT_BYTES = 4 << 20

# Words that report what somebody else has said.
REPORTING = re.compile(
    r"\b(said|says|called|calls|wrote|writes|quote|quoted|quotes|insult|insults|slur|term|word|phrase|"
    r"dit|appelé|mot|sagte|nannte|wort|dijo|llamó|palabra)\b"
)
_QUOTES = re.compile("[\"“”„«»]")


@dataclass
class Lexicon:
    """Terms with their evidence when spelled right and when misspelled, and the log-odds of a text without any."""

    exact: dict[str, float] = field(default_factory=dict)
    misspelled: dict[str, float] = field(default_factory=dict)
    base: float = 0.0


class TermAutomaton:
    """Finds the term that equals a word, or is one edit away from it.

    A state is a set of trie nodes, each with the edits it took to get there.
    States and their transitions are made when a word first needs them.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
        self.steps: dict[frozenset, dict] = {}
        self.start = self._with_missing({0: 0})

    def _with_missing(self, nodes: dict[int, int]) -> dict:
        """The state of these nodes and those reached from them by skipping a letter of the term."""
        for node, edits in list(nodes.items()):
            if not edits:
                for child in self.children[node].values():
                    nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        return self.steps.setdefault(key, {None: key})

    def _step(self, state: dict, letter: str) -> dict:
        nodes: dict[int, int] = {}
        for node, edits in state[None]:
            reached = [(self.children[node].get(letter), edits)]
            if not edits:
                reached += [(node, 1), *((child, 1) for child in self.children[node].values())]
            for new, cost in reached:
                if new is not None:
                    nodes[new] = min(cost, nodes.get(new, 1))
        state[letter] = self._with_missing(nodes)
        return state[letter]

    def find(self, word: str) -> tuple[str, bool] | None:
        """The term and whether the word is spelled like it."""
        state = self.start
        for letter in word:
            state = state.get(letter) or self._step(state, letter)
            if not state[None]:
                return None
        found = [(edits, self.term[node]) for node, edits in state[None] if self.term[node]]
        found = [(e, t) for e, t in found if not e or min(len(t), len(word)) >= LEAST_MISSPELLED]
        if not found:
            return None
        edits, term = min(found)
        return term, not edits


def context_weight(before: str, after: str) -> float:
    """1 for a word used by the text itself, less for one that it quotes."""
    quoted = len(_QUOTES.findall(before)) % 2 == 1 and _QUOTES.search(after) is not None
    return QUOTED if quoted or REPORTING.search(f"{before[-40:]} {after[:40]}".lower()) else 1.0


def _matches(data: np.ndarray, offsets: np.ndarray, find: TermAutomaton) -> Iterator[tuple[int, int, int, str, bool]]:
    """Text, start, end, term and right spelling of each match; each distinct word is looked up once."""
    starts, ends, first = word_bounds(data, offsets, PUNCTUATION)
    _, one, which = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    found = {}
    for i, (a, b) in enumerate(zip(starts[one].tolist(), ends[one].tolist(), strict=True)):
        hit = find.find(raw[a:b].decode("utf-8", "replace").lower())
        if hit:
            found[i] = hit
    if not found:
        return
    hits = np.zeros(len(one), dtype=bool)
    hits[list(found)] = True
    for at in np.flatnonzero(hits[which]).tolist():
        text = int(np.searchsorted(first, at, side="right")) - 1
        yield text, int(starts[at]), int(ends[at]), *found[int(which[at])]


def _scores(texts: Iterator[pa.Array], lexicon: Lexicon) -> Iterator[pa.Array]:
    find = TermAutomaton(lexicon.exact)
    for column in texts:
        data, offsets = string_bytes(column)
        evidence: list[dict[str, float]] = [{} for _ in column]
        low = 0
        while low < len(column):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + TEXT_BYTES, side="right")) - 1)
            part, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            for text, start, end, term, right in _matches(part, bounds, find):
                weight = (lexicon.exact if right else lexicon.misspelled)[term]
                before = part[max(bounds[text], start - CONTEXT) : start].tobytes().decode("utf-8", "replace")
                after = part[end : min(bounds[text + 1], end + CONTEXT)].tobytes().decode("utf-8", "replace")
                own = evidence[low + text]
                own[term] = max(own.get(term, 0.0), weight * context_weight(before, after))
            low = high
        odds = np.array([lexicon.base + sum(e.values()) for e in evidence])
        yield pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64())


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each distinct word of a batch, the toxic and the other texts that hold it."""
    for batch in batches:
        data, offsets = string_bytes(batch["text"])
        toxic = np.array(batch["toxic"].to_pylist(), dtype=bool)
        starts, ends, first = word_bounds(data, offsets, PUNCTUATION)
        _, one, which = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        text = np.repeat(np.arange(len(toxic)), np.diff(first))
        pairs = np.unique(which * np.int64(len(toxic) + 1) + text)
        word, text = pairs // (len(toxic) + 1), pairs % (len(toxic) + 1)
        with_toxic = np.bincount(word[toxic[text]], minlength=len(one))
        raw = data.tobytes()
        words = [raw[a:b].decode("utf-8", "replace").lower() for a, b in zip(starts[one], ends[one], strict=True)]
        counts = [pa.array(with_toxic), pa.array(np.bincount(word, minlength=len(one)) - with_toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(words), *counts], names=["word", "toxic", "other"])


def _near_misses(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[pa.RecordBatch]:
    """Words of the labelled texts that are one edit away from a term."""
    find = TermAutomaton(terms)
    for batch in batches:
        rows = []
        for word, toxic, other in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            hit = find.find(word)
            if hit and not hit[1]:
                rows.append({"term": hit[0], "toxic": toxic, "other": other})
        yield pa.RecordBatch.from_pylist(
            rows, schema=pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("other", pa.int64())])
        )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> Lexicon:
    """Learn terms from the labelled documents; ``usable`` restricts the rows of ``labels``.

    At most TRAINING_DOCUMENTS of each class are used, those with the smallest
    hashes of their ids; the base rate comes from all usable labels.
    """
    known = labels if usable is None else labels.where(usable)
    known = known.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    known = known.groupBy(F.col(doc_id).alias("id")).agg((F.max(label) > 0).alias("toxic"))
    rates = dict(known.groupBy("toxic").count().collect())
    lexicon = Lexicon(base=math.log((rates.get(True, 0) + 1) / (rates.get(False, 0) + 1)))
    by_chance = (F.xxhash64("id"), F.col("id"))
    toxic, other = (known.where(F.col("toxic") == c).orderBy(*by_chance).limit(TRAINING_DOCUMENTS) for c in (True, False))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # At most 2 * TRAINING_DOCUMENTS ids.
    sample = rows.join(F.broadcast(toxic.union(other)), "id").select("id", "text", "toxic")
    # All words of a text with many near copies would pass for terms, so of those that
    # agree at the start, the middle or the end, the one with the least id stays.
    length = F.coalesce(F.length("text"), F.lit(0))
    for start in (F.lit(1), (length / 2).cast("int"), F.greatest(length - SNIPPET, F.lit(1))):
        sample = sample.withColumn("snippet", F.substring("text", start, F.lit(SNIPPET)))
        least = F.min(F.struct("id", "text")).alias("least")
        sample = sample.groupBy("snippet", "toxic").agg(least).select("least.*", "toxic")
    sample = checkpoint_table(sample.select("text", "toxic"), "labelled-texts")
    sizes = dict(sample.groupBy("toxic").count().collect())
    with_toxic, with_other = sizes.get(True, 0), sizes.get(False, 0)

    def evidence(in_toxic: Column, in_other: Column) -> Column:
        ours = (in_toxic + SMOOTHING) / (with_toxic + 2 * SMOOTHING)
        return F.log(ours / ((in_other + SMOOTHING) / (with_other + 2 * SMOOTHING)))

    counted = sample.mapInArrow(_word_counts, "word string, toxic long, other long")
    words = checkpoint_table(
        counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "labelled-words"
    )
    weight = evidence(F.col("toxic"), F.col("other"))
    terms = (
        words.where((F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * with_toxic)) & (F.length("word") > 2))
        .withColumn("evidence", weight)
        .where(F.col("evidence") >= LEAST_EVIDENCE)
        .orderBy("word")
        .select("word", "evidence")
    )
    lexicon.exact = dict(terms.collect())
    # A misspelling counts half, or less if its like is common in texts that aren't toxic.
    lexicon.misspelled = {term: weight / 2 for term, weight in lexicon.exact.items()}
    names = list(lexicon.exact)
    near = words.mapInArrow(lambda batches: _near_misses(batches, names), "term string, toxic long, other long")
    near = near.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    for term, found in near.select("term", weight).collect():
        lexicon.misspelled[term] = max(0.0, min(lexicon.misspelled[term], found))
    return lexicon


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of each text; REJECT or more means toxic."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _scores(texts, lexicon)

    return score(text)
