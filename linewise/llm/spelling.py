"""Groups spelling variants: rare words that are one edit away from a much more frequent one.

Every word's edits are generated and looked up in a Bloom filter of the
vocabulary, so nearly all that are no words are gone before any shuffle. The
rest meet the vocabulary in an exact join, which removes the false positives.

The filter lies in blocks of 64 bits, in the order of word length. It is sent to
the tasks in pieces of bounded size; a piece holds some lengths, or part of one,
and only words of these lengths and the next are edited for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.tables import stored
from linewise.llm.tokens import mix

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 10

# Words of this length or more share the last part of the filter.
LONGEST = 64
BLOCK_WORDS = 2
# 32 MB of filter at a time.
PIECE_BLOCKS = 1 << 22
TASK_WORDS = 1 << 15
EDITS_AT_ONCE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def letter_runs(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of Latin letters, A-Z in lower case; null texts have none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))


def vocabulary(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Each different ``word`` with its number ``n`` of occurrences, short and rare ones left out."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


@dataclass
class Spelled:
    """The code points of a column of words, one after another."""

    words: list[str]

    def __post_init__(self):
        self.length = np.array([len(w) for w in self.words], np.int64)
        self.first = np.append(0, np.cumsum(self.length)).astype(np.int64)
        self.codes = np.frombuffer("".join(self.words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.word = np.repeat(np.arange(len(self.words)), self.length)
        self.place = np.arange(len(self.codes)) - self.first[self.word]
        powers = np.cumprod(np.append(np.uint64(1), np.full(self.length.max(initial=1), _BASE)))
        self.power = powers[self.place]
        # A word's code is the sum of its code points, each times a power of its place.
        self.upto = np.append(np.uint64(0), np.cumsum(self.codes * self.power))
        self.code = self.upto[self.first[1:]] - self.upto[self.first[:-1]]


@dataclass
class Layout:
    """Where words of each length lie in the filter."""

    starts: np.ndarray

    @classmethod
    def of(cls, counts: dict[int, int]) -> Layout:
        blocks = [-(-counts.get(length, 0) // BLOCK_WORDS) for length in range(LONGEST + 1)]
        return cls(np.append(0, np.cumsum(blocks)))

    def find(self, codes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block and the five bits of each word, given by code and length."""
        length = np.minimum(length, LONGEST)
        mixed = mix(codes + length.astype(np.uint64))
        blocks = (self.starts[length + 1] - self.starts[length]).astype(np.uint64)
        block = self.starts[length] + ((mixed >> np.uint64(32)) * blocks >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(mixed.shape, np.uint64)
        for i in range(5):
            bits |= np.left_shift(np.uint64(1), mixed >> np.uint64(6 * i) & np.uint64(63))
        # Without words of this length there is no block to look into.
        return np.where(blocks > 0, block, -1), bits


def _edits(spelled: Spelled, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words one letter shorter, and words with a letter replaced by a later one: place, new letter (0: none), code, length.

    The other edits lead to the same pairs of words from their other end.
    """
    # Deleting any of several equal neighbours gives the same word; the first stands for all.
    new = (spelled.place == 0) | (spelled.codes != np.append(np.uint64(0), spelled.codes[:-1]))
    at = np.flatnonzero(new)
    word = spelled.word[at]
    before = spelled.upto[at] - spelled.upto[spelled.first[word]]
    after = spelled.upto[spelled.first[word + 1]] - spelled.upto[at + 1]
    yield at, np.zeros(len(at), np.uint64), before + after * _INVERSE, spelled.length[word] - 1
    step = max(1, EDITS_AT_ONCE // max(1, len(letters)))
    for a in range(0, len(spelled.codes), step):
        at, letter = np.nonzero(letters[None, :] > spelled.codes[a:a + step, None])
        at, letter = at + a, letters[letter]
        word = spelled.word[at]
        yield at, letter, spelled.code[word] + (letter - spelled.codes[at]) * spelled.power[at], spelled.length[word]


def _near_candidates(words: DataFrame, letters: np.ndarray, layout: Layout, low: int, high: int) -> DataFrame:
    """Edits of ``words`` that the filter's blocks from ``low`` up to ``high`` hold: ``word``, ``n`` and ``near``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = Spelled(batch.column("word").to_pylist())
            block, bits = layout.find(spelled.code, spelled.length)
            here = (block >= low) & (block < high)
            yield pa.RecordBatch.from_arrays([pa.array(block[here]), pa.array(bits[here].view(np.int64))], ["block", "bits"])

    kept = words.mapInArrow(fill, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(high - low, np.uint64)
    filled[np.asarray(kept["block"]) - low] = np.asarray(kept["bits"]).view(np.uint64)
    sent = words.sparkSession.sparkContext.broadcast(filled)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = sent.value
        for batch in batches:
            texts, counts = batch.column("word").to_pylist(), np.asarray(batch.column("n"))
            spelled = Spelled(texts)
            for at, letter, code, length in _edits(spelled, letters):
                block, bits = layout.find(code, length)
                here = np.flatnonzero((block >= low) & (block < high))
                hit = here[blocks[block[here] - low] & bits[here] == bits[here]]
                of, place = spelled.word[at[hit]], spelled.place[at[hit]]
                near = [texts[w][:p] + (chr(c) if c else "") + texts[w][p + 1:] for w, p, c in zip(of, place, letter[hit])]
                yield pa.RecordBatch.from_arrays([pa.array([texts[w] for w in of], pa.string()), pa.array(counts[of]),
                                                  pa.array(near, pa.string())], ["word", "n", "near"])

    return words.mapInArrow(probe, "word string, n long, near string")


def near_words(words: DataFrame, piece_blocks: int = PIECE_BLOCKS) -> DataFrame:
    """All pairs of ``words`` that differ by one inserted, deleted or replaced code point, once each.

    ``words`` has a different ``word`` per row and its ``n``; the result has
    ``word``, ``n``, ``near`` and ``near_n``. The work per word grows with its
    length times the number of different letters in all words.
    """
    length = F.least(F.length("word"), F.lit(LONGEST))
    layout = Layout.of(dict(words.groupBy(length).count().toArrow().to_pandas().itertuples(index=False)))
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().toArrow()["letter"]
    letters = np.array(sorted(ord(c) for c in letters.to_pylist() if c), np.uint64)
    # Editing a word takes far longer than reading it, so tasks are cut by words, not by bytes.
    words = words.repartition(int(layout.starts[-1]) * BLOCK_WORDS // TASK_WORDS + 1)
    found = []
    for low in range(0, int(layout.starts[-1]), piece_blocks):
        high = min(low + piece_blocks, int(layout.starts[-1]))
        held = [i for i in range(LONGEST + 1) if layout.starts[i] < high and layout.starts[i + 1] > low]
        found.append(_near_candidates(words.where(length.between(held[0], held[-1] + 1)), letters, layout, low, high))
    if not found:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return reduce(DataFrame.union, found).join(known, "near").select("word", "n", "near", "near_n")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Each word of a vocabulary (``word``, ``n``) with the form that it is a variant of.

    ``form`` is the most frequent near word, the smallest of equal ones, if it
    is at least ``ratio`` times as frequent; else null. ``root`` is where forms
    lead to in the end, ``n_near`` the number of near words and ``form_n`` the
    frequency of the form. A null word has no place in a vocabulary and is left out.
    """
    words = stored(words.where("word is not null").select("word", "n"), "spelling")

    def end(word: str, n: str, near: str, near_n: str):
        return F.struct(F.col(word).alias("word"), F.col(n).alias("n"), F.col(near).alias("near"), F.col(near_n).alias("near_n"))

    best = (near_words(words).select(F.inline(F.array(end("word", "n", "near", "near_n"), end("near", "near_n", "word", "n"))))
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "spelling")

    # Each step doubles how far a word sees; every form is more frequent than its variant, so there is an end.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "spelling")
        if roots.where("moved").isEmpty():
            break
        roots = roots.select("word", "root")
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
