"""Rewrites documents for fill-in-the-middle training: two cuts, and the part between them last.

Cuts lie at the ends of words, lines or sentences. Every byte of a text gets a
class that says what ends there, and a wavelet matrix (Claude, Navarro and
Ordonez, 2015) over the classes tells how often each occurs before any place.
The sum of these ranks over the classes that end a unit is the number of units
up to there, so a bisection finds the place after any unit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.llm.tables import read_table
from linewise.llm.tokens import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# What a byte ends: nothing, white space inside a text, a word, a sentence, a line or the whole text.
INSIDE, SPACE, WORD, SENTENCE, LINE, TEXT = range(6)
CLASS_BITS = 3
UNIT_ENDS = {"words": (WORD, SENTENCE, TEXT), "sentences": (SENTENCE, TEXT), "lines": (LINE, TEXT)}

_SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


@dataclass
class WaveletMatrix:
    """Counts small symbols in any prefix of a sequence, with about two bits per symbol and level."""

    levels: list[tuple[np.ndarray, np.ndarray, int]]

    @classmethod
    def of(cls, symbols: np.ndarray, bits: int) -> WaveletMatrix:
        levels = []
        for shift in reversed(range(bits)):
            ones = (symbols >> shift & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 + 1, np.uint64)
            packed.view(np.uint8)[:-(-len(symbols) // 8)] = np.packbits(ones, bitorder="little")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            levels.append((packed, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        return cls(levels)

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each place in ``ends``."""
        places = np.append(0, ends)
        for level, (packed, before, zeros) in enumerate(self.levels):
            rest = np.left_shift(np.uint64(1), (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[places >> 6] + np.bitwise_count(packed[places >> 6] & rest)
            is_one = symbol >> (len(self.levels) - 1 - level) & 1
            places = zeros + ones if is_one else places - ones
        return places[1:] - places[0]


def classes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that stand one after another and stop at ``ends``."""
    space = _SPACES[data]
    before_space = np.append(space[1:], True)
    out = np.where(space, np.where(data == 0x0A, LINE, SPACE),
                   np.where(before_space, np.where(_STOPS[data], SENTENCE, WORD), INSIDE)).astype(np.uint8)
    out[ends[ends > 0] - 1] = TEXT
    return out


class Boundaries:
    """The ends of units in a column of texts."""

    def __init__(self, texts: list[bytes], units: str):
        self.stop = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.start = np.append(0, self.stop[:-1]).astype(np.int64)
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.matrix = WaveletMatrix.of(classes(data, self.stop), CLASS_BITS)
        self.unit_ends = UNIT_ENDS[units]
        self.before = self._upto(self.start)
        self.count = self._upto(self.stop) - self.before

    def _upto(self, places: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(c, places) for c in self.unit_ends)

    def after(self, units: np.ndarray) -> np.ndarray:
        """Per text, the number of bytes that its first ``units`` units take."""
        low, high = self.start.copy(), self.stop.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._upto(middle) - self.before >= units
            high = np.where(enough, middle, high)
            low = np.where(enough, low, np.minimum(middle + 1, high))
        return low - self.start


def _draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    # Four numbers below 2**32 from the id alone, so reruns and retries agree.
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))


def rewrite(doc_ids: list[int | None], texts: list[bytes], units: str, rate: int, suffix_first: int, seed: int) -> dict[str, list]:
    """Output text, number of units, form and the lengths of prefix and middle in characters for each text."""
    found = Boundaries(texts, units)
    draws = [_draws(i, seed) for i in doc_ids]
    cuts = np.sort(np.array([d[:2] for d in draws], np.int64).reshape(-1, 2) % (found.count + 1)[:, None], axis=1)
    first, second = found.after(cuts[:, 0]), found.after(cuts[:, 1])
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    out = {"text": [], "n": found.count, "form": [], "prefix_chars": [], "middle_chars": []}
    for text, a, b, draw in zip(texts, first, second, draws):
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or draw[2] % 100 >= rate or any(m in text for m in marks):
            form, result = PLAIN, text
        elif draw[3] % 100 < suffix_first:
            form, result = SUFFIX_FIRST, b"".join([marks[1], suffix, marks[0], prefix, marks[2], middle])
        else:
            form, result = PREFIX_FIRST, b"".join([marks[0], prefix, marks[1], suffix, marks[2], middle])
        out["text"].append(result)
        out["form"].append(form)
        out["prefix_chars"].append(None if form == PLAIN else len(prefix.decode()))
        out["middle_chars"].append(None if form == PLAIN else len(middle.decode()))
    return out


def fill_in_middle(documents: DataFrame, units: str = "words", rate: int = 50, suffix_first: int = 80,
                   seed: int = 42) -> DataFrame:
    """Rewrites ``rate`` per cent of the documents for fill-in-the-middle training.

    The result has a row per document: ``document``, the caller's columns with
    ``text`` rewritten, the number ``n`` of ``units`` (words, lines or
    sentences), the ``form``, and ``prefix_chars`` and ``middle_chars``. Form
    ``psm`` puts the suffix before the middle, ``spm`` before the prefix as
    well; ``suffix_first`` per cent of the rewritten documents get the latter.
    Both cuts are drawn from all unit ends, the start of the text included.

    Texts that are null, empty or hold a marker stay ``plain`` (null becomes
    empty). Draws depend on ``doc_id`` and ``seed``; rows with equal ids, or
    without one, share theirs.
    """
    if units not in UNIT_ENDS:
        raise ValueError(f"units must be one of {sorted(UNIT_ENDS)}, got {units!r}")
    schema = T.StructType([T.StructField("document", documents.schema), T.StructField("n", T.LongType()),
                           T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
                           T.StructField("middle_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (pa.RecordBatch.from_struct_array(b.column(0)) for b in batches)
        for part in slices(rows, "text", 1 << 22):
            texts = part.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            out = rewrite(part.column("doc_id").to_pylist(), texts, units, rate, suffix_first, seed)
            at = part.schema.get_field_index("text")
            columns = part.columns
            columns[at] = pa.array(out["text"], pa.large_binary()).cast(pa.large_string()).cast(part.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(
                [pa.StructArray.from_arrays(columns, fields=list(part.schema)), pa.array(out["n"], pa.int64()),
                 pa.array(out["form"], pa.string()), *[pa.array(out[c], pa.int64()) for c in ("prefix_chars", "middle_chars")]],
                schema.fieldNames())

    return documents.select(F.struct("*").alias("document")).mapInArrow(run, schema)


def original_text(text: Column, form: Column) -> Column:
    """The text as it was before :func:`fill_in_middle`."""
    return (F.when(form == PREFIX_FIRST, F.regexp_replace(text, f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\\z", "$1$3$2"))
            .when(form == SUFFIX_FIRST, F.regexp_replace(text, f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\\z", "$2$3$1"))
            .otherwise(text))


def rewritten_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: its form, cuts, and digests of the rewritten and of the restored text."""
    text = F.col("document.text")
    return fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "document.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(text.cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text(text, F.col("form")).cast("binary"), 256).alias("restored_sha256"))
