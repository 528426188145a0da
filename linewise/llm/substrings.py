"""Removes passages that repeat across documents, with prefix-partitioned suffix trees.

A generalised suffix tree over all words of a corpus fits no machine. Cut into
subtrees by prefix (Tian et al., "Practical methods for constructing suffix
trees", 2005; Mansour et al., "ERA", 2011) it fits many: all suffixes that
start with one prefix go to one group, and a prefix that is too frequent for a
group is made longer by further words.

A passage of n words repeats where a subtree branches at a depth of n words or
more. Only that depth matters here, so a subtree is held as the sorted
fingerprints of its suffixes cut to n words; equal neighbours are an internal
node that deep, and its smallest document keeps the passage. Overlapping
repeats of a document together are its maximal repeats, which are cut out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linewise.llm.tables import read_table, row_id
from linewise.llm.tokens import Words, slices, words

# Suffixes of one group: about 15 bytes each, held several times by Spark's
# Arrow buffers and by the task that sorts them.
GROUP_SUFFIXES = 1_500_000
# Text that a task looks at together, to send each of its passages but once.
TASK_WORDS = 1_200_000
# Words of the documents that one task cuts together.
BUCKET_WORDS = 2_000_000
LONG_PASSAGE = 50
# With 7 bytes and the prefix that they share, fingerprints in one group don't meet by chance.
CODE_BYTES = 7


def prefix_classes(found: Words) -> np.ndarray:
    """Per suffix, the class (of 65,536) of its first two words."""
    word = np.append(found.code >> np.uint64(56), np.uint64(0)).astype(np.int64)
    return word[:-1] * 256 + word[1:]


def buckets(docs: np.ndarray, n_buckets: int) -> np.ndarray:
    """The bucket of each document, from a hash of its id as text."""
    ids, of = np.unique(docs, return_inverse=True)
    return np.array([zlib.crc32(str(i).encode()) % n_buckets for i in ids.tolist()], np.int64)[of]


class PrefixGroups:
    """Which group takes the suffixes of which prefix, from how many suffixes start with each."""

    def __init__(self, counts: np.ndarray):
        self.parts = np.maximum(1, -(-counts // GROUP_SUFFIXES))
        self.first = np.zeros(len(counts), np.int64)
        group = filled = 0
        for prefix in np.flatnonzero(counts):
            count, parts = int(counts[prefix]), int(self.parts[prefix])
            # Neighbouring prefixes share a group while they fit; one that is
            # too frequent gets several groups, told apart by all further words.
            if filled and filled + count > GROUP_SUFFIXES:
                group, filled = group + 1, 0
            self.first[prefix] = group
            if parts > 1:
                group += parts
            else:
                filled += count

    def __call__(self, found: Words, codes: np.ndarray) -> np.ndarray:
        """The group of each suffix; ``codes`` are the fingerprints of its passage."""
        prefix = prefix_classes(found)
        return self.first[prefix] + ((codes >> np.uint64(40) & np.uint64(0xFFFF)).astype(np.int64) * self.parts[prefix] >> 16)


def count_prefixes(documents: DataFrame, n: int) -> tuple[np.ndarray, int]:
    """How many suffixes of at least ``n`` words start with each class of two words, and the number of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << 16) + 1, np.int64)
        for part in slices(batches, "text"):
            found = words(part.column("text"))
            total[-1] += len(found.code)
            left = np.repeat(found.first[1:], found.count) - np.arange(len(found.code))
            total[:-1] += np.bincount(prefix_classes(found)[left >= n], minlength=len(total) - 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["prefix", "n"])

    counts = np.zeros((1 << 16) + 1, np.int64)
    for prefix, count in (documents.select("text").mapInArrow(count, "prefix long, n long").where("n > 0")
                          .groupBy("prefix").agg(F.sum("n")).collect()):
        counts[prefix] = count
    return counts[:-1], int(counts[-1])


def _pack(codes: np.ndarray) -> bytes:
    return np.ascontiguousarray(codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]).tobytes()


def _bytes_of(packed: pa.ChunkedArray) -> np.ndarray:
    """The bytes of all values of a binary column, one after the other."""
    parts = [np.zeros(0, np.uint8)]
    for chunk in packed.chunks:
        if len(chunk):
            chunk = chunk.cast(pa.large_binary())
            offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
            if offsets[-1] > offsets[0]:
                parts.append(np.frombuffer(chunk.buffers()[2], np.uint8)[offsets[0]:offsets[-1]])
    return np.concatenate(parts)


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    raw = _bytes_of(packed).reshape(-1, CODE_BYTES)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :CODE_BYTES] = raw
    return out.view("<u8").ravel()


def _packs(key: np.ndarray, codes: np.ndarray, docs: np.ndarray) -> tuple[list, list, list]:
    """Packs fingerprints and documents by ``key``, in their order."""
    order = np.argsort(key, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)) if len(key) else np.zeros(0, np.int64)
    keys, packed, packed_docs = [], [], []
    for a, b in zip(cuts, np.append(cuts[1:], len(key))):
        at = order[a:b]
        keys.append(int(key[at[0]]))
        packed.append(_pack(codes[at]))
        packed_docs.append(docs[at].tobytes())
    return keys, packed, packed_docs


def repeats(documents: DataFrame, n: int, groups: PrefixGroups, n_buckets: int) -> DataFrame:
    """Fingerprints of passages to remove, packed by buckets of documents: ``bucket``, ``codes``, ``docs``."""
    columns = ["suffixes", "key", "codes", "docs"]

    def first_in_task(codes, docs, group) -> Iterator[pa.RecordBatch]:
        # Of the same passage in several documents only the smallest is looked
        # up elsewhere; the others are known repeats.
        order = np.argsort(codes, kind="stable")
        codes, docs, group = codes[order], docs[order], group[order]
        new = np.append(True, codes[1:] != codes[:-1])
        starts = np.flatnonzero(new)
        smallest = np.minimum.reduceat(docs, starts)[np.cumsum(new) - 1]
        once = new.copy()
        once[1:] |= docs[1:] != docs[:-1]
        later = once & (docs > smallest)
        at = starts[np.argsort(order[starts])]
        smallest = smallest[at]
        for suffixes, packs in ((True, _packs(group[at], codes[at], smallest)),
                                (False, _packs(buckets(docs[later], n_buckets), codes[later], docs[later]))):
            yield pa.RecordBatch.from_arrays([pa.array([suffixes] * len(packs[0]), pa.bool_()), pa.array(packs[0], pa.int64()),
                                              pa.array(packs[1], pa.binary()), pa.array(packs[2], pa.binary())], columns)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_waiting = [], 0

        def joined() -> list[np.ndarray]:
            columns = [np.concatenate(column) for column in zip(*waiting)]
            waiting.clear()
            return columns

        for part in slices(batches, "text"):
            found = words(part.column("text"))
            codes, whole = found.grams(n)
            docs = np.asarray(part.column("doc_id")).astype(np.int64)[found.text_of]
            waiting.append((codes[whole] & np.uint64((1 << 8 * CODE_BYTES) - 1), docs[whole], groups(found, codes)[whole]))
            n_waiting += len(waiting[-1][0])
            if n_waiting > TASK_WORDS:
                yield from first_in_task(*joined())
                n_waiting = 0
        if n_waiting:
            yield from first_in_task(*joined())

    def deep_nodes(subtree: pa.Table) -> pa.Table:
        known = ~np.asarray(subtree["suffixes"])
        if known.all():
            return subtree.select(["key", "codes", "docs"]).rename_columns(["bucket", "codes", "docs"])
        codes = _unpack(subtree["codes"])
        docs = _bytes_of(subtree["docs"]).view(np.int64)
        order = np.argsort(codes)
        codes, docs = codes[order], docs[order]
        new = np.append(True, codes[1:] != codes[:-1])
        later = docs > np.minimum.reduceat(docs, np.flatnonzero(new))[np.cumsum(new) - 1]
        packs = _packs(buckets(docs[later], n_buckets), codes[later], docs[later])
        return pa.table({"bucket": pa.array(packs[0], pa.int64()), "codes": pa.array(packs[1], pa.binary()),
                         "docs": pa.array(packs[2], pa.binary())})

    packed = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        suffixes, "suffixes boolean, key long, codes binary, docs binary")
    return packed.groupBy("suffixes", "key").applyInArrow(deep_nodes, "bucket long, codes binary, docs binary")


def cut_repeats(texts: pa.Array, docs: np.ndarray, repeated: dict[int, np.ndarray], n: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without words covered by repeated passages, their numbers of words, and of words removed."""
    found = words(texts)
    codes, whole = found.grams(n)
    codes &= np.uint64((1 << 8 * CODE_BYTES) - 1)
    covered = np.zeros(len(codes) + 1, np.int64)
    for i, doc in enumerate(docs):
        if doc in repeated:
            a, b = found.first[i], found.first[i + 1]
            hits = a + np.flatnonzero(np.isin(codes[a:b], repeated[doc]) & whole[a:b])
            covered[hits] += 1
            covered[hits + n] -= 1
    gone = np.cumsum(covered[:-1]) > 0
    removed = np.bincount(found.text_of[gone], minlength=len(texts))
    if not gone.any():
        return texts, found.count, removed
    # A removed word takes the space behind it along.
    out = texts.to_pylist()
    for i in np.flatnonzero(removed):
        a, b = found.first[i], found.first[i + 1]
        text = out[i].encode()
        starts = found.start[a:b] - found.start[a] + len(text) - len(text.lstrip(b" \t\n\x0b\x0c\r"))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]).astype(np.int8)))
        bounds = np.append(starts, len(text))
        kept = b"".join(text[bounds[x]:bounds[y]] for x, y in zip(edges[::2], edges[1::2]))
        out[i] = kept.decode()
    return pa.array(out, texts.type), found.count, removed


def without_repeats(documents: DataFrame, n: int) -> DataFrame:
    """Removes every passage of ``n`` or more words that also starts in a document with a smaller ``doc_id``.

    All columns stay; ``text`` loses the passages, and ``n_words`` (before) and
    ``n_removed`` are added. Passages are judged on the texts as given. A null
    text has no words and stays null, and a document without an id neither
    loses nor claims a passage. Rows with the same id count as one document.
    """
    counts, n_words = count_prefixes(documents, n)
    n_buckets = 1 + n_words // BUCKET_WORDS
    found = repeats(documents, n, PrefixGroups(counts), n_buckets)

    def cut(texts: pa.Table, packs: pa.Table) -> pa.Table:
        codes, docs = _unpack(packs["codes"]), _bytes_of(packs["docs"]).view(np.int64)
        order = np.argsort(docs, kind="stable")
        ids, starts = np.unique(docs[order], return_index=True)
        repeated = dict(zip(ids.tolist(), np.split(codes[order], starts[1:]))) if len(ids) else {}
        texts = texts.drop_columns(["bucket"])
        parts = [texts.slice(0, 0).append_column("n_words", pa.array([], pa.int64()))
                 .append_column("n_removed", pa.array([], pa.int64()))]
        for part in slices(iter(texts.to_batches()), "text"):
            text, n_words, n_removed = cut_repeats(part.column("text"), part.column("doc_id").to_pylist(), repeated, n)
            parts.append(pa.table([part.column("rest"), part.column("doc_id"), text, pa.array(n_words.astype(np.int64)),
                                   pa.array(n_removed.astype(np.int64))], schema=parts[0].schema))
        return pa.concat_tables(parts)

    added = ["n_words", "n_removed"]
    others = [c for c in documents.columns if c not in ("doc_id", "text", *added)]
    texts = documents.select(F.pmod(F.crc32(row_id().cast("string").cast("binary")), F.lit(n_buckets)).alias("bucket"),
                             F.struct(F.lit(0).alias("_"), *others).alias("rest"), F.col("doc_id").cast("long"), "text")
    schema = StructType([*texts.drop("bucket").schema.fields, *[StructField(c, LongType()) for c in added]])
    return (texts.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(cut, schema)
            .select(*[F.col(c if c in ("doc_id", "text") else f"rest.`{c}`") for c in documents.columns if c not in added], *added))


def without_repeated_passages(documents: DataFrame, n: int = LONG_PASSAGE) -> DataFrame:
    """The documents without long passages of earlier ones; those that had no other words are left out.

    All other columns stay as they are. Documents without an id come after all
    others; null and empty texts stay, and rows with the same id are one document.
    """
    others = F.struct(*[c for c in documents.columns if c != "text"]).alias("others")
    cut = without_repeats(documents.select(row_id().alias("doc_id"), "text", others), n).where("n_removed = 0 or n_removed < n_words")
    return cut.select([F.col(c if c == "text" else f"others.`{c}`") for c in documents.columns])


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus, what is left without passages of 13 or more words of earlier documents."""
    cut = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 13)
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.trim(spaced).cast("binary"), 256).alias("kept_sha256"))
