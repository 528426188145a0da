"""Scores texts with a log-bilinear language model trained by noise-contrastive estimation.

The model (Mnih and Hinton, 2007; Mnih and Teh, 2012) predicts each token from
the one before it: both have vectors, and their product plus a bias scores the
pair. A word's probability is that of its class times that of the word within
the class, each a softmax. The :data:`MODEL_WORDS` most frequent words and the
end of a text are classes of their own; all other words share classes with
words about as frequent. Every word of the training texts has a vector, however
many there are.

Frequencies and the pairs to learn from are counted over every training
document. Classes are learned at once, the words within them in parallel from
counts that stay distributed. The vectors of frequent words go to all tasks;
rarer words, of which there is no bound, meet theirs in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.tables import read_table, remainder, stored
from linewise.llm.tokens import Words, slices, words

MODEL_WORDS = 1022
END = MODEL_WORDS
# Further classes, which share out the other words by frequency. The last one
# also holds the words that no training text has.
SHARED_CLASSES = 256
CLASSES = MODEL_WORDS + 1 + SHARED_CLASSES
RAREST = CLASSES - 1
# Within a class, words are predicted from groups of classes that are followed by much the same.
CONTEXTS, CONTEXT_DIMENSIONS = 128, 24
# A word is taken to have been seen so many more times, in the contexts usual for its class.
USUAL_CONTEXTS = 5
# So many words, the most frequent ones, are looked up in every task.
FREQUENT_WORDS = 1 << 18
HELD_OUT_FOLDS = 5


@dataclass
class Vocabulary:
    """The most frequent training words, sorted by fingerprint, and totals over all training tokens."""

    code: np.ndarray
    count: np.ndarray
    model_class: np.ndarray
    n_tokens: int
    n_distinct: int
    n_texts: int

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not in this table) and model class of each word."""
        if not len(self.code):
            return np.zeros(len(codes), np.int64), np.full(len(codes), RAREST)
        at = np.minimum(np.searchsorted(self.code, codes), len(self.code) - 1)
        found = self.code[at] == codes
        return np.where(found, self.count[at], 0), np.where(found, self.model_class[at], RAREST)


def count_words(texts: DataFrame) -> DataFrame:
    """``(code, n)``: how often each word, by its fingerprint, occurs in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_waiting = [], 0

        def merged() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])

        for part in slices(batches, "text"):
            waiting.append(words(part.column("text"), lower=True).code)
            n_waiting += len(waiting[-1])
            if n_waiting > 4_000_000:
                yield merged()
                waiting, n_waiting = [], 0
        yield merged()

    return texts.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def frequent_vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    """The bounded part of the vocabulary that every task holds."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "code").limit(FREQUENT_WORDS).toArrow()
    codes = top["code"].to_numpy().view(np.uint64)
    n = top["n"].to_numpy()
    order = np.argsort(codes)
    # Shared classes hold equally many tokens each.
    before = np.cumsum(n) - n - n[:MODEL_WORDS].sum()
    shared = END + 1 + before * SHARED_CLASSES // max(1, totals[0] - int(n[:MODEL_WORDS].sum()))
    rank = np.arange(len(n))
    # The end of a text is a token too.
    return Vocabulary(codes[order], n[order], np.where(rank < MODEL_WORDS, rank, shared)[order],
                      totals[0] + n_texts, totals[1] + (n_texts > 0), n_texts)


def token_classes(found: Words, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The model classes of all tokens, the end of each text included, and the text each belongs to."""
    n = len(found.first) - 1
    return np.insert(classes, found.first[1:], END), np.insert(found.text_of, found.first[1:], np.arange(n))


def count_pairs(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each model class follows each other one; a text starts as if after the end of another."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for part in slices(batches, "text"):
            found = words(part.column("text"), lower=True)
            tokens, _ = token_classes(found, vocabulary.look_up(found.code)[1])
            total += np.bincount(np.append(END, tokens[:-1]) * CLASSES + tokens, minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    found = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(CLASSES, CLASSES)


def train_model(pairs: np.ndarray, dimensions: int = 24, noise_ratio: int = 20, steps: int = 250,
                rate: float = 0.05) -> np.ndarray:
    """log10 P(next class | class) of a log-bilinear model.

    The model learns to tell the counted pairs from ``noise_ratio`` times as
    many whose second word is drawn by frequency alone. The gradient takes the
    expected noise rather than a draw, so training is exact and repeatable.
    """
    pairs = (pairs + 1e-3 / len(pairs)).astype(np.float32)
    noise = pairs.sum(0) / pairs.sum()
    after = pairs.sum(1, keepdims=True)
    offset = np.log(noise_ratio * noise)
    weight = pairs / after.mean()
    noise_weight = noise_ratio * noise * after / after.mean()
    random = np.random.default_rng(0)
    parameters = [random.normal(0, 0.1, (len(pairs), dimensions)).astype(np.float32),
                  random.normal(0, 0.1, (len(pairs), dimensions)).astype(np.float32), np.log(noise).astype(np.float32)]
    slow, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        before, following, bias = parameters
        real = 1 / (1 + np.exp(np.clip(offset - bias - before @ following.T, -30, 30)))
        error = weight * (1 - real) - noise_weight * real
        for p, g, m, v in zip(parameters, (error @ following, error.T @ before, error.sum(0)), slow, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (1 - step / steps) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    before, following, bias = parameters
    scores = (before @ following.T + bias).astype(np.float64)
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


@dataclass
class Contexts:
    """Groups of classes as contexts: the group of each class, how often each precedes a class, and their vectors."""

    group: np.ndarray
    share: np.ndarray
    vectors: np.ndarray | None = None

    @classmethod
    def of(cls, table: np.ndarray, pairs: np.ndarray) -> Contexts:
        """Groups classes around the most frequent ones by what ``table`` expects after them."""
        follows = 10 ** (table / 2)
        centres = np.argsort(-pairs.sum(1), kind="stable")[:CONTEXTS]
        group = np.argmax(follows @ follows[centres].T, axis=1)
        before = np.zeros((CONTEXTS, CLASSES))
        np.add.at(before, group, pairs)
        before += 1e-3 / CONTEXTS
        return cls(group, (before / before.sum(0)).T.astype(np.float32))

    def scores(self, words_: np.ndarray) -> np.ndarray:
        """For rows of word vectors: how much likelier each context makes the word, as a natural logarithm."""
        words_ = words_.astype(np.float32)
        return words_[:, :-1] @ self.vectors.T + words_[:, -1:]


def previous_classes(found: Words, tokens: np.ndarray) -> np.ndarray:
    """The class of the token before each word."""
    return np.append(END, tokens[:-1])[np.arange(len(found.code)) + found.text_of]


def count_contexts(texts: DataFrame, vocabulary: Vocabulary, contexts: Contexts) -> DataFrame:
    """``(code, context, n)``: how often words of shared classes follow each context, in parts to be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_waiting = [], 0

        def merged() -> pa.RecordBatch:
            code, context = (np.concatenate(c) for c in zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *waiting))
            # Equal pairs come to stand together.
            order = np.lexsort((context, code))
            code, context = code[order], context[order]
            new = np.flatnonzero(np.append(True, (np.diff(code) != 0) | (np.diff(context) != 0))[:len(code)])
            return pa.RecordBatch.from_arrays(
                [pa.array(code[new].view(np.int64)), pa.array(context[new].astype(np.int16)),
                 pa.array(np.diff(np.append(new, len(code))))], ["code", "context", "n"])

        for part in slices(batches, "text"):
            found = words(part.column("text"), lower=True)
            classes = vocabulary.look_up(found.code)[1]
            shared = classes > END
            before = previous_classes(found, token_classes(found, classes)[0])
            waiting.append((found.code[shared], contexts.group[before[shared]]))
            n_waiting += int(shared.sum())
            if n_waiting > 4_000_000:
                yield merged()
                waiting, n_waiting = [], 0
        yield merged()

    return texts.select("text").mapInArrow(count, "code long, context short, n long")


def with_usual(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """The share of each context before each word, drawn towards what is usual for its class where it is rarely seen."""
    return (counts + USUAL_CONTEXTS * usual) / (counts.sum(1, keepdims=True) + USUAL_CONTEXTS)


def train_words(counts: np.ndarray, usual: np.ndarray, vectors: np.ndarray, noise_ratio: int = 20, steps: int = 40,
                rate: float = 0.2) -> np.ndarray:
    """Vectors, the bias last, that tell each word's contexts from those ``usual`` for its class.

    Noise-contrastive like :func:`train_model`, with the contexts' vectors given, so each word is learned by itself.
    """
    real_share = with_usual(counts, usual).astype(np.float32)
    both = real_share + noise_ratio * usual
    inputs = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
    learned = np.zeros((len(counts), inputs.shape[1]), np.float32)
    slow, square = np.zeros_like(learned), np.zeros_like(learned)
    for step in range(1, steps + 1):
        real = 1 / (1 + noise_ratio * np.exp(-np.clip(learned @ inputs.T, -30, 30)))
        g = (real_share - both * real) @ inputs
        slow += 0.1 * (g - slow)
        square += 0.01 * (g * g - square)
        learned += rate * (1 - step / steps) * (slow / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return learned.astype(np.float16)


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), CONTEXT_DIMENSIONS + 1)


def words_with_contexts(counts: DataFrame) -> DataFrame:
    """``(code, contexts, times)``: one row for each word of :func:`count_contexts`."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, context, n = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def gathered(end: int) -> pa.RecordBatch:
            known, at = np.unique(code[:end], return_inverse=True)
            cells, of = np.unique(at * CONTEXTS + context[:end], return_inverse=True)
            first = pa.array(np.searchsorted(cells, np.arange(len(known) + 1) * CONTEXTS).astype(np.int32))
            times = np.bincount(of, n[:end], len(cells)).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(known), pa.ListArray.from_arrays(first, pa.array((cells % CONTEXTS).astype(np.int16))),
                 pa.ListArray.from_arrays(first, pa.array(times))], ["code", "contexts", "times"])

        for batch in batches:
            code, context, n = (np.append(old, np.asarray(new)) for old, new in zip((code, context, n), batch.columns))
            if len(code) > 1 << 17:
                # The last word may go on in the next batch.
                end = int(np.searchsorted(code, code[-1]))
                yield gathered(end)
                code, context, n = code[end:], context[end:], n[end:]
        yield gathered(len(code))

    return counts.repartition("code").sortWithinPartitions("code").mapInArrow(
        gather, "code long, contexts array<short>, times array<long>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and how often each follows each context, some at a time."""
    for batch in batches:
        for a in range(0, batch.num_rows, 1024):
            part = batch.slice(a, 1024)
            contexts, times = part.column("contexts"), part.column("times")
            row = np.repeat(np.arange(part.num_rows), np.diff(np.asarray(contexts.offsets)))
            seen = np.bincount(row * CONTEXTS + np.asarray(contexts.flatten()), np.asarray(times.flatten()), part.num_rows * CONTEXTS)
            yield np.asarray(part.column("code")), seen.reshape(-1, CONTEXTS)


def context_vectors(known: DataFrame, vocabulary: Vocabulary, contexts: Contexts) -> np.ndarray:
    """The directions in which contexts differ most in the words of a class that follow them."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXTS, CONTEXTS))
        for code, seen in _blocks(batches):
            usual = contexts.share[vocabulary.look_up(code.view(np.uint64))[1]]
            unusual = np.log(with_usual(seen, usual) / usual)
            unusual -= unusual.mean(1, keepdims=True)
            total += (unusual * seen.sum(1, keepdims=True)).T @ unusual
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    found = known.mapInArrow(multiply, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(CONTEXTS * CONTEXTS)
    total[found["cell"].to_numpy()] = found["value"].to_numpy()
    leading = np.linalg.eigh(total.reshape(CONTEXTS, CONTEXTS))[1][:, -CONTEXT_DIMENSIONS:]
    return (leading * np.sqrt(CONTEXTS)).astype(np.float32)


def learn_words(known: DataFrame, vocabulary: Vocabulary, contexts: Contexts) -> DataFrame:
    """``(code, n, frequent, vector)`` of every word that shares its class."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code, seen in _blocks(batches):
            count, classes = vocabulary.look_up(code.view(np.uint64))
            vectors = train_words(seen, contexts.share[classes], contexts.vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(code), pa.array(seen.sum(1).astype(np.int64)), pa.array(count > 0),
                 pa.array([v.tobytes() for v in vectors], pa.binary())], ["code", "n", "frequent", "vector"])

    return known.mapInArrow(learn, "code long, n long, frequent boolean, vector binary")


def class_totals(learned: DataFrame, vocabulary: Vocabulary, contexts: Contexts) -> np.ndarray:
    """log10 of what the words of each class add up to after each context, by which their scores are normalised."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, CONTEXTS))
        for batch in batches:
            if not batch.num_rows:
                continue
            classes = vocabulary.look_up(np.asarray(batch.column("code")).view(np.uint64))[1]
            order = np.argsort(classes, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(classes[order]) != 0))
            weighted = np.exp(contexts.scores(_vectors(batch.column("vector")))) * (np.asarray(batch.column("n"))[:, None] + 0.5)
            total[classes[order][first]] += np.add.reduceat(weighted[order], first)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "value"])

    found = (learned.select("code", "n", "vector").mapInArrow(add, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(CLASSES * CONTEXTS)
    total[found["cell"].to_numpy()] = found["value"].to_numpy()
    total = total.reshape(CLASSES, CONTEXTS)
    # Words outside the training texts share the mass of one more distinct word.
    total[RAREST] += 0.5
    # A class of one word, or of none, needs no choice.
    return np.log10(np.where(total > 0, total, 1))


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Adds to each ``doc_id`` the log-probability of its whole text.

    ``n_tokens`` counts words and the end of the text, ``n_known`` those seen
    in ``training``, ``train_tokens`` all training tokens. ``base_score`` is
    the log10 probability under smoothed word frequencies, ``score`` that of
    the language model. A null text is scored as an empty one. Rows may repeat,
    ids may be null.
    """
    counts = stored(count_words(training), "language-model")
    vocabulary = frequent_vocabulary(counts, training.count())
    pairs = count_pairs(training, vocabulary)
    table = train_model(pairs)
    contexts = Contexts.of(table, pairs)
    known = stored(words_with_contexts(count_contexts(training, vocabulary, contexts)), "language-model")
    contexts.vectors = context_vectors(known, vocabulary, contexts)
    learned = stored(learn_words(known, vocabulary, contexts), "language-model")
    totals = class_totals(learned, vocabulary, contexts)
    v = vocabulary
    frequent = learned.where("frequent").select("code", "vector").toArrow().combine_chunks()
    vectors = np.zeros((len(v.code), CONTEXT_DIMENSIONS + 1), np.float16)
    if frequent.num_rows:
        vectors[np.searchsorted(v.code, frequent["code"].to_numpy().view(np.uint64))] = _vectors(frequent["vector"])
    del frequent
    # Words outside the training texts share the mass of one more distinct word.
    base_floor = np.log10(v.n_tokens + 0.5 * (v.n_distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            n = part.num_rows
            found = words(part.column("text"), lower=True)
            count, classes = v.look_up(found.code)
            tokens, text_of = token_classes(found, classes)
            model = np.bincount(text_of, table[np.append(END, tokens[:-1]), tokens], n)
            rare = count == 0
            logs = np.where(rare, 0, np.log10(count + 0.5))
            context = contexts.group[previous_classes(found, tokens)]
            shared = classes > END
            model += np.bincount(found.text_of[shared], (logs - totals[classes, context])[shared], n)
            shared &= ~rare
            of_word = vectors[np.searchsorted(v.code, found.code[shared])].astype(np.float32)
            fit = np.einsum("ij,ij->i", of_word[:, :-1], contexts.vectors[context[shared]]) + of_word[:, -1]
            model += np.bincount(found.text_of[shared], fit / np.log(10), n)
            base = np.bincount(found.text_of, logs, n) + np.log10(v.n_texts + 0.5) - (found.count + 1) * base_floor
            known = np.bincount(found.text_of[~rare], minlength=n) + (v.n_texts > 0)
            # Rows that share an id are told apart by their words, equal rows are divided again at the end.
            marks = np.zeros(n, np.uint64)
            np.add.at(marks, found.text_of, found.code)
            marks = marks.view(np.int64)
            ids = part.column("doc_id")
            at = found.text_of[rare]
            none = pa.nulls(len(at), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([ids, ids.take(pa.array(at))]), pa.array(np.append(marks, marks[at])),
                 pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(found.code[rare].view(np.int64))]),
                 pa.concat_arrays([pa.nulls(n, pa.int16()), pa.array(context[rare].astype(np.int16))]),
                 pa.concat_arrays([pa.array(found.count + 1), pa.nulls(len(at), pa.int64())]),
                 pa.concat_arrays([pa.array(known), pa.nulls(len(at), pa.int64())]),
                 pa.concat_arrays([pa.array(base), none]), pa.concat_arrays([pa.array(model), none])],
                ["doc_id", "mark", "code", "context", "n_tokens", "n_known", "base_score", "score"])

    scored = stored(documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, mark long, code long, context short, n_tokens long, n_known long, base_score double, score double"),
        "language-model")

    @F.arrow_udf("double")
    def fit_of(vector: pa.Array, context: pa.Array) -> pa.Array:
        of_word = _vectors(vector).astype(np.float32)
        fit = np.einsum("ij,ij->i", of_word[:, :-1], contexts.vectors[np.asarray(context)]) + of_word[:, -1]
        return pa.array((fit / np.log(10)).astype(np.float64))

    unseen = F.lit(bytes(2 * (CONTEXT_DIMENSIONS + 1)))
    rare = (scored.where("code is not null").select("doc_id", "mark", "code", "context")
            .join(learned.where("not frequent").select("code", "n", "vector"), "code", "left")
            .select("doc_id", "mark", F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("part"),
                    fit_of(F.coalesce("vector", unseen), "context").alias("fit"),
                    F.col("n").isNotNull().cast("long").alias("n_known")))
    whole = scored.where("code is null").drop("code", "context")
    together = (whole.withColumn("copies", F.lit(1))
                .unionByName(rare.select("doc_id", "mark", "n_known", F.col("part").alias("base_score"),
                                         (F.col("part") + F.col("fit")).alias("score")), allowMissingColumns=True)
                .groupBy("doc_id", "mark")
                .agg(F.sum("copies").alias("copies"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]))
    return together.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        *[(F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score")])


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document of the corpus with a model of the documents outside the held-out fold."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), HELD_OUT_FOLDS) == 1
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
