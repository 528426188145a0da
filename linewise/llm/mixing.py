"""Mixes the sources of a corpus to target weights by weighted random sampling.

Every source has a target number of words. A source that is too small for its
target is read in complete epochs first; what is left of the target is filled
with a weighted random sample without replacement (Efraimidis and Spirakis,
2006): each document draws an exponential key divided by its quality weight,
and the documents with the smallest keys are taken until the budget is used.

The running sum over a source's keys never needs all of a source in one task.
Keys are summed in ranges first; ranges below the budget are taken whole, those
above it are left out, and only the one range in which the budget ends is put
in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.tables import read_table, stored
from linewise.llm.tokens import WORD

SOURCE_WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
RANGES = 1 << 12
_MARKS = "!\"#$%&*+/<=>@\\^_`{|}~"


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight from 0.05 to 1 that falls with the share of symbol characters; 0.05 for null or empty text."""
    clean = F.try_divide(F.length(F.translate(text, _MARKS, "")), F.length(text))
    return F.greatest(F.lit(0.05), F.coalesce(F.pow(clean, 4), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, weigh ``weights``, repeated as
    often as needed. All targets add up to the size of the corpus. None is above
    ``most_epochs`` times its source; the excess goes to the others by weight.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                           % len(weights) + 1).cast("int"))
    # With x words per unit of weight, a source gets the smaller of x * weight
    # and its cap. Sources reach their caps in the order of cap / weight, so x
    # follows from the first source that stays below its cap; later ones,
    # taken for the first, would give less.
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * float(most_epochs))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("open_words", F.sum("source_size").over(everything) + F.col("cap")
                        - F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("open_weight", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.col("open_words") / F.col("open_weight"))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at") * (1 + 1e-12), F.col("level")))
                        .over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def sampling_columns(size: Column, quality: Column, seed: int = 7) -> list[Column]:
    """``size`` and the sampling ``key`` of a document: an exponential draw from its id, divided by ``quality``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    return [size.alias("size"), (-F.ln(uniform) / quality).alias("key")]


def plan_mix(documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
             most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """What the mix takes from each source, one row per source.

    ``documents`` has ``doc_id``, ``source``, ``size`` and ``key``. The result
    has ``source_size``, ``target``, the number of complete ``epochs``, and
    which documents are taken once more: those up to the position ``upto`` in
    the order of (key, doc_id, size), and the one at ``extra``, whose size fits
    best what is then left of the target.
    """
    documents = documents.select("source", "size", F.struct("key", "doc_id", "size").alias("at"),
                                 F.floor((1 - F.exp(-F.col("key"))) * RANGES).alias("range"))
    sums = stored(documents.groupBy("source", "range").agg(F.sum("size").alias("words")), "mixing")
    targets = (source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_epochs)
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))

    def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
        sources = sources.withColumnRenamed("source", "of")
        return rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    # The budget ends in the first range whose running sum goes beyond it.
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    beyond = F.when(F.col("up_to") > F.col("budget"), F.struct("range", (F.col("up_to") - F.col("words")).alias("before")))
    last = stored(with_source(sums.withColumn("up_to", F.sum("words").over(running)), targets)
                  .groupBy("source", "source_size", "target", "epochs", "budget").agg(F.min(beyond).alias("last")),
                  "mixing")

    ordered = Window.partitionBy("source").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    cut = (with_source(documents, last.select("source", "budget", "last")).where("range = last.range")
           .withColumn("up_to", F.col("last.before") + F.sum("size").over(ordered))
           .groupBy("source").agg(F.max(F.when(F.col("up_to") <= F.col("budget"), F.struct("at", "up_to"))).alias("cut")))
    cut = stored(with_source(last, cut).select(
        "source", F.col("last.range").alias("last_range"), F.col("cut.at").alias("upto"),
        (F.col("budget") - F.coalesce("cut.up_to", "last.before")).alias("left")), "mixing")
    spare = (with_source(documents, cut)
             .where((F.col("range") > F.col("last_range"))
                    | (F.col("range") == F.col("last_range")) & F.coalesce(F.col("at") > F.col("upto"), F.lit(True)))
             .withColumn("miss", F.abs(F.col("size") - F.col("left"))).where("miss < left")
             .groupBy("source").agg(F.min(F.struct("miss", "at")).alias("best")))
    ends = cut.join(spare.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "last_range", "upto", F.col("best.at").alias("extra"))
    return stored(last.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "last", "budget"), "mixing")


def copies_taken(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` (0: not taken) to documents with ``size`` and ``key``."""
    at = F.struct("key", "doc_id", "size")
    spread = F.floor((1 - F.exp(-F.col("key"))) * RANGES)
    more = (F.coalesce(spread < F.col("last_range"), F.lit(False))
            | (F.coalesce(spread == F.col("last_range"), F.lit(False)) & F.coalesce(at <= F.col("upto"), F.lit(False)))
            | F.coalesce(at == F.col("extra"), F.lit(False)))
    plan = plan.withColumnRenamed("source", "of")
    return (documents.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", (F.col("epochs") + more.cast("long")))
            .drop("of", "epochs", "last_range", "upto", "extra"))


def _sized(documents: DataFrame, *columns: str | Column) -> DataFrame:
    return documents.select(*columns, "doc_id", "source",
                            *sampling_columns(word_count(F.col("text")), text_quality(F.col("text"))))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: every taken document with all its columns, once per copy.

    Documents are whole, so a source misses its target by less than one of its
    documents. The result depends on ids, sources and texts alone, so reruns
    agree. Documents with a null id or source take part like any other, a null
    or empty text has no words, and repeated rows are taken or left together.
    """
    plan = plan_mix(stored(_sized(documents), "mixing"))
    taken = copies_taken(_sized(documents, F.struct("*").alias("document")), plan)
    return taken.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus, how many of its words the mix takes."""
    sized = stored(_sized(read_table(spark, tables_dir, "documents")), "mixing")
    return copies_taken(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
