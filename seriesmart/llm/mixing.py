"""Mix the sources of a corpus to target weights.

Every document has a random place in its source, drawn from a hash of its id. A source
gives its documents in that order until its budget of words is used up, starting over
as often as needed. Where the budget ends is found from sums over ranges of places,
narrowing twice to one 256th, so no task orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.session import stored

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(F.col(text), r"[\x20\x09-\x0D]+"), "")), F.lit(0))


def place(key: str) -> Column:
    """A document's random place in its source, the same on every run."""
    return F.xxhash64(F.col(key), F.lit("mix"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the words
    of all. None gets more than ``max_epochs`` times its own size, and what it can't take
    goes to the others by weight. So every target is ``min(cap, level * weight)`` for one
    common level, which is found where the sources, ordered by cap per weight, fill up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sizes.select("source", "source_size", weight.alias("weight"),
                         (F.col("source_size") * max_epochs).alias("cap"),
                         F.sum("source_size").over(everything).alias("total"))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                        / F.sum("weight").over(onwards))
            # It rises while sources fill up and falls from then on: the largest is the common level.
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(
                F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target")))


def _narrow(rows: DataFrame, cuts: DataFrame, part: Column) -> DataFrame:
    """Cuts ``(source, left)`` moved into the range of places where ``left`` words run out.

    ``part`` names the range of a row. Returns ``(source, left, part, part_size)`` with the
    words left at the start of that range.
    """
    order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", part.alias("part")).agg(F.sum("size").alias("part_size"))
    ended = sums.withColumn("before", F.coalesce(F.sum("part_size").over(order), F.lit(0))).alias("s")
    cuts = cuts.select("source", "left").alias("c")
    return (ended.join(cuts, F.col("s.source").eqNullSafe(F.col("c.source")))
            .filter("before <= left and left < before + part_size")
            .select("s.source", (F.col("left") - F.col("before")).alias("left"), "part", "part_size"))


def _within(rows: DataFrame, cuts: DataFrame, part: Column) -> DataFrame:
    cuts = cuts.select(F.col("source").alias("_source"), "part")
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("_source")) & (part == F.col("part")))
            .select("source", "place", "size"))


def source_cuts(sized: DataFrame) -> DataFrame:
    """Where each source's budget ends, one row per source.

    ``sized(source, place, size)`` has a row per document. Returns ``(source, source_size,
    target, epochs, cut_place, cut_words, cut_size)``: the source gives every document
    ``epochs`` times, those before ``cut_place`` once more, and ``cut_words`` of the
    ``cut_size`` words of the document at that place.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes).withColumn("words", F.round("target").cast("long"))
                     .withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("words div source_size"))
                                 .otherwise(0))
                     .withColumn("left", F.col("words") - F.col("epochs") * F.col("source_size")), "targets")
    rows, cuts = sized, targets.select("source", "left").filter("left > 0")
    for part in (F.shiftright("place", 56), F.shiftright("place", 48), F.col("place")):
        cuts = stored(_narrow(rows, cuts, part), "cuts")
        rows = _within(rows, cuts, part)
    cuts = cuts.select(F.col("source").alias("_source"), F.col("part").alias("cut_place"),
                       F.col("left").alias("cut_words"), F.col("part_size").alias("cut_size"))
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .select("source", "source_size", "target", "epochs", "cut_place", "cut_words", "cut_size"), "ends")


def _with_taken(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """``rows`` with a struct ``mix``: the source's row of ``ends`` and the words ``taken``."""
    cut = F.struct(*ends.columns)
    ends = ends.select(cut.alias("_ends"))
    more = (F.when(F.col("_place") < F.col("_ends.cut_place"), F.col("_size"))
            .when(F.col("_place") == F.col("_ends.cut_place"),
                  F.expr("_size * _ends.cut_words div _ends.cut_size")).otherwise(0))
    return (rows.join(ends, F.col("_source").eqNullSafe(F.col("_ends.source")))
            .withColumn("_taken", F.col("_size") * F.col("_ends.epochs") + more))


def mix_plan(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` per row of ``docs(doc_id, source, text)``.

    ``size`` counts the words of the text, ``taken`` those that the mix takes, repeats
    included; the document at a source's cut gives only the words that still fit, so a
    source's taken words equal its rounded target. Repeated rows with one id share a place
    and split what is left there. Null is a source of its own. A source without words has
    target 0.
    """
    sized = stored(docs.select("doc_id", "source", place("doc_id").alias("place"),
                               word_count("text").cast("long").alias("size")), "sizes")
    rows = sized.select("doc_id", F.col("source").alias("_source"), F.col("place").alias("_place"),
                        F.col("size").alias("_size"))
    return _with_taken(rows, source_cuts(sized.drop("doc_id"))).select(
        "doc_id", F.col("_size").alias("size"), "_ends.source_size", "_ends.target", F.col("_taken").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: repeated or left out, with all their columns.

    Texts stay whole: the document at a source's cut is taken once more if at least half
    of it fits. Documents without words use no budget and stay once.
    """
    columns = docs.columns
    sized = stored(docs.select("source", place("doc_id").alias("place"),
                               word_count("text").cast("long").alias("size")), "sizes")
    rows = docs.select(F.struct(*columns).alias("_row"), F.col("source").alias("_source"),
                       place("doc_id").alias("_place"), word_count("text").cast("long").alias("_size"))
    copies = F.when(F.col("_size") == 0, 1).otherwise(F.round(F.col("_taken") / F.col("_size")).cast("int"))
    return (_with_taken(rows, source_cuts(sized)).withColumn("_copies", copies).filter("_copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*"))
