"""Mixing sources to target weights, with a cap on repetition.

Each source wants a share of the mix by its weight, but may be repeated only so many
times.  Like water poured into vessels of different heights, what a full source cannot
take is shared out among the others by weight.  A source's target then becomes whole
repetitions of every document and a seeded choice of documents that are taken once
more.  The last of these is either taken in part, so each source meets its target to
the word, or drawn whole or not at all, so no text is cut and the target is met on
average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from railyard.session import cut_lineage

from .stored import stored

WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """``sources`` (source, size, weight) with the target of each.

    The targets add up to the sum of sizes, none exceeds ``max_epochs`` times its
    source, and the sources below that cap share by weight.  Sources are filled in the
    order in which they reach their caps, so running sums over this small table
    replace the repeated clamping.
    """
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    poured = F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = (sources.withColumn("_cap", F.col("size") * float(max_epochs))
               .withColumn("_level", (F.sum("size").over(whole) - poured) / open_weight))
    # From the first source that stays below its cap on, all fill up to the same level.
    level = F.first(F.when(F.col("_level") * F.col("weight") < F.col("_cap"), F.col("_level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return leveled.withColumn("target", F.coalesce(level * F.col("weight"), F.col("_cap"))).drop("_cap", "_level")


def ticket(key: str, seed: int) -> Column:
    """A document's place in the seeded order."""
    return F.xxhash64(F.lit(seed), F.col(key))


def plan_sources(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: float = 3.0, whole: bool = False) -> DataFrame:
    """What each source gives to the mix, from the (source, size, ticket) of documents.

    Sources weigh ``weights`` in turn, in code point order, null last.  Returns source,
    source_size, target, ``epochs`` (whole repetitions), ``cut`` (documents with a
    lower ticket are taken once more) and ``share`` (the part of the document at the
    cut).  With ``whole``, that document is taken whole with the chance of its share, and
    else left out; a hash of its ticket decides.  Tickets are summed in 1,024 ranges first, and only the range with the cut is
    put in order, so no source passes through one task.  Small tables are written out
    before they meet the documents: with their size known, they are broadcast when they
    fit, and a large source is not dealt to one task.
    """
    ranges = cut_lineage(sizes.groupBy("source", F.shiftright("ticket", 54).alias("range")).agg(F.sum("size").alias("size")))
    sources = ranges.groupBy("source").agg(F.sum("size").alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.array(*map(F.lit, weights))[F.pmod(place, F.lit(len(weights)))])
    plan = water_fill(weighted, max_epochs).withColumnsRenamed({"size": "source_size", "source": "_source"}).drop("weight")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = cut_lineage(plan.withColumn("epochs", epochs).withColumn("more", F.round("target") - F.col("epochs") * F.col("source_size")))

    same = F.col("source").eqNullSafe(F.col("_source"))
    order = Window.partitionBy("source").orderBy("range")
    reached = F.sum("size").over(order)
    at_cut = stored(ranges.withColumn("_before", reached - F.col("size")).join(plan.select("_source", "more"), same)
                    .filter((F.col("_before") < F.col("more")) & (F.col("_before") + F.col("size") >= F.col("more")))
                    .select("_source", "range", "_before", "more"), "source-cuts")
    inside = (sizes.groupBy("source", "ticket").agg(F.sum("size").alias("size")).withColumn("_range", F.shiftright("ticket", 54))
              .join(at_cut, same & (F.col("_range") == F.col("range"))))
    upto = F.col("_before") + F.sum("size").over(Window.partitionBy("source").orderBy("ticket"))
    cuts = (inside.withColumn("_upto", upto).filter((F.col("_upto") >= F.col("more")) & (F.col("_upto") - F.col("size") < F.col("more")))
            .select(F.col("_source").alias("_cut_source"), F.col("ticket").alias("cut"),
                    ((F.col("more") - F.col("_upto") + F.col("size")) / F.col("size")).alias("share")))
    if whole:
        draw = F.shiftrightunsigned(F.xxhash64("cut"), 11) * F.lit(2.0 ** -53)
        cuts = cuts.withColumn("share", (draw < F.col("share")).cast("double"))
    return stored(plan.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left").select(
        "_source", "source_size", "target", "epochs", "cut", "share"), "source-plan")


def extra_words() -> Column:
    """Words of a document's last, perhaps partial repetition."""
    return F.when(F.col("ticket") < F.col("cut"), F.col("size")).when(
        F.col("ticket") == F.col("cut"), F.round(F.col("size") * F.col("share"))).otherwise(0).cast("long")


def mix_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0, **plan) -> DataFrame:
    """(key, source, size, source_size, target, epochs, taken) for each document, where
    ``taken`` counts the words the mix takes, repetitions included.

    Null is a source of its own, after all others.  Null and empty texts have no words.
    Rows with the same key are taken alike.  Extra columns are ignored, and an empty
    table gives an empty result.  ``plan`` goes to plan_sources.
    """
    sizes = cut_lineage(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
                                    ticket(key, seed).alias("ticket")))
    planned = sizes.join(plan_sources(sizes, **plan), F.col("source").eqNullSafe(F.col("_source")))
    return planned.select(F.col("key").alias(key), "source", "size", "source_size", "target", "epochs",
                          (F.col("epochs") * F.col("size") + extra_words()).cast("long").alias("taken"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0, **plan) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as the mix takes it.

    A partial repetition holds the text's first words, joined by single blanks; with
    ``whole`` there is none, and every text is as it was.  Texts without a word are left out.  Cases are treated as in mix_sizes.
    """
    names = docs.columns
    row = docs.select(F.struct(*names).alias("_row"), F.col(key).alias("_key"), F.col(source).alias("_of"), F.col(text).alias("_text"))
    row = row.select("_row", "_of", word_count("_text").alias("size"), ticket("_key", seed).alias("ticket"))
    sizes = cut_lineage(row.select(F.col("_of").alias("source"), "size", "ticket"))
    planned = row.join(plan_sources(sizes, **plan), F.col("_of").eqNullSafe(F.col("_source"))).withColumn("_extra", extra_words())
    copies = F.col("epochs") + (F.col("_extra") > 0).cast("long")
    part = F.array_join(F.slice(F.split(F.regexp_replace(F.col("_row")[text], "^" + WHITE, ""), WHITE), F.lit(1), F.col("_extra").cast("int")), " ")
    partial = (F.col("_copy") > F.col("epochs")) & (F.col("_extra") < F.col("size"))
    return (planned.filter((F.col("size") > 0) & (copies > 0)).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
            .select(*[F.when(partial, part).otherwise(F.col("_row")[n]).alias(n) if n == text else F.col("_row")[n].alias(n) for n in names]))
