"""Mixing sources to target weights by weighted fair queueing.

The documents of each source stand in a shuffled queue. A document's virtual finish time is the
size of its source's queue up to it, divided by the source's target. All documents are then served
in order of that time until the total budget is spent, so each source gets its share whatever its
size. A document counts as finished once half of it is through, which rounds each source's last
document to the nearer side. A source may be served twice over. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkscrub.functions import qcol
from sparkscrub.llm.groups import settle

WHITE = r"[\x20\x09-\x0D]+"
TIME_PARTS = 4096


def word_count(text: str | Column) -> Column:
    """Words of a text, which end at ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WHITE), "")), F.lit(0)).cast("long")


def share_targets(sizes: DataFrame, weights: tuple[int, ...], budget_percent: int, most_passes: int) -> DataFrame:
    """Targets of sources: the budget by weight, each at most ``most_passes`` times its source's size.

    ``sizes`` has one row per source: ``source, source_size``. Sources take the weights in turn, in
    order of their code points, null last. What a full source leaves over goes to the others by
    weight, until none is above its limit. Sources are few against documents; they are ranked in one task.
    """
    everything = Window.partitionBy(F.lit(0))
    in_order = everything.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    limit = most_passes * F.col("source_size")
    budget = F.sum("source_size").over(everything) * (budget_percent / 100)
    # Sources fill up in order of limit / weight. The level is the target a weight of one gets once
    # all sources that it fills are full.
    filling = everything.orderBy((F.col("_limit") / F.col("_weight")), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
            .withColumn("_limit", limit.cast("double")).withColumn("_budget", budget)
            .withColumn("_full", F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
            .withColumn("_rest", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
            .withColumn("_level", (F.col("_budget") - F.col("_full")) / F.col("_rest"))
            .withColumn("_open", F.col("_level") * F.col("_weight") <= F.col("_limit"))
            .withColumn("_last", F.first(F.when(F.col("_open"), F.col("_level")), ignorenulls=True).over(
                filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_last") * F.col("_weight"), F.col("_limit"))))
            .select("source", "source_size", "target"))


def running_total(rows: DataFrame, within: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` over the rows of ``within`` up to and including each, in order of ``part`` and then ``order``.

    Parts are summed first and only those sums are ranked together, so no task sees a whole group.
    """
    sums = rows.groupBy(*within, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*(within or [F.lit(0)])).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = settle(sums.withColumn("_earlier", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"), "part-sums")
    here = Window.partitionBy(*within, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in [*within, part]]
    return (rows.withColumn("_here", F.sum(value).over(here)).alias("r").join(sums.alias("p"), same)
            .select("r.*", (F.col("_earlier") + F.col("_here")).alias(name)).drop("_here"))


def fair_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = (5, 2, 1), budget_percent: int = 150, most_passes: int = 2,
             seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document is taken.

    Returns two tables. The first has a row per source: ``source``, ``source_size``, ``target`` and
    ``cuts``, the last place in the source's queue that is still taken in each pass. The second has
    a row per input row: ``id_col``, ``source``, ``size`` in words and ``place``, its place in the
    queue. A row is taken once for each cut that is not before its place (see ``times_taken``).

    The order is a hash of the id, a number or a text, so reruns agree. Rows with the same id share a place and are
    taken together. Null and empty texts have size 0 and follow their place. Null sources are a
    source of their own. Other columns are ignored.
    """
    rows = settle(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                              word_count(text_col).alias("size")), "text-sizes")
    rows = rows.withColumn("place", F.struct(F.xxhash64(F.col("id"), F.lit(seed)).alias("hash"), "id"))
    targets = settle(share_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget_percent,
                                   most_passes), "source-targets")
    places = rows.groupBy("source", "place").agg(F.sum("size").alias("size"))
    places = places.withColumn("part", F.shiftright(F.col("place.hash"), 54).cast("int"))
    queued = running_total(places, ["source"], "part", ["place"], "size", "queued")
    passes = (queued.alias("q").join(targets.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source")))
              .select("q.source", "place", "part", "size", "queued", "source_size", "target")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1)))))
    finish = F.when(F.col("target") > 0, (F.col("queued") - F.col("size") / 2 + F.col("pass") * F.col("source_size")) / F.col("target"))
    # Parts of time are even up to 2, then even in the logarithm: a source with a small target finishes late,
    # and its many documents still spread over many parts. Sources without words are served first, in any order.
    even = F.when(F.col("finish") <= 2, F.col("finish")).otherwise(F.log2("finish") + 1)
    timed = (passes.withColumn("finish", F.coalesce(finish, F.lit(0.0)))
             .withColumn("time", F.when(F.col("target") > 0, F.floor(even * TIME_PARTS)).otherwise(F.col("part") - TIME_PARTS).cast("int")))
    timed = settle(timed.select("source", "place", "size", "pass", "finish", "time"), "finish-times")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    served = running_total(timed, [], "time", ["finish", "source", "pass", "place"], "size", "served")
    cuts = (served.where(F.col("served") - F.col("size") / 2 <= budget).groupBy("source", "pass").agg(F.max("place").alias("cut"))
            .groupBy("source").agg(F.collect_list("cut").alias("cuts")))
    sources = (targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
               .select("t.*", "cuts"))
    return settle(sources, "source-cuts"), rows.withColumnRenamed("id", id_col)


def times_taken(place: str | Column = "place", cuts: str | Column = "cuts") -> Column:
    """How often a document at ``place`` is taken, given the cuts of its source."""
    return F.coalesce(F.size(F.filter(cuts, lambda cut: cut >= (F.col(place) if isinstance(place, str) else place))), F.lit(0))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **settings: object) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with all their columns. Texts are not shuffled."""
    seed = settings.setdefault("seed", 11)
    sources, _ = fair_mix(docs, id_col, text_col, source_col, **settings)
    place = F.struct(F.xxhash64(F.col(id_col), F.lit(seed)).alias("hash"), F.col(id_col).alias("id"))
    rows = docs.select(F.struct(*map(qcol, docs.columns)).alias("row"), place.alias("place"), F.col(source_col).cast("string").alias("of"))
    return (rows.join(sources.select("source", "cuts"), F.col("of").eqNullSafe(F.col("source")))
            .withColumn("times", times_taken()).where("times > 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))
