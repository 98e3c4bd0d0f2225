"""What each of five text filters removes, in every order in which they could run.

A document's outcome in all orders follows from the set of filters that it
fails. So documents are first counted by that set, which leaves at most 32 cells
for each part of the corpus. Every cell is then folded over all 120 orders with
higher-order functions, and the cells' results are added up step by step.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
SPACE = r"[\x20\x09-\x0D]+"

# The steps of every order for documents that fail the filters in ``mask``: which
# filter runs, whether they fail it, and whether one before it removed them.
STEPS = """
    flatten(transform(orders, o -> transform(sequence(1, length(o)), i -> named_struct(
        'filter_order', o,
        'step', i,
        'letter', substr(o, i, 1),
        'fails', mask LIKE concat('%', substr(o, i, 1), '%'),
        'gone', aggregate(sequence(1, i), false, (gone, k) -> gone OR (k < i AND mask LIKE concat('%', substr(o, k, 1), '%')))))))
"""


def text_failures(text: Column) -> Column:
    """Letters of the filters that a text fails by itself.

    A: under 200 words. B: fewer than half of its words are distinct. C: over
    3 % of its characters are A-Z. D: it holds one of #$%&*|.
    """
    words = F.array_remove(F.split(text, SPACE, -1), "")
    fails = {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text), "D": text.rlike(r"[#$%&*|]")}
    return F.concat(*(F.when(failed, letter).otherwise("") for letter, failed in fails.items()))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part counted by the filters they fail: part, mask, n, good, toxic.

    Filter E fails a text that a smaller doc_id has too. Equal texts fail the
    same other filters, so they are counted together before they meet, and a
    large group of copies shuffles a few rows a task.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("digest"), text_failures(text).alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = facts.join(marks, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    groups = judged.groupBy("digest", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("least"), "part", "good", "toxic"))
    first = F.when(F.col("place") == 1, 1).otherwise(0)
    split = groups.withColumn("place", place).select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", first.cast("long").alias("n")), F.struct(F.concat("mask", F.lit("E")).alias("mask"), (F.col("n") - first).alias("n")))).alias("cell"))
    return split.where("cell.n > 0").groupBy("part", "cell.mask").agg(
        F.sum("cell.n").alias("n"), *(F.sum(F.when(F.col(c), F.col("cell.n")).otherwise(0)).alias(c) for c in ("good", "toxic")))


def audit_orders(cells: DataFrame) -> DataFrame:
    """Counts of every step of every order, for each part.

    kept and removed are what the step leaves and takes; redundant documents
    fail its filter but were removed before; unique_fails fail no other filter;
    good_lost and toxic_lost are removed ones so labelled. shapley is what the
    step's filter removes, summed over all orders.
    """
    orders = F.array(*map(F.lit, ORDERS))
    # The outer form, since the plain one lets the optimizer fold every text before counting to see whether it has steps.
    steps = cells.withColumn("orders", orders).withColumn("steps", F.expr(STEPS)).select("part", "mask", "n", "good", "toxic", F.inline_outer("steps"))
    removed = F.expr("fails AND NOT gone")
    values = [(F.expr("NOT fails AND NOT gone"), "n"), (removed, "n"), (F.expr("fails AND gone"), "n"),
              (F.col("mask") == F.col("letter"), "n"), (removed, "good"), (removed, "toxic")]
    sums = steps.groupBy("part", "filter_order", "step", "letter").agg(
        *(F.sum(F.when(when, F.col(what)).otherwise(0)).alias(name) for name, (when, what) in zip(COUNTS, values)))
    shapley = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return sums.select("part", "filter_order", "step", *COUNTS, shapley.alias("shapley"))


def filter_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit over all documents, by language.

    Null texts count as empty and null languages as an empty name. Of rows that
    share the least doc_id of a text, one counts as the first. An empty table
    gives no rows.
    """
    return audit_orders(failure_cells(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")))
