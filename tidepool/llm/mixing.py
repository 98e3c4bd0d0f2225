"""Sampling documents so that their tokens meet target shares.

Documents fall into cells of source, language and topic. Iterative proportional
fitting finds a factor for every source, language and topic, so that the
totals of each match their targets. Each document is then drawn as often as the
product of its three factors asks for: cells that need more tokens than they
have repeat documents, so the expected shares of the sample are the targets
themselves. Cells and factors are tables, so there may be any number of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.texts import batch_udf, mix, run_hashes, stored, utf8
from tidepool.sources.tables import read_table

DIMENSIONS = ("source", "lang", "topic")
SMOOTHING = 0.7  # target shares are token shares to this power: small groups gain, large ones yield
KEEP_TOKENS = 0.8
OTHER = "\0other"  # all values that given targets do not name
TOPIC_PLANES = 3
ROUNDS = 200
TOLERANCE = 1e-7


def tokens_and_topic(texts: Column) -> Column:
    """Number of words, and the text's topic: its side of fixed random planes in the space of word hashes."""

    def measure(texts: list[bytes]) -> pa.Array:
        tokens, topics = [], []
        for text in texts:
            hashes = np.unique(run_hashes(text.lower().split(), 1))
            # Each plane gives a word +1 or -1 by one bit of its hash.
            sides = [int(2 * int((mix(hashes) >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)) for bit in range(TOPIC_PLANES)]
            tokens.append(text.split().__len__())
            topics.append("t%d" % sum(side << bit for bit, side in enumerate(sides)))
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(topics, pa.string())], ["tokens", "topic"])

    return batch_udf("tokens long, topic string", lambda: measure)(texts)


def _shares(cells: DataFrame, dimension: str, target: dict[str, float] | None) -> DataFrame:
    """The wanted share of each value of a dimension, not yet adding up to 1."""
    if target is None:
        return cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(SMOOTHING)).alias("share"))
    # What the targets leave over goes to all other values.
    rows = [*((v, float(share)) for v, share in target.items()), (OTHER, max(0.0, 1 - sum(target.values())))]
    return cells.sparkSession.createDataFrame(rows, f"{dimension} string, share double")


def _scaled(table: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    """``table`` with the column ``scale``: the product of its values' factors, 0 for a value without one."""
    for dimension, found in factors.items():
        table = table.join(found.select(dimension, F.col("factor").alias(f"{dimension}_factor")), dimension, "left")
    scale = F.lit(1.0)
    for dimension in factors:
        scale = scale * F.coalesce(f"{dimension}_factor", F.lit(0.0))
    return table.withColumn("scale", scale).drop(*(f"{d}_factor" for d in factors))


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], wanted: float) -> dict[str, DataFrame]:
    """A factor for each value of each dimension.

    ``cells`` has the dimensions and ``tokens``, above 0. Tokens times the
    factors of their cell add up to ``wanted``, and along each dimension to
    the target shares. A value without tokens that may be drawn cannot reach
    its target and is left out, the others keep their proportions. Rounds end
    when all totals match, or when they come no closer because no sample can
    meet all targets: ten rounds then gain less than a tenth.
    """
    shares = {d: _shares(cells, d, targets.get(d)).where("share > 0") for d in DIMENSIONS}
    for d in targets:
        cells = cells.join(shares[d], d, "left_semi")
    if targets:
        cells = stored(cells, "mix-cells")
    goals, factors = {}, {}
    for d in DIMENSIONS:
        reached = shares[d].join(cells.select(d).distinct(), d) if targets else shares[d]
        whole = reached.agg(F.sum("share").alias("whole"))
        goals[d] = stored(reached.join(F.broadcast(whole)).select(d, (F.col("share") / F.col("whole") * wanted).alias("goal")), "mix-goals")
        factors[d] = goals[d].select(d, F.lit(1.0).alias("factor"))
    history = []
    for _ in range(ROUNDS):
        for d in DIMENSIONS:
            others = {o: factors[o] for o in DIMENSIONS if o != d}
            totals = _scaled(cells, others).groupBy(d).agg(F.sum(F.col("tokens") * F.col("scale")).alias("total"))
            new = totals.join(goals[d], d).join(factors[d].select(d, F.col("factor").alias("old")), d)
            factors[d] = stored(new.select(d, (F.col("goal") / F.col("total")).alias("factor"), "old"), "mix-factors")
        moves = [factors[d].select(F.abs(F.col("factor") / F.col("old") - 1).alias("move")) for d in DIMENSIONS]
        worst = moves[0].unionAll(moves[1]).unionAll(moves[2]).agg(F.max("move")).first()[0] or 0.0
        history.append(worst)
        if worst < TOLERANCE or len(history) > 10 and worst > 0.9 * history[-11]:
            break
    return factors


def _group(dimension: str, named: list[str] | None) -> Column:
    """The value whose target a row counts towards: its own, or OTHER if targets are given and do not name it."""
    value = F.coalesce(dimension, F.lit(""))
    return value if named is None else F.when(value.isin(named), value).otherwise(OTHER)


def _token_cells(measured: DataFrame) -> DataFrame:
    """Tokens of each cell that has any.

    The filter stands after the sum: before it, Spark would measure every text
    twice, once for the filter and once for the rows that pass.
    """
    return measured.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")


def _with_draws(docs: DataFrame, targets: dict[str, dict[str, float]] | None, keep_tokens: float) -> DataFrame:
    """Each document as the struct ``row``, with its cell, tokens, expected_copies and drawn copies."""
    targets = targets or {}
    measured = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                           F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("draw"),
                           tokens_and_topic(utf8("text")).alias("found")).select("*", "found.*").drop("found")
    groups = {d: _group(d, sorted(targets[d]) if d in targets else None) for d in DIMENSIONS}
    cells = stored(_token_cells(measured.select("tokens", *(g.alias(d) for d, g in groups.items()))), "mix-cells")
    factors = rake(cells, targets, keep_tokens * (cells.agg(F.sum("tokens")).first()[0] or 0))
    keyed = measured.select("*", *(g.alias(f"{d}_group") for d, g in groups.items()))
    scaled = _scaled(keyed, {f"{d}_group": f.withColumnRenamed(d, f"{d}_group") for d, f in factors.items()})
    draw = F.pmod(F.xxhash64("draw", F.lit("mix")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    whole = F.floor("expected_copies")
    return (scaled.withColumn("expected_copies", F.when(F.col("tokens") > 0, F.col("scale")).otherwise(1.0))
            .withColumn("copies", (whole + (draw < F.col("expected_copies") - whole).cast("int")).cast("int")))


def with_probabilities(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep_tokens: float = KEEP_TOKENS) -> DataFrame:
    """Every document's cell and how often it is drawn.

    ``docs`` needs doc_id, text, source and lang. ``targets`` maps a dimension
    (source, lang or topic) to shares by value; a dimension without targets
    gets its smoothed token shares. A null source or language is the value
    ``""``. Texts without words weigh nothing and are always drawn once.
    Returns doc_id, source, lang, topic, tokens, probability (of being drawn at
    all), expected_copies, copies and sampled. Equal ids share one draw; a null
    id is drawn by its text.
    """
    return _with_draws(docs, targets, keep_tokens).select(
        "row.doc_id", *DIMENSIONS, "tokens", F.least("expected_copies", F.lit(1.0)).alias("probability"), "expected_copies", "copies",
        (F.col("copies") > 0).alias("sampled"))


def sample_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep_tokens: float = KEEP_TOKENS) -> DataFrame:
    """The drawn documents with all their columns, each as often as it was drawn."""
    drawn = _with_draws(docs, targets, keep_tokens).where("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability and the draw of every document."""
    return with_probabilities(read_table(spark, base_dir, "documents"))
