"""Mix sources to target weights within a token budget.

Weights describe a tree of domains, languages and sources. The budget flows from the root to the
leaves in proportion to the weights; a node that has too few tokens is capped, and what it cannot
use goes to its siblings before it reaches their parents' siblings. Each leaf then gives whole
passes over its documents and a prefix of the next one, each pass in a seeded order of its own.
Only token counts are shuffled; the texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchcast import tables
from matchcast.session import cut_lineage

LEVELS = ("domain", "language", "origin")
# Relative weights among siblings; values that are not listed weigh 1.
WEIGHTS = {
    "domain": {"note": 1.0, "article": 6.0, "book": 3.0},
    "language": {"en": 4.0, "de": 1.5, "fr": 1.5, "es": 1.5},
    "origin": {},
}
MAX_EPOCHS = 4
SLOT_BITS = 12


def with_leaves(docs: DataFrame) -> DataFrame:
    """Add the tree's levels and a token estimate of four bytes each, with one for the end.

    The domain is the text's length class. Null languages and sources are leaves named "".
    """
    tokens = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") / 4
    rows = docs.withColumn("_tokens", F.floor(tokens) + 1)
    return rows.withColumns({
        "_domain": F.when(F.col("_tokens") < 256, "note").when(F.col("_tokens") < 4096, "article").otherwise("book"),
        "_language": F.coalesce("lang", F.lit("")), "_origin": F.coalesce("source", F.lit(""))})


def _weight(level: str, weights: dict) -> Column:
    listed = [x for pair in weights.get(level, {}).items() for x in map(F.lit, pair)]
    return F.coalesce(F.create_map(*listed)[F.col(f"_{level}")], F.lit(1.0)) if listed else F.lit(1.0)


def share_budget(leaves: DataFrame, budget: float, weights: dict = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``leaves`` (levels and ``total`` tokens) plus each leaf's ``budget`` in tokens.

    Siblings share a budget B at one rate per weight: the largest of (B - capacity of the siblings
    that fill up earlier) / (weight of the rest), which caps exactly the nodes that run out.
    """
    paths = [[f"_{level}" for level in LEVELS[:i]] for i in range(len(LEVELS) + 1)]
    given = None
    for parent, path, level in zip(paths, paths[1:], LEVELS):
        nodes = leaves.groupBy(*path).agg((F.sum("total") * max_epochs).cast("double").alias("capacity"))
        nodes = nodes.join(given, parent) if parent else nodes.withColumn("share", F.lit(float(budget)))
        nodes = nodes.withColumn("weight", _weight(level, weights))
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        order = siblings.orderBy(F.col("capacity") / F.col("weight"), f"_{level}")
        earlier = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", (F.col("share") - earlier) / rest)
        given = nodes.select(*path, F.least(
            F.col("capacity"), F.col("weight") * F.max("rate").over(siblings)).alias("share"))
    return leaves.join(given.withColumnRenamed("share", "budget"), paths[-1])


def _place(seed: int, passes: str = "passes") -> Column:
    """Seeded position of a document in the leaf's last, partial pass."""
    return F.xxhash64(F.lit(seed), passes, "doc_id")


def mixture_plan(docs: DataFrame, budget_share: float = 1.0, weights: dict = WEIGHTS,
                 max_epochs: int = MAX_EPOCHS, seed: int = 1) -> DataFrame:
    """One row per leaf: total and budget in tokens, whole passes, and where the last pass ends.

    ``budget_share`` is the budget relative to the tokens of ``docs``. The document that reaches
    the leaf's budget is the last one taken.
    """
    leaf = [f"_{level}" for level in LEVELS]
    rows = cut_lineage(with_leaves(docs).select("doc_id", "_tokens", *leaf))
    leaves = cut_lineage(rows.groupBy(*leaf).agg(F.sum("_tokens").alias("total")))
    budget = budget_share * (leaves.agg(F.sum("total")).first()[0] or 0)
    passes = F.floor(F.col("budget") / F.col("total") + 1e-9)
    plan = share_budget(leaves, budget, weights, max_epochs).withColumn("passes", passes)
    plan = cut_lineage(plan.withColumn("rest", F.col("budget") - F.col("passes") * F.col("total")))

    placed = rows.join(plan.where("rest >= 1"), leaf).withColumn("place", _place(seed))
    placed = placed.withColumn("slot", F.shiftright("place", 64 - SLOT_BITS))
    before = F.coalesce(F.sum("tokens").over(
        Window.partitionBy(*leaf).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slots = placed.groupBy(*leaf, "slot").agg(F.sum("_tokens").alias("tokens")).withColumn("before", before)
    inside = placed.join(slots.select(*leaf, "slot", "tokens", "before"), [*leaf, "slot"]).where(
        (F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
    running = F.coalesce(F.sum("_tokens").over(
        Window.partitionBy(*leaf, "slot").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = inside.withColumn("reached", F.col("before") + running).where("reached < rest").groupBy(*leaf).agg(
        F.max("place").alias("last_place"))
    return cut_lineage(plan.join(ends, leaf, "left").select(*leaf, "total", "budget", "passes", "last_place"))


def apply_mixture(docs: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` plus its leaf, ``_tokens`` and ``_copies``, how often the mixture holds the document.

    The plan's own columns follow with an underscore before their names, so that those of ``docs``
    stay as they are. Rows that repeat an id share its place, so the mixture takes all of them or none.
    """
    plan = plan.withColumnsRenamed({c: f"_{c}" for c in plan.columns if not c.startswith("_")})
    last = F.coalesce(_place(seed, "_passes") <= F.col("_last_place"), F.lit(False))
    return with_leaves(docs).join(plan, [f"_{level}" for level in LEVELS]).withColumn(
        "_copies", (F.col("_passes") + last.cast("long")).cast("int"))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mixture as large as the corpus."""
    docs = tables.read(spark, folder, "documents", ["doc_id", "text", "lang", "source"])
    return apply_mixture(docs, mixture_plan(docs)).select(
        "doc_id", *[F.col(f"_{level}").alias(level) for level in LEVELS], F.col("_tokens").alias("tokens"),
        F.col("_budget").alias("leaf_budget"), F.col("_copies").alias("copies"))
