"""Connected components of a graph given as links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.blocks import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, of all that appear in links (``a``, ``b``).

    In turn every vertex links its larger and its smaller neighbours to the smallest vertex it
    knows, until only stars are left. Each step is a grouping with partial minima and
    a join that Spark can split where one vertex has very many links. Links to itself, repeated
    and reversed ones do no harm; links with a null end are ignored.
    """
    links = stored(links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while before != (state := _state(links)):
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = both.join(least, "a").where("b >= a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*")
        links = stored(links.distinct())
    return links.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), "a").alias("component_id"))
