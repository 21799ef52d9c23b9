"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Attach every node's larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return (
        links.join(least, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .where("a > b")
        .unionByName(least.withColumnRenamed("m", "b"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the smallest node of the component.

    `links` has columns a and b of one type.  Each round writes its links to
    shared storage; the number of rounds grows with the logarithm of the
    longest chain.
    """
    links = staged(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.hash("b").cast("long"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        links = staged(_small_star(_large_star(links)))
