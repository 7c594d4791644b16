"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateau.session import checkpoint_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them.

    `links` has a > b.  The large star moves greater neighbours, the small star smaller ones; each keeps the components.
    """
    sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = sides.join(least, "a")
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Node and the smallest node of its component, for every linked node but the smallest ones.

    `links` has two long columns, a and b.  Large and small stars alternate until each component is one star; every
    step is kept in the checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(name) for name in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct().checkpoint()
    state = None
    while True:
        links = _star(_star(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
