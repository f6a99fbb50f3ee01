"""Following links between rows without ever holding all of them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.workspace import materialize


def follow_to_roots(links: DataFrame) -> DataFrame:
    """(id, root) for every ``id`` of ``links`` (id, to): where a chain of links ends.

    An id has one link at most, and no chain comes back to itself. Every pass doubles how far
    the links reach.
    """
    while True:
        up = links.select(F.col("id").alias("to"), F.col("to").alias("above"))
        links = materialize(links.join(up, "to", "left").select("id", F.coalesce("above", "to").alias("to"), F.col("above").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("id", F.col("to").alias("root"))
        links = links.drop("moved")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) for every ``id`` of ``links`` (id, to; to < id), root being its component's
    smallest id; the roots themselves are not listed.

    Each pass keeps an id's link to its smallest neighbour and redirects its other links there,
    so ids only fall and the links end as a forest.
    """
    while True:
        nearest = links.groupBy("id").agg(F.min("to").alias("parent"))
        moved = F.col("to") > F.col("parent")
        turned = links.join(nearest, "id").select(F.when(moved, F.col("to")).otherwise(F.col("id")).alias("id"), F.col("parent").alias("to"), moved.alias("moved"))
        turned = materialize(turned.groupBy("id", "to").agg(F.max("moved").alias("moved")))
        links = turned.drop("moved")
        if turned.where("moved").isEmpty():
            break
    return follow_to_roots(links)
