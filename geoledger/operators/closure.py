"""Reachability in the product graph, to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoledger.session import stored


def reachable(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``seeds`` and, with the same other columns, all that ``links`` lead to from them.

    ``seeds`` has a column ``node``, ``links`` the columns ``node`` and ``next_node``.  Each step follows the links
    of the nodes found last and keeps the new ones, so cycles end.  Steps are
    written to the shared folder; the number of jobs grows with the depth only.
    """
    frontier = found = stored(seeds.distinct(), "reachable")
    while True:
        following = links.join(frontier, "node").drop("node").withColumnRenamed("next_node", "node").select(*seeds.columns).distinct()
        frontier = stored(following.join(found, seeds.columns, "left_anti"), "reachable")
        if frontier.isEmpty():
            return found
        found = found.unionByName(frontier)
