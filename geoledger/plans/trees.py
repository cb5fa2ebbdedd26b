"""Bottom-up assembly of layer trees as JSON documents.

A tree is built with one aggregation per level instead of recursion: each level
collects its children's finished documents in order and splices them into its
own document as a ``layers`` array.  Leaves and facades come first, then groups whose
members are all finished, up to the outermost ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.operators.closure import reachable
from geoledger.session import stored


def json_value(x: Column) -> Column:
    """JSON text of one value ('null' for NULL)."""
    s = F.to_json(F.struct(x.alias("v")))
    return F.when(x.isNull(), F.lit("null")).otherwise(s.substr(F.lit(6), F.length(s) - 6))


def splice_layers(head_json: Column, child_docs: Column, extra: str = "") -> Column:
    """Append ``,"layers":[...]`` (and raw ``extra`` keys) to a JSON object's text."""
    layers = F.concat(F.lit("["), F.array_join(child_docs, ","), F.lit("]"))
    return F.concat(head_json.substr(F.lit(1), F.length(head_json) - 1), F.lit(',"layers":'), layers,
                    F.lit(extra + "}"))


def ordered_children(edges: DataFrame, edge_kind: str, children: DataFrame, doc_col: str) -> DataFrame:
    """(parent_id, docs) with the children's documents ordered by least edge sort (NULL last), identifier.

    ``children`` has ``dp_id``, ``identifier`` and the document column ``doc_col``.
    Repeated edges to one child count once.
    """
    e = (edges.filter(F.col("edge_kind") == edge_kind)
         .join(children.select(F.col("dp_id").alias("child_id"), F.col("identifier").alias("cid"),
                               F.col(doc_col).alias("cdoc")), "child_id"))
    kids = e.groupBy("parent_id", "child_id", "cid", "cdoc").agg(F.min("sort").alias("sort"))
    return kids.groupBy("parent_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("sort").isNull().alias("n"), "sort", "cid", "child_id", "cdoc"))).alias("s")).select(
        "parent_id", F.transform("s", lambda x: x["cdoc"]).alias("docs"))


def nested_groups(edges: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """Documents of ``groups`` with everything that they contain, to any depth.

    ``groups`` has ``dp_id``, ``identifier``, ``root_published`` and ``head``, the group's own keys as JSON.  ``members`` has the
    finished documents (``doc``) of what is no group.  Groups without members are left out.  Of groups
    that contain each other, none is nested in another.  The number of jobs grows with the depth only.
    """
    listed = edges.filter(F.col("edge_kind") == "list")
    ids = groups.select(F.col("dp_id").alias("child_id"))
    inner = stored(listed.join(ids, "child_id", "left_semi").join(ids.withColumnRenamed("child_id", "parent_id"), "parent_id", "left_semi")
                   .select("parent_id", "child_id").distinct(), "inner-groups")

    def finished(ready: DataFrame, docs: DataFrame) -> DataFrame:
        kids = ordered_children(listed, "list", docs, "doc").withColumnRenamed("parent_id", "dp_id")
        return ready.join(kids, "dp_id").select("dp_id", "identifier", "root_published", splice_layers(F.col("head"), F.col("docs")).alias("doc"))

    if inner.isEmpty():
        return finished(groups, members)
    below = reachable(inner.select(F.col("child_id").alias("node"), F.col("parent_id").alias("top")),
                      inner.select(F.col("parent_id").alias("node"), F.col("child_id").alias("next_node")))
    loops = below.select(F.col("node").alias("parent_id"), F.col("top").alias("child_id"))
    inner, listed = (x.join(loops, ["parent_id", "child_id"], "left_anti") for x in (inner, listed))
    waiting, docs, found = groups, members, None
    while not waiting.isEmpty():
        blocked = inner.join(waiting.select(F.col("dp_id").alias("child_id")), "child_id", "left_semi").select(F.col("parent_id").alias("dp_id"))
        level = stored(finished(waiting.join(blocked, "dp_id", "left_anti"), docs), "group-level")
        waiting = stored(waiting.join(blocked, "dp_id", "left_semi"), "groups-waiting")
        docs, found = docs.unionByName(level), level if found is None else found.unionByName(level)
    return members.limit(0) if found is None else found
