"""The product graph is followed to any depth, and cycles end."""

from __future__ import annotations

from geoledger.plans import access, catalog, usage

CHAIN = 10


def _catalog(spark):
    """A made-up chain of ten groups over one dataset view, whose last group also contains the first."""
    ids = [f"g{i}" for i in range(CHAIN)]
    products = spark.createDataFrame(
        [(i, "layergroup", i, i, "root" if i == "g0" else "child", 0) for i in ids] + [("leaf", "datasetview", "leaf", "leaf", "child", 0)],
        "dp_id string, dtype string, identifier string, title string, pub_scope string, transparency int")
    links = [*zip(ids, [*ids[1:], "leaf"], strict=True), (ids[-1], ids[0])]
    edges = spark.createDataFrame([(a, b, "list", 1) for a, b in links], "parent_id string, child_id string, edge_kind string, sort int")
    return products, edges


def test_all_levels_are_published(spark):
    products, edges = _catalog(spark)
    assert catalog.published_products(products, edges).count() == CHAIN + 1


def test_all_levels_expand_to_the_leaf(spark):
    products, edges = _catalog(spark)
    rows = usage.layer_leaves(products, edges).collect()
    assert {r["leaf"] for r in rows} == {"leaf"}
    assert {r["root_id"] for r in rows} == {f"g{i}" for i in range(CHAIN)} | {"leaf"}


def test_read_access_reaches_every_group_above(spark):
    products, edges = _catalog(spark)
    principals = spark.createDataFrame([("r", "role", "reader", [("leaf", "1_read")])],
                                       "principal_id string, kind string, name string, grants array<struct<product_id:string,level:string>>")
    dependencies = spark.createDataFrame([], "dep_id string, links array<struct<dsv_id:string,relation_type:string>>")
    rows = access.resource_roles(principals, products, edges, dependencies).collect()
    assert {r["resource_id"] for r in rows} == {f"g{i}" for i in range(CHAIN)} | {"leaf"}
