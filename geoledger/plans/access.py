"""Access control: memberships, role levels per resource, effective permissions, request decisions.

Link lists live on the principal rows (``group_ids``, ``role_ids``,
``grants``).  They are exploded into link tables and joined by id; every
aggregation happens before the next join (user -> role pairs are
de-duplicated before they meet resources), so users x groups x roles is never
materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.operators.closure import reachable
from geoledger.plans import catalog as K

READ = "1_read"
READ_WRITE = "2_read_write"


def _kind(principals: DataFrame, kind: str) -> DataFrame:
    return principals.filter(F.col("kind") == kind)


def _member_names(principals: DataFrame, owner_kind: str, list_col: str, target_kind: str) -> DataFrame:
    """(principal_id, names) for owners of ``owner_kind``: sorted distinct names of resolved members."""
    links = _kind(principals, owner_kind).select(
        "principal_id", F.explode(list_col).alias("target_id"))
    targets = _kind(principals, target_kind).select(F.col("principal_id").alias("target_id"),
                                                    F.col("name").alias("target_name"))
    return links.join(targets, "target_id").groupBy("principal_id").agg(
        F.array_sort(F.collect_set("target_name")).alias("names"))


def user_memberships(principals: DataFrame) -> DataFrame:
    """Every user with the names of their groups and of their directly assigned roles."""
    users = _kind(principals, "user").select("principal_id", "name")
    g = _member_names(principals, "user", "group_ids", "group").withColumnRenamed("names", "groups")
    r = _member_names(principals, "user", "role_ids", "role").withColumnRenamed("names", "roles")
    return users.join(g, "principal_id", "left").join(r, "principal_id", "left")


def group_roles(principals: DataFrame) -> DataFrame:
    """Every group with the names of its roles (NULL if none resolves)."""
    groups = _kind(principals, "group").select("principal_id", "name")
    r = _member_names(principals, "group", "role_ids", "role").withColumnRenamed("names", "roles")
    return groups.join(r, "principal_id", "left")


def _level_rank(level):
    return F.when(level == READ_WRITE, 2).when(level == READ, 1)


def _rank_level(rank):
    return F.when(rank == 2, F.lit(READ_WRITE)).when(rank == 1, F.lit(READ))


def direct_grants(principals: DataFrame) -> DataFrame:
    """(resource_id, role_name, rank) of direct grants, the highest per resource and role name."""
    g = _kind(principals, "role").select(F.col("name").alias("role_name"), F.explode("grants").alias("g"))
    g = g.select(F.col("g.product_id").alias("resource_id"), "role_name",
                 _level_rank(F.col("g.level")).alias("rank")).filter(F.col("rank").isNotNull())
    return g.groupBy("resource_id", "role_name").agg(F.max("rank").alias("rank"))


def resource_roles(principals: DataFrame, products: DataFrame, edges: DataFrame,
                   dependencies: DataFrame) -> DataFrame:
    """Permission level of each role on each product or dependency.

    Direct grants count as given.  Read access is derived for a facade whose
    every child has a direct level, for a group or map with any child that has
    a level (direct or derived, at any depth), and for a dependency linking any dataset with
    a direct level.  The highest of direct and derived wins.
    """
    direct = direct_grants(principals)
    has = direct.select(F.col("resource_id").alias("child_id"), "role_name")

    fac_edges = (edges.filter(F.col("edge_kind") == "facade").filter(F.col("child_id").isNotNull())
                 .join(products.filter(F.col("dtype") == K.FACADE).select(F.col("dp_id").alias("parent_id")),
                       "parent_id", "left_semi")
                 .select("parent_id", "child_id").distinct())
    n_children = fac_edges.groupBy("parent_id").agg(F.count("*").alias("n"))
    fac = (fac_edges.join(has, "child_id").groupBy("parent_id", "role_name").agg(F.count("*").alias("k"))
           .join(n_children, "parent_id").filter(F.col("k") == F.col("n"))
           .select(F.col("parent_id").alias("resource_id"), "role_name", F.lit(1).alias("rank")))

    lst_edges = (edges.filter(F.col("edge_kind") == "list").filter(F.col("child_id").isNotNull())
                 .join(products.filter(F.col("dtype").isin(K.LAYERGROUP, K.MAP))
                       .select(F.col("dp_id").alias("parent_id")), "parent_id", "left_semi")
                 .select("parent_id", "child_id").distinct())
    any_level = has.unionByName(fac.select(F.col("resource_id").alias("child_id"), "role_name")).distinct()
    parents = lst_edges.select(F.col("child_id").alias("node"), F.col("parent_id").alias("next_node"))
    holders = any_level.join(lst_edges, "child_id").select(F.col("parent_id").alias("node"), "role_name")
    lst = reachable(holders, parents).select(F.col("node").alias("resource_id"), "role_name", F.lit(1).alias("rank"))

    dep_links = (dependencies.select("dep_id", F.explode("links.dsv_id").alias("child_id"))
                 .filter(F.col("child_id").isNotNull()).distinct())
    dep = (dep_links.join(has, "child_id").select(F.col("dep_id").alias("resource_id"), "role_name")
           .distinct().withColumn("rank", F.lit(1)))

    allr = direct.unionByName(fac).unionByName(lst).unionByName(dep)
    return allr.groupBy("resource_id", "role_name").agg(
        _rank_level(F.max("rank")).alias("perm_level"))


def role_permissions(principals: DataFrame, products: DataFrame, edges: DataFrame,
                     dependencies: DataFrame) -> DataFrame:
    """Per role, each resource name with writability, in long form.

    Resource names are product identifiers or report/dependency names up to
    the first dot.  When several resources share a name, write wins.
    """
    rr = resource_roles(principals, products, edges, dependencies)
    names = (products.select(F.col("dp_id").alias("resource_id"), F.col("identifier").alias("resource"))
             .unionByName(dependencies.select(F.col("dep_id").alias("resource_id"),
                                              F.split_part(F.col("name"), F.lit("."), F.lit(1))
                                              .alias("resource"))))
    j = rr.join(names, "resource_id")
    return j.groupBy(F.col("role_name").alias("role"), "resource").agg(
        F.bool_or(F.col("perm_level") == READ_WRITE).alias("writable"))


def user_roles(principals: DataFrame) -> DataFrame:
    """Distinct (user_name, role_name): direct roles and roles of the user's groups."""
    users = _kind(principals, "user")
    groups = _kind(principals, "group").select(F.col("principal_id").alias("group_id"), "role_ids")
    roles = _kind(principals, "role").select(F.col("principal_id").alias("role_id"),
                                              F.col("name").alias("role_name"))
    direct = users.select(F.col("name").alias("user_name"), F.explode("role_ids").alias("role_id"))
    via = (users.select(F.col("name").alias("user_name"), F.explode("group_ids").alias("group_id"))
           .distinct().join(groups, "group_id")
           .select("user_name", F.explode("role_ids").alias("role_id")))
    return direct.unionByName(via).distinct().join(roles, "role_id").select("user_name", "role_name").distinct()


def effective_permissions(principals: DataFrame, products: DataFrame, edges: DataFrame,
                          dependencies: DataFrame, common_resources=()) -> DataFrame:
    """Every user's resources through direct and group roles; write wins over read.

    ``common_resources`` names resources every user may read.
    """
    rp = role_permissions(principals, products, edges, dependencies).withColumnRenamed("role", "role_name")
    ur = user_roles(principals)
    eff = ur.join(rp, "role_name").groupBy("user_name", "resource").agg(
        F.bool_or("writable").alias("writable"))
    if common_resources:
        # The common names are a short parameter list, expanded on each user row from literals.
        users = _kind(principals, "user").select(F.col("name").alias("user_name")).distinct()
        base = users.select("user_name", F.explode(F.array(*[F.lit(str(r)) for r in common_resources]))
                            .alias("resource"), F.lit(False).alias("writable"))
        eff = eff.unionByName(base).groupBy("user_name", "resource").agg(
            F.bool_or("writable").alias("writable"))
    return eff


def authorize_requests(request_log: DataFrame, principals: DataFrame, products: DataFrame,
                       edges: DataFrame, dependencies: DataFrame, common_resources=()) -> DataFrame:
    """Label each request allowed, denied or unknown_user against the effective permissions.

    Every requested layer must be a resource of the user (writable for edits).
    Anonymous requests hold only the common resources.
    """
    req = request_log.select("req_id", "user_name", "action", "layers").dropDuplicates(["req_id"])
    eff = effective_permissions(principals, products, edges, dependencies, common_resources)
    if common_resources:
        spark = principals.sparkSession
        anon = spark.createDataFrame([(None, r, False) for r in common_resources],
                                     "user_name string, resource string, writable boolean")
        eff = eff.unionByName(anon)
    items = req.select("req_id", "user_name", "action", F.explode("layers").alias("resource"))
    e = eff.select(F.col("user_name").alias("eu"), F.col("resource").alias("er"), "writable")
    checked = items.join(e, F.col("eu").eqNullSafe(F.col("user_name")) & (F.col("er") == F.col("resource")),
                         "left")
    ok = F.when(F.col("action") == "edit", F.coalesce(F.col("writable"), F.lit(False))) \
        .otherwise(F.col("writable").isNotNull())
    decided = checked.groupBy("req_id").agg(F.bool_and(ok).alias("all_ok"))
    known = _kind(principals, "user").select(F.col("name").alias("known_name")).distinct()
    out = (req.join(decided, "req_id", "left")
           .join(known, F.col("user_name") == F.col("known_name"), "left"))
    decision = (F.when(F.col("user_name").isNotNull() & F.col("known_name").isNull(), F.lit("unknown_user"))
                .when(F.coalesce(F.col("all_ok"), F.lit(True)), F.lit("allowed"))
                .otherwise(F.lit("denied")))
    return out.select("req_id", "user_name", "action", decision.alias("decision"))


def writable_datasets(principals: DataFrame, products: DataFrame) -> DataFrame:
    """Dataset views whose highest grant over all roles is read-write."""
    g = _kind(principals, "role").select(F.explode("grants").alias("g")).select(
        F.col("g.product_id").alias("dp_id"), _level_rank(F.col("g.level")).alias("rank"))
    best = g.groupBy("dp_id").agg(F.max("rank").alias("rank")).filter(F.col("rank") == 2)
    dsv = products.filter(F.col("dtype") == K.DATASETVIEW).select("dp_id")
    return best.join(dsv, "dp_id", "left_semi").select(
        "dp_id", F.lit(True).alias("creatable"), F.lit(True).alias("updatable"), F.lit(True).alias("deletable"))


def permission_resources(products: DataFrame, edges: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Resources the permission service knows, one row per (kind, name).

    Rasters with a display template (no attributes; one row per distinct
    template, as the service groups by it), table views with their attribute
    names, facades and groups with their child identifiers.  Maps are not
    resources.  No deletion filter is applied, as the service does not.
    """
    rasters = products.filter(F.col("dtype") == K.RASTERVIEW).select("dp_id", "identifier")
    disp = (dependencies.filter(F.col("display_template").isNotNull())
            .select("display_template", F.explode("links").alias("l"))
            .filter(F.col("l.relation_type") == "1_display")
            .select(F.col("l.dsv_id").alias("dp_id"), "display_template"))
    r = (rasters.join(disp, "dp_id").select("identifier", "display_template").distinct()
         .select(F.lit("raster").alias("kind"), F.col("identifier").alias("name"),
                 F.array().cast("array<string>").alias("attributes"),
                 F.lit(None).cast("array<string>").alias("children")))
    attrs = K.view_attributes(products)
    tv = (products.filter(F.col("dtype") == K.DATASETVIEW).select("dp_id", "identifier")
          .join(attrs, "dp_id")
          .select(F.lit("tableview").alias("kind"), F.col("identifier").alias("name"),
                  F.col("attr_names").alias("attributes"), F.lit(None).cast("array<string>").alias("children")))
    ident = products.select(F.col("dp_id").alias("child_id"), F.col("identifier").alias("cid"))
    kids = (edges.join(ident, "child_id").groupBy("parent_id")
            .agg(F.array_sort(F.collect_set("cid")).alias("children")))
    parents = (products.filter(F.col("dtype").isin(K.FACADE, K.LAYERGROUP))
               .join(kids, F.col("dp_id") == F.col("parent_id"))
               .select(F.when(F.col("dtype") == K.FACADE, F.lit("facade")).otherwise(F.lit("layergroup"))
                       .alias("kind"), F.col("identifier").alias("name"),
                       F.lit(None).cast("array<string>").alias("attributes"), "children"))
    return r.unionByName(tv).unionByName(parents)
