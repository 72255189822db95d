"""Persons with significant control (PSC): current statements, verification, ownership graph.

Corporate PSC statements form a directed graph ``company -> owner``. Reachability reads
are breadth-first searches in rounds of joins: exposure and ultimate owners extend only
the frontier found in the previous round (semi-naive evaluation), cycles use colouring
with a trim of acyclic nodes. Every round is checkpointed so the lineage stays one round
deep; rounds are bounded by the longest shortest path, which is short for real
ownership chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_ledger.functions.columns import strip_unicode
from snapshot_ledger.operators.ordered import DAY_SECONDS, next_row, time_bucket
from snapshot_ledger.session import checkpoint_root

CORPORATE = "corporate-entity-person-with-significant-control"


def _verification(col):
    return F.lower(strip_unicode(col))


def _rank_order() -> list:
    """Tie order among distinct records of one statement fetched at the same time."""
    return [
        F.col("fetched_at"),
        F.col("ceased_on").isNotNull(),
        F.col("ceased_on"),
        F.coalesce(_verification(F.col("verification_status")) == "verified", F.lit(False)),
    ]


PSC_COLUMNS = [
    "psc_id",
    "company_number",
    "kind",
    "name",
    "owner_company_number",
    "natures_of_control",
    "notified_on",
    "ceased_on",
    "verification_status",
    "fetched_at",
]


def psc_current(records: DataFrame, per_fetch: bool = False) -> DataFrame:
    """Newest record per statement with the verification status normalised.

    With ``per_fetch``, the record that counted after each fetch of the statement.
    """
    pick = F.max_by(F.struct(*[F.col(c) for c in PSC_COLUMNS]), F.struct(*_rank_order()))
    latest = records.groupBy("psc_id", *(["fetched_at"] if per_fetch else [])).agg(pick.alias("_r")).select("_r.*")
    return latest.select(
        "psc_id",
        "company_number",
        "kind",
        "name",
        "owner_company_number",
        _verification(F.col("verification_status")).alias("verification"),
        "notified_on",
        "ceased_on",
        "fetched_at",
        F.col("ceased_on").isNull().alias("active"),
    )


def psc_unverified_direct(current: DataFrame) -> DataFrame:
    """Per company, active statements and those not identity-verified."""
    active = current.filter(F.col("active"))
    unverified = ~F.coalesce(F.col("verification") == "verified", F.lit(False))
    return (
        active.groupBy("company_number")
        .agg(F.count(F.lit(1)).alias("active_pscs"), F.count_if(unverified).alias("unverified"))
        .withColumn("all_verified", F.col("unverified") == 0)
    )


def owner_key(col):
    """Owner number cleaned for matching: trimmed, ASCII letters upper-cased."""
    return F.translate(strip_unicode(col), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def ownership_edges(current: DataFrame, records: DataFrame) -> DataFrame:
    """Company-to-owner edges from active corporate statements: ``company_number,
    owner_key, psc_count, known_owner``."""
    corporate = current.filter(
        F.col("active") & (F.col("kind") == CORPORATE) & F.col("owner_company_number").isNotNull()
    ).select("company_number", owner_key(F.col("owner_company_number")).alias("owner_key"))
    edges = corporate.groupBy("company_number", "owner_key").agg(F.count(F.lit(1)).alias("psc_count"))
    known = records.select(F.col("company_number").alias("owner_key")).distinct().withColumn("known_owner", F.lit(True))
    return edges.join(known, "owner_key", "left").select(
        "company_number", "owner_key", "psc_count", F.coalesce("known_owner", F.lit(False)).alias("known_owner")
    )


def _fixpoint(step, start: DataFrame) -> DataFrame:
    """Apply ``step`` until the labels stop changing; each round is checkpointed."""
    current = start.checkpoint(eager=True)
    while True:
        updated = step(current).checkpoint(eager=True)
        changed = updated.exceptAll(current).limit(1).count()
        current = updated
        if changed == 0:
            return current


def ownership_chain_exposure(records: DataFrame, edges: DataFrame, direct: DataFrame) -> DataFrame:
    """Whether each company, or any owner reachable from it, has an unverified PSC, with
    the fewest edges to the nearest such company and that company (smallest number on
    ties).

    A breadth-first search from every directly exposed company backwards along the
    edges: round ``d`` extends only the companies first reached in round ``d - 1``, each
    newly reached company keeps the smallest ``via`` offered to it in that round, and
    companies reached earlier are removed by an anti-join. Each round's work is
    proportional to the edges leaving the frontier, not to all labels.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    nodes = records.select("company_number").distinct()
    links = edges.select("company_number", "owner_key").checkpoint(eager=True)
    frontier = direct.filter(F.col("unverified") > 0).select(
        "company_number", F.lit(0).alias("distance"), F.col("company_number").alias("via")
    ).checkpoint(eager=True)
    found = [frontier]
    seen = frontier.select("company_number")
    distance = 0
    while frontier.limit(1).count() > 0:
        distance += 1
        offered = links.join(frontier.select(F.col("company_number").alias("owner_key"), "via"), "owner_key")
        reached = offered.groupBy("company_number").agg(F.min("via").alias("via"))
        frontier = (
            reached.join(seen, "company_number", "left_anti")
            .select("company_number", F.lit(distance).alias("distance"), "via")
            .checkpoint(eager=True)
        )
        found.append(frontier)
        seen = seen.unionByName(frontier.select("company_number")).checkpoint(eager=True)
    labels = found[0]
    for more in found[1:]:
        labels = labels.unionByName(more)
    joined = nodes.join(labels, "company_number", "left")
    return joined.select(
        "company_number",
        F.col("distance").isNotNull().alias("exposed"),
        F.col("distance").cast("int").alias("distance"),
        F.col("via").alias("exposed_via"),
    )


def ultimate_owners(edges: DataFrame) -> DataFrame:
    """Top-of-chain owners reachable from each owned company with the fewest edges:
    ``company_number, ultimate_owner, depth``. Owners without an outgoing edge
    (including unknown and foreign numbers) are ultimate.

    A breadth-first search outwards from the ultimate owners: round ``d`` extends only
    the pairs first found in round ``d - 1`` by one edge and drops pairs already found
    (whose depth is smaller), so the rounds stop once no new pair appears.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select("company_number", "owner_key").distinct().checkpoint(eager=True)
    has_out = links.select(F.col("company_number").alias("owner_key")).distinct()
    frontier = links.join(has_out, "owner_key", "left_anti").select(
        "company_number", F.col("owner_key").alias("ultimate_owner"), F.lit(1).alias("depth")
    ).checkpoint(eager=True)
    found = frontier
    depth = 1
    while frontier.limit(1).count() > 0:
        depth += 1
        further = links.join(frontier.withColumnRenamed("company_number", "owner_key"), "owner_key").select(
            "company_number", "ultimate_owner"
        ).distinct()
        fresh = further.join(found.select("company_number", "ultimate_owner"), ["company_number", "ultimate_owner"], "left_anti")
        frontier = fresh.withColumn("depth", F.lit(depth)).checkpoint(eager=True)
        found = found.unionByName(frontier).checkpoint(eager=True)
    return found.select("company_number", "ultimate_owner", F.col("depth").cast("int"))


def _live(links: DataFrame, nodes: DataFrame) -> DataFrame:
    return links.join(nodes.withColumnRenamed("node", "src"), "src", "left_semi").join(
        nodes.withColumnRenamed("node", "dst"), "dst", "left_semi"
    )


def _trim(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop, until none is left, nodes without a live incoming or outgoing edge: they lie
    on no cycle. Each round is one join and one aggregation."""
    current = nodes.checkpoint(eager=True)
    while True:
        live = _live(links, current)
        keep = live.select(F.col("src").alias("node")).intersect(live.select(F.col("dst").alias("node")))
        kept = keep.checkpoint(eager=True)
        if kept.count() == current.count():
            return kept
        current = kept


def ownership_cycles(edges: DataFrame) -> DataFrame:
    """Companies that own themselves through a loop: ``company_number, cycle_id,
    cycle_size``, where a cycle group is a strongly connected set of two or more
    companies, or one company owning itself.

    Strongly connected sets are found by colouring: every node takes the smallest node
    that reaches it (a fixpoint of forward min-propagation); each colour's root collects
    the nodes of its colour that reach it back. Those sets are final; the rest repeat.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col("company_number").alias("src"), F.col("owner_key").alias("dst")).distinct().checkpoint(eager=True)
    remaining = _trim(links, links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct())
    found = []
    while remaining.limit(1).count() > 0:
        live = _live(links, remaining)
        start = remaining.select("node", F.col("node").alias("color"))

        def forward(colors: DataFrame, live=live) -> DataFrame:
            pushed = live.join(colors.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "color")
            return colors.unionByName(pushed).groupBy("node").agg(F.min("color").alias("color"))

        colors = _fixpoint(forward, start)
        same = (
            live.join(colors.withColumnRenamed("node", "src").withColumnRenamed("color", "c1"), "src")
            .join(colors.withColumnRenamed("node", "dst").withColumnRenamed("color", "c2"), "dst")
            .filter(F.col("c1") == F.col("c2"))
            .select("src", "dst", F.col("c1").alias("color"))
        )
        roots = colors.filter(F.col("node") == F.col("color"))

        def backward(members: DataFrame, same=same) -> DataFrame:
            pulled = same.join(members.withColumnRenamed("node", "dst"), ["dst", "color"]).select(
                F.col("src").alias("node"), "color"
            )
            return members.unionByName(pulled).distinct()

        groups = _fixpoint(backward, roots.select("node", "color"))
        found.append(groups)
        remaining = _trim(links, remaining.join(groups.select("node"), "node", "left_anti"))
    if not found:
        schema = "company_number string, cycle_id string, cycle_size int"
        return edges.sparkSession.createDataFrame([], schema)
    members = found[0]
    for more in found[1:]:
        members = members.unionByName(more)
    sizes = members.groupBy("color").agg(F.count(F.lit(1)).alias("cycle_size"))
    self_loops = links.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("node"), F.lit(True).alias("_self"))
    tagged = members.join(sizes, "color").join(self_loops, "node", "left")
    in_cycle = tagged.filter((F.col("cycle_size") >= 2) | F.col("_self").isNotNull())
    return in_cycle.select(
        F.col("node").alias("company_number"), F.col("color").alias("cycle_id"), F.col("cycle_size").cast("int")
    )


def psc_verification_monthly(records: DataFrame, first_month, last_month, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Month-end verification progress across active statements.

    Each statement's records become versions (one per fetch time, tie-broken as in
    :func:`psc_current`); a version holds for the month ends after its fetch up to the
    next version's fetch, and while ``ceased_on`` is not before the month end's date.
    Versions turn into +1/-1 deltas per month, so the work after one aggregation is
    proportional to months, not statements.
    """
    pick = F.max_by(F.struct(*[F.col(c) for c in ["ceased_on", "verification_status"]]), F.struct(*_rank_order()[1:]))
    versions = records.groupBy("psc_id", "fetched_at").agg(pick.alias("_v")).select("psc_id", "fetched_at", "_v.*")
    linked = next_row(versions, ["psc_id"], ["fetched_at"], ["fetched_at"], time_bucket(F.col("fetched_at"), bucket_seconds))
    # Month end E of month m is the first instant of month m+1; version v holds at E when
    # v.fetched_at < E <= next.fetched_at and ceased_on is NULL or >= date(E).
    first_end = F.add_months(F.trunc("fetched_at", "month"), 1)
    last_end = F.trunc("next_fetched_at", "month")
    end_cap = F.add_months(F.lit(last_month).cast("date"), 1)
    upper = F.least(F.coalesce(last_end, end_cap), end_cap)
    upper = F.when(F.col("ceased_on").isNotNull(), F.least(upper, F.trunc("ceased_on", "month"))).otherwise(upper)
    verified = F.coalesce(_verification(F.col("verification_status")) == "verified", F.lit(False)).cast("int")
    spans = linked.select(first_end.alias("e0"), upper.alias("e1"), verified.alias("v")).filter(F.col("e0") <= F.col("e1"))
    deltas = spans.select(F.col("e0").alias("e"), F.lit(1).alias("a"), F.col("v")).unionByName(
        spans.select(F.add_months("e1", 1).alias("e"), F.lit(-1).alias("a"), (-F.col("v")).alias("v"))
    )
    per_end = deltas.groupBy("e").agg(F.sum("a").alias("a"), F.sum("v").alias("v"))
    spark = records.sparkSession
    ends = spark.range(1).select(
        F.explode(
            F.sequence(
                F.add_months(F.lit(first_month).cast("date"), 1), F.add_months(F.lit(last_month).cast("date"), 1), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("e")
    )
    along = Window.orderBy("e").rowsBetween(Window.unboundedPreceding, 0)
    levels = ends.join(per_end, "e", "left").fillna(0, ["a", "v"]).withColumn("active", F.sum("a").over(along)).withColumn(
        "verified", F.sum("v").over(along)
    )
    return levels.select(
        F.add_months("e", -1).alias("month"),
        F.col("active").cast("bigint"),
        F.col("verified").cast("bigint"),
        (F.col("active") - F.col("verified")).cast("bigint").alias("unverified"),
        F.when(F.col("active") > 0, F.col("verified") / F.col("active")).alias("verified_share"),
    )


def identity_compliance_mart(
    profiles: DataFrame, current: DataFrame, direct: DataFrame, exposure: DataFrame, cycles: DataFrame, owners: DataFrame
) -> DataFrame:
    """Identity-verification compliance per company of the register.

    One row per company found in the newest stored profiles or in the PSC statements:
    its name and status as last stored, its active PSC statements and how many are
    verified, whether an unverified PSC sits on the company itself or up its ownership
    chain (and the nearest such company), whether it is on an ownership loop, how many
    ultimate owners it has, and a ``compliance`` label:

    * ``no_active_psc``: no current statement to verify;
    * ``unverified_psc``: a current statement of the company itself is not verified;
    * ``unverified_owner``: its own statements are verified but an owner up the chain's are not;
    * ``verified``: every current statement on the company and its chain is verified.
    """
    psc_companies = current.select("company_number").distinct()
    companies = profiles.select("company_number").unionByName(psc_companies).distinct()
    totals = current.filter(F.col("active")).groupBy("company_number").agg(
        F.count_if(F.col("kind") == CORPORATE).alias("corporate_pscs"),
        F.count_if(F.coalesce(F.col("verification") == "verified", F.lit(False))).alias("verified_pscs"),
    )
    owner_counts = owners.groupBy("company_number").agg(F.count(F.lit(1)).alias("ultimate_owners"))
    joined = (
        companies.join(profiles, "company_number", "left")
        .join(direct, "company_number", "left")
        .join(totals, "company_number", "left")
        .join(exposure, "company_number", "left")
        .join(cycles.select("company_number", F.lit(True).alias("_loop")), "company_number", "left")
        .join(owner_counts, "company_number", "left")
    )
    active = F.coalesce("active_pscs", F.lit(0))
    unverified = F.coalesce("unverified", F.lit(0))
    exposed = F.coalesce("exposed", F.lit(False))
    label = (
        F.when(active == 0, "no_active_psc")
        .when(unverified > 0, "unverified_psc")
        .when(exposed, "unverified_owner")
        .otherwise("verified")
    )
    return joined.select(
        "company_number",
        "company_name",
        "company_status",
        active.cast("bigint").alias("active_pscs"),
        F.coalesce("verified_pscs", F.lit(0)).cast("bigint").alias("verified_pscs"),
        unverified.cast("bigint").alias("unverified_pscs"),
        F.coalesce("corporate_pscs", F.lit(0)).cast("bigint").alias("corporate_pscs"),
        exposed.alias("chain_exposed"),
        F.col("distance").alias("exposure_distance"),
        "exposed_via",
        F.coalesce("_loop", F.lit(False)).alias("in_ownership_loop"),
        F.coalesce("ultimate_owners", F.lit(0)).cast("bigint").alias("ultimate_owners"),
        label.alias("compliance"),
    )


def unverified_control_reach(edges: DataFrame, direct: DataFrame) -> DataFrame:
    """For every company with an unverified PSC, the companies beneath it in ownership chains:
    ``company_number, unverified, companies_below, max_depth``.

    Each company holds the set of companies within a number of steps below it, itself
    included, as bitmaps over numbered companies. A round merges the sets of the companies
    directly below, so the sets after round ``d`` reach ``d`` steps down, and the last round
    in which a set grew is the greatest distance. Only sets that grew are passed on. Pairs
    of companies are never written out, and loops need no special care.
    """
    checkpoint_root(edges.sparkSession)
    sources = direct.filter(F.col("unverified") > 0).select("company_number", "unverified").checkpoint(eager=True)
    links = edges.select(F.col("company_number").alias("below"), F.col("owner_key").alias("company_number")).filter("below <> company_number").distinct().checkpoint(eager=True)
    nodes = links.select("company_number").union(links.select("below")).distinct().withColumn("n", F.monotonically_increasing_id()).checkpoint(eager=True)
    itself = F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits")
    sets = nodes.groupBy("company_number", F.bitmap_bucket_number("n").alias("bucket")).agg(itself).checkpoint(eager=True)
    sizes = nodes.select("company_number", F.lit(1).cast("long").alias("size"), F.lit(0).alias("depth"))
    grown, depth = sets, 0
    while True:
        depth += 1
        offered = links.join(grown.withColumnRenamed("company_number", "below"), "below").select("company_number", "bucket", "bits")
        owners = offered.select("company_number").distinct()
        merged = (
            sets.join(owners, "company_number", "left_semi").unionByName(offered)
            .groupBy("company_number", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
            .checkpoint(eager=True)
        )
        counted = merged.groupBy("company_number").agg(F.sum(F.bitmap_count("bits")).alias("now"))
        compared = sizes.join(counted, "company_number", "left").withColumn("more", F.coalesce(F.col("now") > F.col("size"), F.lit(False))).checkpoint(eager=True)
        larger = compared.filter("more").select("company_number")
        if larger.isEmpty():
            break
        sizes = compared.select("company_number", F.greatest("size", "now").alias("size"), F.when(F.col("more"), depth).otherwise(F.col("depth")).alias("depth"))
        grown = merged.join(larger, "company_number", "left_semi")
        sets = sets.join(larger, "company_number", "left_anti").unionByName(grown).checkpoint(eager=True)
    return sources.join(sizes, "company_number", "left").select(
        "company_number", "unverified", (F.coalesce("size", F.lit(1)) - 1).alias("companies_below"), F.coalesce("depth", F.lit(0)).cast("int").alias("max_depth")
    )
