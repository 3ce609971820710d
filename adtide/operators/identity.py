"""Identity resolution: device IDs seen on the same event belong to one user.

An ID is a namespace prefix plus the untrimmed column value (see
``schema.ID_COLUMNS``). Each event links its first ID to all its IDs (a star
rather than a clique: linear in the IDs per row, same components). Connected
components over those links give each ID a unified identity labelled by the
smallest ID of its component, compared as whole strings, so distinct IDs never
merge by accident.

Components are found over numbers that stand for the IDs (see ``components``), in rounds
that Spark can split where a placeholder ID is linked to a third of all devices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions.text import not_blank
from adtide.operators.components import connected_components as numbered_components
from adtide.schema import ID_COLUMNS
from adtide.session import materialize


def id_list() -> Column:
    """The row's IDs in priority order: prefix + value for every non-null, non-empty value."""
    items = [F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.concat(F.lit(p), F.col(c))) for c, p in ID_COLUMNS]
    return F.array_compact(F.array(*items))


def primary_user_id() -> Column:
    """The first ID whose value is not blank (white-space-only values are skipped), or null."""
    return F.coalesce(*[F.when(not_blank(c), F.concat(F.lit(p), F.col(c))) for c, p in ID_COLUMNS])


def identified_events(log: DataFrame) -> DataFrame:
    """Rows with at least one non-empty ID value."""
    cond = None
    for c, _ in ID_COLUMNS:
        term = F.col(c) != ""
        cond = term if cond is None else (cond | term)
    return log.where(cond)


def with_primary_user(log: DataFrame) -> DataFrame:
    """Rows that have a primary user ID, with it as ``user_id``.

    The cheap "some ID column is non-empty" test runs first and reaches the
    Parquet scan as a pushed filter; the blank test then runs on fewer rows.
    """
    return identified_events(log).withColumn("user_id", primary_user_id()).where(F.col("user_id").isNotNull())


def primary_user_event_counts(log: DataFrame) -> DataFrame:
    return with_primary_user(log.select(*[c for c, _ in ID_COLUMNS])).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"))


def identity_edges(log: DataFrame, ignored: DataFrame | None = None) -> DataFrame:
    """Distinct links ``(src, dst)`` from each row's first ID to each of its IDs, itself included.

    IDs in the column ``id`` of ``ignored`` are first taken out of every row, so that placeholders link no devices.
    """
    ids = identified_events(log).select(id_list().alias("ids")).where(F.size("ids") > 0)
    if ignored is not None:
        lists = ids.distinct().select("ids", F.posexplode("ids").alias("at", "id"))
        left = lists.join(materialize(ignored.select("id").distinct(), "ignored-ids"), "id", "left_anti")
        ids = left.groupBy("ids").agg(F.array_sort(F.collect_list(F.struct("at", "id")))["id"].alias("left")).select(
            F.col("left").alias("ids"))
    return ids.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, unified_id)`` for every vertex of an undirected edge list; label = smallest ID.

    The IDs get numbers in their own order, so that the smallest number is the smallest ID.
    """
    links = materialize(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")), "identity-links")
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().orderBy("id")
    ids = materialize(ids.select("id", F.monotonically_increasing_id().alias("number")), "identity-numbers")
    first, second = (ids.select(F.col("id").alias(c), F.col("number").alias(f"{c}_number")) for c in ("a", "b"))
    found = numbered_components(links.join(first, "a").join(second, "b"), "a_number", "b_number")
    labels = ids.select(F.col("id").alias("unified_id"), F.col("number").alias("component"))
    return found.join(ids, found.node == ids.number).join(labels, "component").select("id", "unified_id")


def resolve_identities(edges: DataFrame) -> DataFrame:
    """``(id, unified_id)`` for ``(src, dst)`` identity links."""
    return connected_components(edges)


def identity_components(log: DataFrame) -> DataFrame:
    """Unified identity of every ID seen in the log."""
    return connected_components(identity_edges(log))


def identity_components_without_placeholders(log: DataFrame, min_partners: int = 20) -> DataFrame:
    """Unified identity of every ID but those that :func:`suspicious_hub_ids` lists, which link no devices here."""
    return connected_components(identity_edges(log, suspicious_hub_ids(log, min_partners)))


def identity_members(components: DataFrame) -> DataFrame:
    """Per unified identity: member count and sorted member IDs.

    The member list is the requested output itself; its size is the
    component's, which ``identity_cluster_sizes`` and ``suspicious_hub_ids`` watch.
    """
    return components.groupBy("unified_id").agg(
        F.count(F.lit(1)).alias("member_count"), F.array_sort(F.collect_list("id")).alias("members"))


def identity_cluster_sizes(components: DataFrame) -> DataFrame:
    """Distribution of component sizes."""
    sizes = components.groupBy("unified_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("identities"),
                                     F.sum("size").cast("long").alias("ids"))


def fold_links(known: DataFrame, moves: DataFrame, new_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that new ``(src, dst)`` links add to a mapping kept as labels.

    ``known`` has each ID with the label that it got first, ``(id, label)``; ``moves`` has what labels have become since,
    ``(label, unified_id)``. Links are resolved between current labels, so the size of the identities they touch does not matter.
    Returns the new IDs as rows of ``known``, and new or changed rows of ``moves``. A label stays the smallest ID of its identity.
    """
    links = materialize(new_edges.select("src", "dst"), "new-links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    ends = materialize(ends.join(known, "id", "left").join(moves, "label", "left").select(
        "id", F.coalesce("unified_id", "label", "id").alias("node"), F.col("label").isNull().alias("new")), "link-ends")
    src, dst = (ends.select(F.col("id").alias(c), F.col("node").alias(f"{c}_node")) for c in ("src", "dst"))
    lifted = links.join(src, "src").join(dst, "dst").select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst")).distinct()
    found = materialize(connected_components(lifted), "joined-labels")
    fresh = ends.where("new").select("id")
    changed = found.where("id != unified_id").join(fresh, "id", "left_anti").select(F.col("id").alias("label"), "unified_id")
    now = changed.select(F.col("label").alias("unified_id"), F.col("unified_id").alias("now"))
    earlier = moves.join(now, "unified_id").select("label", F.col("now").alias("unified_id"))
    return fresh.join(found, "id").select("id", F.col("unified_id").alias("label")), changed.unionByName(earlier)


def current_identities(known: DataFrame, moves: DataFrame) -> DataFrame:
    """``(id, unified_id)`` for the two tables of :func:`fold_links`."""
    return known.join(moves, "label", "left").select("id", F.coalesce("unified_id", "label").alias("unified_id"))


def update_components(mapping: DataFrame, new_edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Folds new links into an ``(id, unified_id)`` mapping; see :func:`fold_links`."""
    known = mapping.select("id", F.col("unified_id").alias("label"))
    unmoved = mapping.sparkSession.createDataFrame([], "label string, unified_id string")
    new, moves = fold_links(known, unmoved, new_edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")))
    return current_identities(known.unionByName(new), moves)


def keep_keys(present: DataFrame, earlier: DataFrame) -> DataFrame:
    """``(id, stable_id, previous_id)``: names the identities in ``present`` after those in ``earlier`` that they contain.

    Both have ``(id, unified_id)``, and an earlier identity's ``unified_id`` is its key. An identity takes over the key of the
    earlier one with the most IDs, the smallest key among equals; without earlier ones, it keeps its own ``unified_id``.
    """
    joined = materialize(present.join(earlier.select("id", F.col("unified_id").alias("previous_id")), "id", "left"), "joined-identities")
    sizes = joined.where("previous_id is not null").groupBy("unified_id", "previous_id").agg(F.count("*").alias("ids"))
    kept = sizes.groupBy("unified_id").agg(F.min(F.struct(-F.col("ids"), "previous_id"))["previous_id"].alias("kept"))
    return joined.join(kept, "unified_id", "left").select("id", F.coalesce("kept", "unified_id").alias("stable_id"), "previous_id")


def weighted_links(log: DataFrame) -> DataFrame:
    """``(a, b, weight)``, a < b: pairs of IDs that rows of the log hold together, and how many rows do."""
    lists = identified_events(log).groupBy(id_list().alias("ids")).agg(F.count("*").alias("n"))
    first = lists.select("n", "ids", F.explode("ids").alias("a"))
    return first.select("a", F.explode("ids").alias("b"), "n").where("a < b").groupBy("a", "b").agg(F.sum("n").alias("weight"))


def _numbered(rows: DataFrame, numbers: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the numbers that ``(id, number)`` gives to the IDs in ``columns``."""
    for c in columns:
        rows = rows.join(numbers.select(F.col("id").alias(c), F.col("number").alias("_number")), c).drop(c).withColumnRenamed("_number", c)
    return rows


def split_merged_identities(log: DataFrame, rounds: int = 10, max_loss: float = 0.02) -> DataFrame:
    """``(id, person_id)``: unified identities, split where only weak links hold them together.

    Placeholders, which :func:`suspicious_hub_ids` finds, each are a group of their own. Within what remains connected without them,
    every ID repeatedly takes on the label that its links speak for most, by weight. A split counts if it costs no more than ``max_loss``
    of the group's share of all link weight in modularity, so that the whole grouping loses no more than that. ``person_id`` is the
    smallest ID of the group. Numbers in the order of the IDs stand for them in between, as rounds shuffle every link.
    """
    everyone = identified_events(log).select(F.explode(id_list()).alias("id")).distinct().orderBy("id")
    everyone = materialize(everyone.select("id", F.monotonically_increasing_id().alias("number")), "identity-numbers")
    links = materialize(_numbered(weighted_links(log), everyone, "a", "b"), "weighted-links")
    whole = materialize(_numbered(identity_components_without_placeholders(log), everyone, "unified_id").join(
        everyone, "id").select("number", "unified_id"), "identities")
    ends = links.select("a", "b", "weight").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    of_a, of_b = (whole.select(F.col("number").alias(c), F.col("unified_id").alias(f"group_{c}")) for c in ("a", "b"))
    inner = materialize(links.join(of_a, "a").join(of_b, "b").where("group_a = group_b").select("a", "b", "weight"), "inner-links")
    both = inner.unionByName(inner.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    # An ID also speaks for its own label, as strongly as its strongest link, so that two IDs don't swap labels for ever.
    votes = materialize(both.unionByName(both.groupBy("a").agg(F.max("weight").alias("weight")).select("a", F.col("a").alias("b"), "weight")), "votes")
    labels = votes.where("a = b").select("a", F.col("a").alias("label"))
    for _ in range(rounds):
        heard = votes.join(labels.select(F.col("a").alias("b"), "label"), "b").select("a", "label", "weight", F.when(F.col("a") == F.col("b"), F.col("label")).alias("before"))
        # No ID has many links here, so that one shuffle by ID serves both sums.
        heard = heard.repartition("a").groupBy("a", "label").agg(F.sum("weight").alias("weight"), F.max("before").alias("before"))
        labels = materialize(heard.groupBy("a").agg(F.min(F.struct(-F.col("weight"), "label"))["label"].alias("label"), F.max("before").alias("before")), "labels")
        if labels.where("label != before").isEmpty():
            break

    parts = materialize(whole.join(labels.select(F.col("a").alias("number"), "label"), "number", "left").select(
        "number", "unified_id", F.coalesce("label", "number").alias("label")), "parts")
    total = links.agg(F.sum("weight")).first()[0] or 1
    strength = ends.groupBy(F.col("a").alias("number")).agg(F.sum("weight").alias("strength"))
    shares = parts.join(strength, "number", "left").groupBy("unified_id", "label").agg(F.sum("strength").alias("part")).groupBy("unified_id").agg(
        (F.sum("part") / (2 * total)).alias("share"), F.sum(F.pow(F.col("part") / (2 * total), 2)).alias("squares"))
    a, b = (parts.select(F.col("number").alias(c), F.col("label").alias(f"label_{c}"), *([F.col("unified_id")] if c == "a" else [])) for c in ("a", "b"))
    cut = inner.join(a, "a").join(b, "b").groupBy("unified_id").agg(
        (F.sum("weight") / total).alias("inside"), (F.sum(F.when(F.col("label_a") != F.col("label_b"), F.col("weight")).otherwise(0)) / total).alias("cut"))
    gain = F.pow("share", 2) - F.col("squares") - F.col("cut")
    split = shares.join(cut, "unified_id").where(gain >= -max_loss * F.col("inside")).select("unified_id", F.lit(True).alias("split"))
    grouped = parts.join(split, "unified_id", "left").select("number", "unified_id", F.when(F.col("split"), F.col("label")).otherwise(-1).alias("label"))
    names = grouped.groupBy("unified_id", "label").agg(F.min("number").alias("person"))
    people = grouped.join(names, ["unified_id", "label"]).select("number", "person")
    named = everyone.join(people, "number", "left").select("id", F.coalesce("person", "number").alias("person"))
    return named.join(everyone.select(F.col("number").alias("person"), F.col("id").alias("person_id")), "person").select("id", "person_id")


def suspicious_hub_ids(log: DataFrame, min_partners: int = 20) -> DataFrame:
    """IDs sharing events with at least ``min_partners`` distinct other IDs.

    Rows are first reduced to distinct ID lists with their row counts; pairs are
    then formed only within a list (at most 15 IDs, so at most 210 pairs per list).
    """
    lists = (log.select(id_list().alias("ids")).where(F.size("ids") > 0)
             .groupBy("ids").agg(F.count(F.lit(1)).alias("n")))
    members = lists.select("ids", "n", F.explode("ids").alias("id"))
    rows = members.groupBy("id").agg(F.sum("n").alias("rows"))
    pairs = (members.select("id", F.explode("ids").alias("partner")).where(F.col("id") != F.col("partner"))
             .distinct())
    partners = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("partners")).where(
        F.col("partners") >= min_partners)
    return partners.join(rows, "id").select("id", "partners", F.col("rows").cast("long"))


def id_namespace_cooccurrence(log: DataFrame) -> DataFrame:
    """Rows per pair of ID columns where both values are non-blank, in one aggregation pass."""
    names = [c for c, _ in ID_COLUMNS]
    flags = log.select(*[not_blank(c).alias(c) for c in names])
    aggs, labels = [], []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            aggs.append(F.count_if(F.col(a) & F.col(b)).alias(f"p{len(labels)}"))
            labels.append((a, b))
    totals = flags.agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', p{k}" for k, (a, b) in enumerate(labels))
    return (totals.selectExpr(f"stack({len(labels)}, {stack}) as (first_column, second_column, rows)")
            .where(F.col("rows") > 0))


