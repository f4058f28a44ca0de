"""Groups of linked rows, found without comparing all pairs.

Candidates come in buckets (rows that share a blocking key).  Members of a
bucket are first compared with its leader, the member that meets the most rows in
all its buckets: copies are often near their original and not near each other,
and the original keeps the most company.  Whatever those links already join needs
no further comparison.  Members still outside their bucket's main group are tried
on its leader and a few more of its members.

Those that stay outside could be linked to anything in the bucket.  There a
profile of each row, a few numbers that bound the similarity of a pair from
above, rules pairs out inside the join; only pairs that may be similar leave it
and are verified.  So every link that could join two groups is tested.

Rows that have only some common part in common can fill a bucket, and their pairs grow
with the square of their number.  The caller may therefore give finer keys for the rows
of crowded buckets, and name those that need no other comparison."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.tables import stored

TRIALS = 4
CROWD = 32


def connected_groups(edges: DataFrame) -> DataFrame:
    """``id, group_id`` for every id in ``edges`` (``a``, ``b``): the smallest
    id reachable from it.  Alternating large-star and small-star steps (Kiveris
    et al., 2014); each is an aggregation and a join, and the number of steps
    grows with the logarithm of the longest chain."""
    current = stored(_ordered(edges), "groups")
    state = _state(current)
    while state[0]:
        current = stored(_small_star(_large_star(current)), "groups")
        before, state = state, _state(current)
        if before == state:
            break
    return current.select(F.col("b").alias("id"), F.col("a").alias("group_id")).union(
        current.select(F.col("a"), F.col("a")).distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges with ``a < b``."""
    return (
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("least_id"))
    larger = both.where("b > a").join(smallest, "a")
    return _ordered(larger.select(F.least("least_id", "a").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every smaller neighbour of a node, and the node, to the smallest."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("least_id"))
    linked = edges.join(smallest, "b").select(F.col("least_id").alias("a"), F.col("a").alias("b"))
    return _ordered(linked.union(smallest.select(F.col("least_id"), F.col("b"))))


def shared_buckets(members: DataFrame) -> DataFrame:
    """``bucket, id, size`` of the buckets in which different ids of ``members``
    (``bucket, id``, repeats allowed) meet, with their number of rows.

    Most keys belong to one row alone.  They are dealt out by bucket once; counting
    and dropping them happens where they then are."""
    dealt = members.repartition("bucket")
    # Both uses take both columns, so Spark shuffles them once for the two.
    sizes = dealt.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("least"), F.max("id").alias("most"))
    # Few buckets are shared, so they are looked up; the many rows need no sorting.
    shared = sizes.where("least < most").select("bucket", "size").hint("shuffle_hash")
    met = dealt.join(shared, "bucket")
    return stored(met.dropDuplicates(["bucket", "id"]), "buckets")


def linked_groups(
    members: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    profiles: Callable[[DataFrame], DataFrame],
    may_link: Callable[[str, str], Column],
    finer: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``id, group_id`` of all ids that some verified link joins to another.

    ``members`` comes from ``shared_buckets``; ``verify`` takes candidate pairs ``a, b``
    (distinct, ``a < b``) and returns those that are really similar.
    ``profiles`` takes a table of ``id`` and returns it with columns of numbers;
    ``may_link`` takes the aliases of two such tables and is false only for pairs
    that can't be similar.  ``finer`` takes the ids (``id``) that meet in buckets of more
    than ``CROWD`` and returns ``id, keys, apart``: further keys, and whether the id can
    only be similar to ids that share one of them.  Ids without any link are absent from
    the result."""
    company = members.groupBy("id").agg(F.sum("size").alias("company"))
    ranked = members.join(company, "id").select("bucket", "id", F.struct("company", (-F.col("id")).alias("id")).alias("rank"))
    leaders = ranked.groupBy("bucket").agg(F.max("rank").alias("leader"))
    members = stored(ranked.join(leaders, "bucket").select("bucket", "id", "leader"), "buckets")

    best = members.groupBy("id").agg((-F.max("leader")["id"]).alias("leader"))
    members = members.withColumn("leader", -F.col("leader.id"))
    nearest = _pairs(best.where("id <> leader"), "leader", "id")
    links = stored(verify(_spread(nearest)), "links")
    groups = connected_groups(links)

    placed = stored(_with_groups(members, groups), "buckets")
    trials = stored(_trial_pairs(placed).join(nearest, ["a", "b"], "left_anti"), "pairs")
    links = links.union(stored(verify(_spread(trials)), "links"))
    tested, groups = nearest.union(trials), connected_groups(links)

    placed = stored(_with_groups(members, groups), "buckets")
    placed = placed.select("bucket", "id", "group_id", (F.col("group_id") != F.col("leader_group")).alias("outside"))
    open_buckets = placed.join(placed.where("outside").select("bucket").distinct(), "bucket", "left_semi")
    if finer is not None:
        open_buckets = stored(_thinned(open_buckets, finer), "buckets")
    known = stored(profiles(open_buckets.select("id").distinct()), "profiles")
    left, right = open_buckets.where("outside").join(known, "id").alias("x"), open_buckets.join(known, "id").alias("y")
    separate = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.group_id") != F.col("y.group_id"))
    rest = left.join(right, separate & may_link("x", "y"))
    rest = _pairs(rest, "x.id", "y.id").join(tested, ["a", "b"], "left_anti")
    last_links = stored(verify(_spread(stored(rest, "pairs"))), "links")
    return connected_groups(links.union(last_links))


def _pairs(rows: DataFrame, left: str, right: str) -> DataFrame:
    """Distinct ``a, b`` of two id columns, the smaller id first."""
    return rows.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b")).distinct()


def _trial_pairs(placed: DataFrame) -> DataFrame:
    """Members outside their bucket's main group, paired with its leader and a few
    more members.  Most that belong to the group join it here, at a few comparisons
    each instead of one for every member."""
    picks = [F.max(F.struct(F.xxhash64("id", F.lit(pick)), "id"))["id"] for pick in range(TRIALS)]
    main = placed.where("group_id = leader_group").groupBy("bucket").agg(F.array(F.min("leader"), *picks).alias("picks"))
    outside = placed.where("group_id <> leader_group").join(main, "bucket")
    return _pairs(outside.select("id", F.explode("picks").alias("pick")), "pick", "id")


def _thinned(buckets: DataFrame, finer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``buckets`` (``bucket, id, group_id, outside``) with the finer buckets of all ids that
    meet in a crowded one, and without the ids there that need no other comparison."""
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    buckets = stored(buckets.join(sizes, "bucket").withColumn("crowded", F.col("size") > CROWD).drop("size"), "buckets")
    crowded = buckets.where("crowded")
    keyed = stored(finer(crowded.select("id").distinct()), "finer-keys")
    alone = keyed.where("apart").select("id", F.lit(True).alias("crowded"))
    members = keyed.select("id", F.explode("keys").alias("bucket")).where("bucket <> 0").distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    met = members.join(shared, "bucket").join(crowded.select("id", "group_id").distinct(), "id")
    return (
        buckets.join(alone, ["id", "crowded"], "left_anti")
        .select("bucket", "id", "group_id", "outside")
        .union(met.select("bucket", "id", "group_id", F.lit(True)))
    )


def _spread(pairs: DataFrame) -> DataFrame:
    """Pairs are small and their comparison is slow, so they are dealt out by
    number; by size they would all meet in a few tasks."""
    return pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the present group of each id and of its leader; an id
    without a link is a group of its own."""
    of_leader = groups.select(F.col("id").alias("leader"), F.col("group_id").alias("leader_group"))
    return (
        members.join(groups, "id", "left")
        .join(of_leader, "leader", "left")
        .select(
            "bucket",
            "id",
            "leader",
            F.coalesce("group_id", "id").alias("group_id"),
            F.coalesce("leader_group", "leader").alias("leader_group"),
        )
    )
