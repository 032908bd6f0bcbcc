"""Mutual friends and whole-graph statistics of the friendship graph.

The clean graph: a friend list's valid ids (see :mod:`amity.functions.ids`),
all rows of a user united, self-listings and repeats dropped.  Users
``a < b`` are friends only when each lists the other.  The mutual friends of
friends ``a, b`` are the ids both list (they need not list anyone back).

Everything is kept in long form -- one row per (user, listed id) -- so a
member who lists a large share of everyone is many rows spread over many
tasks, never one huge array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.ids import id_tokens, parse_id_token
from amity.operators.iteration import written
from amity.operators.pairs import all_common_friends, counted
from amity.operators.relational import top_k
from amity.sources.friend_lists import listed_pairs


def both_directions(df: DataFrame, a: str, b: str, out_a: str, out_b: str, *rest: str) -> DataFrame:
    """Each row twice, once as (a, b) and once as (b, a), from a single reference to ``df``.

    Unlike a union of two projections, the input's plan appears once, so its
    shuffles are computed once and shared.
    """
    keep = [F.col(c) for c in rest]
    rows = F.explode(F.array(
        F.struct(F.col(a).alias(out_a), F.col(b).alias(out_b), *keep),
        F.struct(F.col(b).alias(out_a), F.col(a).alias(out_b), *keep)))
    return df.select(rows.alias("_e")).select(f"_e.{out_a}", f"_e.{out_b}", *[f"_e.{c}" for c in rest])


def _written_with_degrees(relation: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``relation`` and its rows per user as tables.

    A join with a written table of degrees can split a member with a huge
    number of rows over tasks; one with the grouping itself keeps them together.
    """
    relation = written(relation, name)
    return relation, written(relation.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree")), f"{name}-degrees")


def _common_rows(relation: DataFrame, degrees: DataFrame) -> DataFrame:
    """``user1, user2, friend_id``: one row per id that both ends of a pair relate to."""
    near, far = all_common_friends(relation, degrees)
    return near.select("user1", "user2", F.explode("common").alias("friend_id")).unionByName(
        far.where("hit").select("user1", "user2", "friend_id"))


class FriendGraph:
    """Derived relations of one ``friend_lists`` table, built lazily as plans."""

    def __init__(self, friend_lists: DataFrame, friendships: DataFrame | None = None,
                 listed: DataFrame | None = None):
        self.friend_lists = friend_lists
        self._friendships = friendships
        self._listed = listed

    def materialize(self) -> "FriendGraph":
        """A graph whose listed relation and edge list are written once.

        Both are checkpointed into ``spark.checkpoint.dir``, so jobs that
        use the edge list many times (triangles, iterative algorithms) read
        it back instead of re-parsing every friend list for each use.
        """
        from amity.session import require_checkpointing
        require_checkpointing(self.friend_lists.sparkSession)
        listed = self.listed.checkpoint(eager=True)
        friendships = FriendGraph(self.friend_lists, listed=listed).friendships.checkpoint(eager=True)
        return FriendGraph(self.friend_lists, friendships=friendships, listed=listed)

    # -- relations -----------------------------------------------------
    # Each relation is built once per graph and the same DataFrame is handed
    # to every consumer: identical plan nodes let Spark reuse one exchange
    # instead of parsing the friend lists again for every use.
    def _memo(self, name, build):
        cache = self.__dict__.setdefault("_relations", {})
        if name not in cache:
            cache[name] = build()
        return cache[name]

    @property
    def users(self) -> DataFrame:
        """Distinct ``user_id`` of the adjacency table (rows with NULL lists included)."""
        return self._memo("users", lambda: self.friend_lists.select("user_id").distinct())

    @property
    def listed(self) -> DataFrame:
        """``user_id, friend_id``: distinct valid ids each user lists, self excluded."""
        if self._listed is not None:
            return self._listed
        return self._memo("listed", lambda: listed_pairs(self.friend_lists))

    @property
    def listed_degrees(self) -> DataFrame:
        """``user_id, degree``: how many distinct ids a user lists (users listing none omitted)."""
        return self._memo("listed_degrees", lambda: self.listed.groupBy("user_id")
                          .agg(F.count(F.lit(1)).alias("degree")))

    @property
    def friendships(self) -> DataFrame:
        """``user1 < user2``: pairs listed from both ends (one aggregation, no self-join)."""
        if self._friendships is not None:
            return self._friendships
        return self._memo("friendships", lambda: (
            self.listed.groupBy(F.least("user_id", "friend_id").alias("user1"),
                                F.greatest("user_id", "friend_id").alias("user2"))
            .agg(F.count(F.lit(1)).alias("_ends"))
            .where(F.col("_ends") == 2)
            .select("user1", "user2")))

    @property
    def adjacency(self) -> DataFrame:
        """Both directions of every friendship: ``user_id, friend_id``."""
        return self._memo("adjacency", lambda: both_directions(
            self.friendships, "user1", "user2", "user_id", "friend_id"))

    @property
    def degrees(self) -> DataFrame:
        """``user_id, degree``: friendships per user, users in at least one."""
        return self._memo("degrees", lambda: self.adjacency.groupBy("user_id")
                          .agg(F.count(F.lit(1)).alias("degree")))

    # -- mutual friends --------------------------------------------------
    @property
    def written_listed(self) -> tuple[DataFrame, DataFrame]:
        """The listed relation and ``user_id, degree`` of it, each written once."""
        return self._memo("written_listed", lambda: _written_with_degrees(self.listed, "listed-friends"))

    @property
    def written_adjacency(self) -> tuple[DataFrame, DataFrame]:
        """The friendships from both ends and ``user_id, degree`` of them, each written once."""
        return self._memo("written_adjacency", lambda: _written_with_degrees(self.adjacency, "friendship-ends"))

    def mutual_counts(self) -> DataFrame:
        """``user1, user2, mutual_count`` for every friendship, zeros included.

        The friendships are found where the lists of both ends meet; every
        friendship keeps at least one row, so zero counts need no join back
        to the edge list.
        """
        return counted(*all_common_friends(*self.written_listed), "mutual_count")

    def mutual_lists(self) -> DataFrame:
        """``user1, user2, mutual_friends`` (ascending, empty when none)."""
        near, far = all_common_friends(*self.written_listed)
        return near.select("user1", "user2", F.sort_array("common").alias("mutual_friends")).unionByName(
            far.groupBy("user1", "user2").agg(
                F.sort_array(F.collect_list(F.when(F.col("hit"), F.col("friend_id")))).alias("mutual_friends")))

    # -- triangles ---------------------------------------------------------
    def edge_support(self) -> DataFrame:
        """``user1, user2, triangles``: triangles each friendship lies in, zeros included."""
        return counted(*all_common_friends(*self.written_adjacency), "triangles")

    def triangle_rows(self) -> DataFrame:
        """``user1, user2, friend_id``: the third member of each triangle on each friendship."""
        return _common_rows(*self.written_adjacency)


# ---------------------------------------------------------------------------
# Queries


def merged_adjacency(friend_lists: DataFrame) -> DataFrame:
    """One clean list per distinct user: ``user_id, friends ARRAY<BIGINT>, degree``.

    All rows of a user united; invalid tokens, self-listings and repeats
    removed; ascending; empty (never NULL) when nothing valid is listed.
    """
    g = FriendGraph(friend_lists)
    lists = g.listed.groupBy("user_id").agg(F.sort_array(F.collect_list("friend_id")).alias("friends"))
    return (g.users.join(lists, "user_id", "left")
            .select("user_id",
                    F.coalesce("friends", F.array().cast("array<bigint>")).alias("friends"))
            .withColumn("degree", F.size("friends").cast("long")))


def listed_friends(friend_lists: DataFrame) -> DataFrame:
    """``user_id, friend_id``: the merged adjacency in long form.

    The same content as :func:`merged_adjacency` without gathering a list
    into one row, so a member listing a large share of everyone is still
    many small rows.
    """
    return FriendGraph(friend_lists).listed


def mutual_friend_rows(friend_lists: DataFrame) -> DataFrame:
    """``user1, user2, friend_id``: one row per mutual friend of each friendship.

    The long form of :func:`mutual_friend_lists` (friendships without mutual
    friends have no row); it scales to pairs of hubs sharing many friends.
    """
    g = FriendGraph(friend_lists)
    return _common_rows(*g.written_listed)


def mutual_friendships(friend_lists: DataFrame) -> DataFrame:
    """The clean undirected edge list: ``user1 < user2`` who list each other."""
    return FriendGraph(friend_lists).friendships


def mutual_friend_counts(friend_lists: DataFrame) -> DataFrame:
    """``user1, user2, mutual_count`` for every pair of friends, zeros included."""
    return FriendGraph(friend_lists).mutual_counts()


def mutual_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """``user1, user2, mutual_friends``: the sorted ids both friends list."""
    return FriendGraph(friend_lists).mutual_lists()


def top_mutual_pairs(friend_lists: DataFrame, k: int = 10) -> DataFrame:
    """``rank, user1, user2, mutual_count``: the k pairs of friends sharing the most friends.

    Counts are compared as numbers; ties go to the smaller user1, then user2.
    """
    counts = mutual_friend_counts(friend_lists)
    top = top_k(counts, [F.desc("mutual_count"), F.asc("user1"), F.asc("user2")], k)
    return top.select("rank", "user1", "user2", "mutual_count")


def user_degrees(friend_lists: DataFrame) -> DataFrame:
    """``user_id, listed, friends`` for every distinct user of the adjacency table."""
    g = FriendGraph(friend_lists)
    listed = g.listed_degrees.withColumnRenamed("degree", "listed")
    friends = g.degrees.withColumnRenamed("degree", "friends")
    return (g.users.join(listed, "user_id", "left").join(friends, "user_id", "left")
            .select("user_id",
                    F.coalesce("listed", F.lit(0)).cast("long").alias("listed"),
                    F.coalesce("friends", F.lit(0)).cast("long").alias("friends")))


def degree_distribution(friend_lists: DataFrame) -> DataFrame:
    """``degree, users``: how many users have each number of friendships (0 included)."""
    g = FriendGraph(friend_lists)
    per_user = (g.users.join(g.degrees, "user_id", "left")
                .select(F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))
    return per_user.groupBy("degree").agg(F.count(F.lit(1)).alias("users"))


def high_degree_users(friend_lists: DataFrame, k: int = 10) -> DataFrame:
    """``rank, user_id, degree``: the k users with most friendships, ties to the smaller id."""
    top = top_k(FriendGraph(friend_lists).degrees, [F.desc("degree"), F.asc("user_id")], k)
    return top.select("rank", "user_id", F.col("degree").cast("long").alias("degree"))


def mutual_count_histogram(friend_lists: DataFrame) -> DataFrame:
    """``mutual_count, pairs``: how many friendships share each number of friends."""
    return (mutual_friend_counts(friend_lists)
            .groupBy("mutual_count").agg(F.count(F.lit(1)).alias("pairs")))


def closest_friend_per_user(friend_lists: DataFrame) -> DataFrame:
    """``user_id, friend_id, mutual_count``: each user's friend with the most mutual friends.

    Ties go to the smaller friend id.  A max over a struct per user is a
    plain aggregate with map-side combining, so even a member with a huge
    number of friends is reduced in parallel before the shuffle.
    """
    both = both_directions(mutual_friend_counts(friend_lists), "user1", "user2", "user_id", "friend_id",
                           "mutual_count")
    best = both.groupBy("user_id").agg(
        F.max(F.struct("mutual_count", (-F.col("friend_id")).alias("neg_friend"))).alias("b"))
    return best.select("user_id", (-F.col("b.neg_friend")).alias("friend_id"),
                       F.col("b.mutual_count").alias("mutual_count"))


def mutual_friends_of_pair(friend_lists: DataFrame, a: int | None = None, b: int | None = None) -> DataFrame:
    """``friend_id``: ids both ``a`` and ``b`` list (other than a and b).

    Without ``a`` and ``b`` the pair is the first of :func:`top_mutual_pairs`,
    written as a table of one row and broadcast, not read by the driver.
    """
    g = FriendGraph(friend_lists)
    listed = g.listed
    if a is None or b is None:
        pair = written(top_mutual_pairs(friend_lists, k=1).select(F.col("user1").alias("a"), F.col("user2").alias("b")), "top-pair")
    else:
        pair = listed.sparkSession.createDataFrame([(int(a), int(b))], "a bigint, b bigint")
    pair = F.broadcast(pair)
    la = listed.join(pair, listed.user_id == pair.a).select("friend_id", "a", "b")
    lb = listed.join(pair, listed.user_id == pair.b).select("friend_id")
    return (la.join(lb, "friend_id", "left_semi")
            .where((F.col("friend_id") != F.col("a")) & (F.col("friend_id") != F.col("b")))
            .select("friend_id").distinct())


def friend_jaccard_similarity(friend_lists: DataFrame) -> DataFrame:
    """``user1, user2, mutual_count, union_count, jaccard`` for every friendship.

    With A and B the two clean lists without a and b: the friends listed by
    a include b, so |A| = listed(a) - 1 and |A u B| = |A| + |B| - |A n B|.
    """
    g = FriendGraph(friend_lists)
    deg = g.written_listed[1]
    d1 = deg.select(F.col("user_id").alias("user1"), F.col("degree").alias("_d1"))
    d2 = deg.select(F.col("user_id").alias("user2"), F.col("degree").alias("_d2"))
    union = (F.col("_d1") - 1) + (F.col("_d2") - 1) - F.col("mutual_count")
    return (g.mutual_counts().join(d1, "user1").join(d2, "user2")
            .select("user1", "user2", "mutual_count", union.cast("long").alias("union_count"))
            .withColumn("jaccard", F.when(F.col("union_count") > 0,
                                          F.col("mutual_count") / F.col("union_count"))))


def local_clustering_coefficients(friend_lists: DataFrame) -> DataFrame:
    """``user_id, degree, triangles, clustering`` for users with two or more friends.

    Each triangle through a user has two of its friendships at the user, so
    triangles(u) is half the summed triangle counts of u's friendships.
    """
    g = FriendGraph(friend_lists)
    ends = both_directions(g.edge_support(), "user1", "user2", "user_id", "_other", "triangles")
    per_user = ends.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("degree"), (F.sum("triangles") / 2).cast("long").alias("triangles"))
    return (per_user.where(F.col("degree") >= 2)
            .select("user_id", F.col("degree").cast("long").alias("degree"), "triangles",
                    (F.col("triangles") / (F.col("degree") * (F.col("degree") - 1) / 2)).alias("clustering")))


def triangle_summary(friend_lists: DataFrame) -> DataFrame:
    """One row: ``friendships, triangles, triples, transitivity``."""
    g = FriendGraph(friend_lists)
    edges = g.edge_support().agg(F.count(F.lit(1)).alias("friendships"),
                                 F.coalesce(F.sum("triangles"), F.lit(0)).alias("t3"),
                                 F.lit(None).cast("double").alias("triples"))
    triples = g.written_adjacency[1].agg(F.lit(None).cast("long").alias("friendships"),
                            F.lit(None).cast("long").alias("t3"),
                            F.sum(F.col("degree") * (F.col("degree") - 1) / 2).alias("triples"))
    # Two one-row aggregates stacked and folded into one row.
    both = edges.unionByName(triples).agg(
        F.coalesce(F.max("friendships"), F.lit(0)).cast("long").alias("friendships"),
        (F.coalesce(F.max("t3"), F.lit(0)) / 3).cast("long").alias("triangles"),
        F.coalesce(F.max("triples"), F.lit(0)).cast("long").alias("triples"))
    return both.withColumn("transitivity", F.when(F.col("triples") > 0,
                                                  3 * F.col("triangles") / F.col("triples")))


def approx_triangle_count(friend_lists: DataFrame, sample: float = 1.0, seed: int = 17) -> DataFrame:
    """One row ``triangles_estimate``.

    Each friendship is kept with probability ``sample`` and the triangles of
    the kept graph are scaled by 1/sample^3 (DOULION, Tsourakakis et al.,
    KDD 2009).  ``sample=1.0`` counts exactly; lower values trade accuracy
    for work on very large graphs.
    """
    edges = FriendGraph(friend_lists).friendships
    if sample < 1.0:
        # A hash of the pair, not rand(): the same friendships are kept however
        # the data is partitioned, also when a lost task is recomputed.
        bucket = F.pmod(F.xxhash64("user1", "user2", F.lit(seed)), F.lit(1_000_000))
        edges = edges.where(bucket < F.lit(int(sample * 1_000_000)))
    sampled = FriendGraph(friend_lists, friendships=edges)
    return sampled.edge_support().agg(
        (F.coalesce(F.sum("triangles"), F.lit(0)) / 3 / F.lit(sample) ** 3).cast("long").alias("triangles_estimate"))


def one_sided_friendships(friend_lists: DataFrame) -> DataFrame:
    """``user_id, friend_id``: listed friends with a row of their own who do not list back.

    Pairs listed from both ends go first, by a key that no member can dominate;
    what is left is joined on the friend alone, where a much listed one is split.
    """
    listed = FriendGraph(friend_lists).listed
    has_row = friend_lists.select(F.col("user_id").alias("friend_id"))
    back = listed.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return (listed.join(back, ["user_id", "friend_id"], "left_anti")
            .join(has_row, "friend_id", "left_semi")
            .select("user_id", "friend_id"))


def friend_list_quarantine(friend_lists: DataFrame) -> DataFrame:
    """``user_id, friends, reason``: adjacency rows with problems, once per reason.

    Reasons: ``no_list`` (NULL list), ``bad_token`` (a non-empty token that
    is not an id), ``self_listed`` (the user's own id), ``repeated_friend``
    (one id twice in the row).  Rows are checked one by one with array
    expressions; repeated input rows stay repeated.
    """
    toks = F.transform(id_tokens("friends"), lambda t: F.struct(
        F.trim(t).alias("raw"), parse_id_token(t).alias("id")))
    ids = F.filter(F.transform(toks, lambda s: s["id"]), lambda x: x.isNotNull())
    bad = F.exists(toks, lambda s: (s["raw"] != "") & s["id"].isNull())
    reasons = F.when(F.col("friends").isNull(), F.array(F.lit("no_list"))).otherwise(
        F.array_compact(F.array(
            F.when(bad, F.lit("bad_token")),
            F.when(F.array_contains(ids, F.col("user_id")), F.lit("self_listed")),
            F.when(F.size(F.array_distinct(ids)) < F.size(ids), F.lit("repeated_friend")))))
    return friend_lists.select("user_id", "friends", F.explode(reasons).alias("reason"))


# ---------------------------------------------------------------------------
# DuckDB statements computing the same results over the tables registered
# as views under their names.  Tests compare the Spark jobs with them.

CLEAN_GRAPH_SQL = """
WITH tok AS (
  SELECT user_id, trim(unnest(string_split(friends, ',')), ' ') AS t
  FROM friend_lists WHERE friends IS NOT NULL),
listed AS (
  SELECT DISTINCT user_id, TRY_CAST(t AS BIGINT) AS friend_id FROM tok
  WHERE regexp_full_match(t, '[0-9]{1,19}') AND TRY_CAST(t AS BIGINT) IS NOT NULL
    AND TRY_CAST(t AS BIGINT) <> user_id),
friendships AS (
  SELECT a.user_id AS user1, a.friend_id AS user2 FROM listed a
  JOIN listed b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
  WHERE a.user_id < a.friend_id),
adjacency AS (
  SELECT user1 AS user_id, user2 AS friend_id FROM friendships
  UNION ALL SELECT user2, user1 FROM friendships),
degrees AS (SELECT user_id, count(*) AS degree FROM adjacency GROUP BY user_id),
users AS (SELECT DISTINCT user_id FROM friend_lists),
mutual AS (
  SELECT f.user1, f.user2, count(*) AS c FROM friendships f
  JOIN listed a ON a.user_id = f.user1
  JOIN listed b ON b.user_id = f.user2 AND b.friend_id = a.friend_id
  GROUP BY f.user1, f.user2),
mutual_counts AS (
  SELECT f.user1, f.user2, CAST(coalesce(m.c, 0) AS BIGINT) AS mutual_count
  FROM friendships f LEFT JOIN mutual m USING (user1, user2)),
support AS (
  SELECT f.user1, f.user2, count(a.friend_id) AS triangles FROM friendships f
  LEFT JOIN (adjacency a JOIN adjacency b ON a.friend_id = b.friend_id)
    ON a.user_id = f.user1 AND b.user_id = f.user2
  GROUP BY f.user1, f.user2)
"""

MUTUAL_FRIEND_COUNTS_SQL = CLEAN_GRAPH_SQL + "SELECT user1, user2, mutual_count FROM mutual_counts"

MUTUAL_FRIEND_LISTS_SQL = CLEAN_GRAPH_SQL + """
SELECT f.user1, f.user2,
       coalesce(list_sort(list(a.friend_id) FILTER (WHERE a.friend_id IS NOT NULL)), []::BIGINT[]) AS mutual_friends
FROM friendships f
LEFT JOIN (listed a JOIN listed b ON a.friend_id = b.friend_id)
  ON a.user_id = f.user1 AND b.user_id = f.user2
GROUP BY f.user1, f.user2"""

TOP_MUTUAL_PAIRS_SQL = CLEAN_GRAPH_SQL + """
SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user1, user2) AS INTEGER) AS rank,
       user1, user2, mutual_count
FROM mutual_counts ORDER BY mutual_count DESC, user1, user2 LIMIT 10"""

MERGED_ADJACENCY_SQL = CLEAN_GRAPH_SQL + """
SELECT u.user_id,
       coalesce(list_sort(list(l.friend_id) FILTER (WHERE l.friend_id IS NOT NULL)), []::BIGINT[]) AS friends,
       CAST(count(l.friend_id) AS BIGINT) AS degree
FROM users u LEFT JOIN listed l USING (user_id) GROUP BY u.user_id"""

MUTUAL_FRIENDSHIPS_SQL = CLEAN_GRAPH_SQL + "SELECT user1, user2 FROM friendships"

USER_DEGREES_SQL = CLEAN_GRAPH_SQL + """
SELECT u.user_id,
       CAST((SELECT count(*) FROM listed l WHERE l.user_id = u.user_id) AS BIGINT) AS listed,
       CAST(coalesce(d.degree, 0) AS BIGINT) AS friends
FROM users u LEFT JOIN degrees d USING (user_id)"""

DEGREE_DISTRIBUTION_SQL = CLEAN_GRAPH_SQL + """
SELECT CAST(coalesce(d.degree, 0) AS BIGINT) AS degree, count(*) AS users
FROM users u LEFT JOIN degrees d USING (user_id) GROUP BY 1"""

HIGH_DEGREE_USERS_SQL = CLEAN_GRAPH_SQL + """
SELECT CAST(row_number() OVER (ORDER BY degree DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(degree AS BIGINT) AS degree
FROM degrees ORDER BY degree DESC, user_id LIMIT 10"""

MUTUAL_COUNT_HISTOGRAM_SQL = CLEAN_GRAPH_SQL + """
SELECT mutual_count, count(*) AS pairs FROM mutual_counts GROUP BY mutual_count"""

CLOSEST_FRIEND_PER_USER_SQL = CLEAN_GRAPH_SQL + """
SELECT user_id, arg_min(friend_id, (-mutual_count, friend_id)) AS friend_id,
       max(mutual_count) AS mutual_count
FROM (SELECT user1 AS user_id, user2 AS friend_id, mutual_count FROM mutual_counts
      UNION ALL SELECT user2, user1, mutual_count FROM mutual_counts)
GROUP BY user_id"""

FRIEND_JACCARD_SIMILARITY_SQL = CLEAN_GRAPH_SQL + """
SELECT m.user1, m.user2, m.mutual_count, CAST(u AS BIGINT) AS union_count,
       CASE WHEN u > 0 THEN m.mutual_count / u END AS jaccard
FROM (SELECT m.*, (SELECT count(*) FROM listed l WHERE l.user_id = m.user1) - 1
               + (SELECT count(*) FROM listed l WHERE l.user_id = m.user2) - 1 - m.mutual_count AS u
      FROM mutual_counts m) m"""

LOCAL_CLUSTERING_COEFFICIENTS_SQL = CLEAN_GRAPH_SQL + """
SELECT user_id, CAST(degree AS BIGINT) AS degree, CAST(t AS BIGINT) AS triangles,
       t / (degree * (degree - 1) / 2) AS clustering
FROM (SELECT user_id, count(*) AS degree, sum(triangles) / 2 AS t
      FROM (SELECT user1 AS user_id, triangles FROM support
            UNION ALL SELECT user2, triangles FROM support) GROUP BY user_id)
WHERE degree >= 2"""

TRIANGLE_SUMMARY_SQL = CLEAN_GRAPH_SQL + """
SELECT CAST((SELECT count(*) FROM friendships) AS BIGINT) AS friendships,
       CAST(coalesce((SELECT sum(triangles) FROM support), 0) / 3 AS BIGINT) AS triangles,
       CAST(coalesce((SELECT sum(degree * (degree - 1) / 2) FROM degrees), 0) AS BIGINT) AS triples,
       CASE WHEN coalesce((SELECT sum(degree * (degree - 1) / 2) FROM degrees), 0) > 0
            THEN 3 * CAST(coalesce((SELECT sum(triangles) FROM support), 0) / 3 AS BIGINT)
                 / (SELECT sum(degree * (degree - 1) / 2) FROM degrees) END AS transitivity"""

ONE_SIDED_FRIENDSHIPS_SQL = CLEAN_GRAPH_SQL + """
SELECT l.user_id, l.friend_id FROM listed l
WHERE l.friend_id IN (SELECT user_id FROM users)
  AND NOT EXISTS (SELECT 1 FROM listed b WHERE b.user_id = l.friend_id AND b.friend_id = l.user_id)"""

APPROX_TRIANGLE_COUNT_SQL = CLEAN_GRAPH_SQL + """
SELECT CAST(coalesce(sum(triangles), 0) / 3 AS BIGINT) AS triangles_estimate FROM support"""

READ_FRIEND_LISTS_SQL = """
SELECT user_id, list_transform(list_filter(string_split(friends, ','),
         lambda t: regexp_full_match(trim(t, ' '), '[0-9]{1,19}') AND TRY_CAST(trim(t, ' ') AS BIGINT) IS NOT NULL),
         lambda t: TRY_CAST(trim(t, ' ') AS BIGINT)) AS friends
FROM friend_lists WHERE friends IS NOT NULL"""

FRIEND_LIST_QUARANTINE_SQL = """
WITH t AS (
  SELECT user_id, friends,
         list_transform(string_split(friends, ','), lambda x: trim(x, ' ')) AS raw,
         list_transform(list_filter(string_split(friends, ','),
           lambda x: regexp_full_match(trim(x, ' '), '[0-9]{1,19}') AND TRY_CAST(trim(x, ' ') AS BIGINT) IS NOT NULL),
           lambda x: TRY_CAST(trim(x, ' ') AS BIGINT)) AS ids
  FROM friend_lists)
SELECT user_id, friends, 'no_list' AS reason FROM t WHERE friends IS NULL
UNION ALL SELECT user_id, friends, 'bad_token' FROM t WHERE friends IS NOT NULL AND len(list_filter(raw,
  lambda x: x <> '' AND NOT (regexp_full_match(x, '[0-9]{1,19}') AND TRY_CAST(x AS BIGINT) IS NOT NULL))) > 0
UNION ALL SELECT user_id, friends, 'self_listed' FROM t WHERE friends IS NOT NULL AND list_contains(ids, user_id)
UNION ALL SELECT user_id, friends, 'repeated_friend' FROM t WHERE friends IS NOT NULL
  AND len(list_distinct(ids)) < len(ids)"""

MUTUAL_FRIENDS_OF_PAIR_SQL = CLEAN_GRAPH_SQL + """,
top AS (SELECT user1 AS a, user2 AS b FROM mutual_counts ORDER BY mutual_count DESC, user1, user2 LIMIT 1)
SELECT DISTINCT la.friend_id FROM top
JOIN listed la ON la.user_id = top.a
JOIN listed lb ON lb.user_id = top.b AND lb.friend_id = la.friend_id
WHERE la.friend_id <> top.a AND la.friend_id <> top.b"""

LISTED_FRIENDS_SQL = CLEAN_GRAPH_SQL + "SELECT user_id, friend_id FROM listed"

MUTUAL_FRIEND_ROWS_SQL = CLEAN_GRAPH_SQL + """
SELECT f.user1, f.user2, a.friend_id FROM friendships f
JOIN listed a ON a.user_id = f.user1
JOIN listed b ON b.user_id = f.user2 AND b.friend_id = a.friend_id"""
