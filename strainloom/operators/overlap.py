"""Exact overlap metrics for members that share groups, without enumerating member pairs in large groups.

Groups are split by size. Members of a small group are compared pairwise, at a bounded cost per row. For
large groups, each member is first reduced to its profile, the set of large groups it belongs to, and
profiles are joined on their common subsets. Only wide profiles, which have too many subsets to
enumerate, are compared pairwise with other profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom.operators.frames import set_fingerprint, top_n_per_group, union_all
from strainloom.operators.joins import join_skewed, never_broadcast
from strainloom.operators.memberships import in_shared_groups
from strainloom.sources.workspace import materialize_in_small_partitions, materialize

SMALL_GROUP_THRESHOLD = 32
NARROW_PROFILE_THRESHOLD = 10
# Expected number of pairs and peer candidates per membership, used to size tasks.
PAIRS_PER_ROW = 4


class Overlaps:
    """Overlap metrics for materialized, deduplicated (`member`, `group`) rows. Thresholds only affect performance."""

    def __init__(
        self,
        memberships: DataFrame,
        small_group: int = SMALL_GROUP_THRESHOLD,
        narrow_profile: int = NARROW_PROFILE_THRESHOLD,
    ):
        self._spark = memberships.sparkSession
        self.shared = materialize_in_small_partitions(
            in_shared_groups(memberships), PAIRS_PER_ROW
        )
        is_small = F.col("group_size") <= small_group
        self._small = self.shared.filter(is_small).select("member", "group")
        self._large = self.shared.filter(~is_small).select("member", "group")
        self._members = materialize(
            self._large.groupBy("member").agg(
                set_fingerprint("group").alias("profile"), F.count("*").alias("width")
            )
        )
        profiles = self._members.groupBy(
            "profile", (F.col("width") > narrow_profile).alias("is_wide")
        ).agg(F.min("member").alias("member"), F.count("*").alias("holders"))
        self._profile_groups = materialize(
            join_skewed(self._large, profiles, "member").drop("member")
        )

    def peer_counts(self) -> DataFrame:
        """Return each `member`'s `peer_count`, the number of other members sharing a group with it. Omit zeros."""
        subsets = self._subsets()
        supports = subsets.groupBy("subset").agg(F.sum("holders").alias("support"))
        inclusion_exclusion_terms = join_skewed(subsets, supports, "subset").selectExpr(
            "profile", "IF(size(subset) % 2 = 1, support, -support) AS reached"
        )
        wide_pair_terms = self._wide_pairs().selectExpr(
            "profile", "other_holders AS reached"
        )
        profiles = inclusion_exclusion_terms.unionByName(wide_pair_terms).groupBy(
            "profile"
        )
        large_group_peers = join_skewed(
            self._members,
            profiles.agg((F.sum("reached") - 1).alias("peers")),
            "profile",
        )
        small_group_only_peers = (
            self._small_pairs()
            .filter("shared_large = 0")
            .selectExpr("member", "1L AS peers")
        )
        partial_counts = large_group_peers.select("member", "peers").unionByName(
            small_group_only_peers
        )
        return materialize(
            partial_counts.groupBy("member").agg(F.sum("peers").alias("peer_count")),
            self._spark,
        )

    def closest_peers(self, limit: int) -> DataFrame:
        """Return each `member`'s top `limit` peers and their `rank`, by most groups `shared`, then lowest `peer`.

        A peer that shares exactly a given subset of large groups can qualify only if it is among the lowest member
        IDs with that subset. `limit + 1` candidates are kept, because one may be the member itself.
        """
        candidate_limit = limit + 1
        rank_order = [F.desc("shared"), "peer"]
        profile_peers = top_n_per_group(
            self._members, ["profile"], ["member"], candidate_limit
        ).selectExpr("profile", "member AS peer")
        subsets = self._subsets().drop("holders")
        subset_peers = top_n_per_group(
            subsets.join(profile_peers, "profile"),
            ["subset"],
            ["peer"],
            candidate_limit,
        )
        subset_candidates = join_skewed(
            subsets, subset_peers.select("subset", "peer"), "subset"
        )
        wide_candidates = join_skewed(
            self._wide_pairs(),
            profile_peers.withColumnRenamed("profile", "other"),
            "other",
        )
        profile_candidates = union_all(
            [
                subset_candidates.withColumn("shared", F.size("subset").cast("long")),
                wide_candidates,
            ]
        )
        profile_candidates = profile_candidates.groupBy("profile", "peer").agg(
            F.max("shared").alias("shared")
        )
        large_group_peers = join_skewed(
            self._members,
            top_n_per_group(
                profile_candidates, ["profile"], rank_order, candidate_limit
            ),
            "profile",
        )
        small_group_peers = self._small_pairs().withColumn(
            "shared", F.expr("shared_small + shared_large")
        )
        candidates = union_all(
            df.select("member", "peer", "shared")
            for df in (large_group_peers, small_group_peers)
        )
        scored = (
            candidates.filter("member <> peer")
            .groupBy("member", "peer")
            .agg(F.max("shared").alias("shared"))
        )
        return materialize(
            top_n_per_group(scored, ["member"], rank_order, limit), self._spark
        )

    def _subsets(self) -> DataFrame:
        """Enumerate every non-empty `subset` of each narrow `profile`, with the profile's member count as `holders`."""
        narrow_profiles = self._profile_groups.filter("NOT is_wide").groupBy(
            "profile", "holders"
        )
        profiles = narrow_profiles.agg(
            F.sort_array(F.collect_list("group")).alias("groups")
        )
        masks = profiles.withColumn(
            "mask", F.expr("explode(sequence(1, shiftleft(1, size(groups)) - 1))")
        )
        subset_expr = "filter(groups, (item, bit) -> getbit(mask, bit) = 1) AS subset"
        return never_broadcast(masks.selectExpr("profile", "holders", subset_expr))

    def _wide_pairs(self) -> DataFrame:
        """Return overlapping profile pairs where at least one is wide, in both directions, with their `shared` count."""
        other_profiles = self._profile_groups.selectExpr(
            "group",
            "profile AS other",
            "holders AS other_holders",
            "is_wide AS other_is_wide",
        )
        pairs = (
            join_skewed(other_profiles, self._profile_groups.filter("is_wide"), "group")
            .groupBy("profile", "holders", "other", "other_holders", "other_is_wide")
            .agg(F.count("*").alias("shared"))
        )
        reversed_pairs = pairs.filter("NOT other_is_wide").select(
            "other", "profile", "holders", "shared"
        )
        return pairs.select("profile", "other", "other_holders", "shared").union(
            reversed_pairs
        )

    def _small_pairs(self) -> DataFrame:
        """Return member pairs that share a small group, in both directions, with `shared_small` and `shared_large`.

        Shared large groups are counted by probing from the member that has fewer of them.
        """
        members = join_skewed(
            self._small, self._members.drop("profile"), "member", "left"
        ).fillna(0, ["width"])
        peers = members.selectExpr("group", "member AS peer", "width AS peer_width")
        pairs = (
            members.join(peers, "group")
            .filter("width < peer_width OR (width = peer_width AND member < peer)")
            .groupBy("member", "peer")
            .agg(F.count("*").alias("shared_small"))
        )
        peer_groups = self._large.selectExpr(
            "member AS peer", "group", "true AS is_shared"
        )
        probed = join_skewed(
            join_skewed(pairs, self._large, "member", "left"),
            peer_groups,
            ["peer", "group"],
            "left",
        )
        pair_counts = probed.groupBy("member", "peer", "shared_small").agg(
            F.count("is_shared").alias("shared_large")
        )
        symmetric_pairs_expr = "stack(2, member, peer, peer, member) AS (member, peer)"
        return pair_counts.selectExpr(
            symmetric_pairs_expr, "shared_small", "shared_large"
        )
