"""Build neighbour lists from scored edges, grouping exact duplicates to reduce the edge count.

Each list holds the top k scores, with ties broken by the smaller id. It is stored as the parallel
arrays similar_ids and scores, ordered by score and then by id, both descending.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.operators.joins import skew_join
from courseloom.operators.ranking import top_k
from courseloom.sources.scratch import materialize


def build_neighbour_lists(
    items: DataFrame, id_column: str, edges: DataFrame, k: int
) -> DataFrame:
    """Add each item's top `k` neighbours from its distinct outgoing `edges` (src, dst, score)."""
    top_entries = _collect_top_entries(edges, k).withColumnRenamed("src", id_column)
    return items.join(top_entries, id_column, "left").select(
        *items.columns, *_unzip_entries(F.col("entries"))
    )


def _collect_top_entries(edges: DataFrame, k: int) -> DataFrame:
    ranked = top_k(edges, ["src"], [F.desc("score"), "dst"], k)
    sorted_entries_expr = (
        "sort_array(collect_list(struct(position, struct(score, dst) AS entry))).entry"
    )
    return ranked.groupBy("src").agg(F.expr(sorted_entries_expr).alias("entries"))


def _unzip_entries(entries: Column) -> list[Column]:
    sorted_entries = F.sort_array(entries, asc=False)
    return [
        F.coalesce(sorted_entries["dst"], F.array()).alias("similar_ids"),
        F.coalesce(sorted_entries["score"], F.array()).alias("scores"),
    ]


@dataclass(frozen=True)
class Copies:
    """Groups of exact duplicates, so that a search processes identical content only once.

    `members` holds the items with their content hash, `profile`. `groups` has one row per hash,
    with the content, a numeric `node`, and `ids`: the k + 1 smallest member ids. No other member
    can appear in a neighbour list, since it ties with k smaller ids besides the source item.
    """

    members: DataFrame
    groups: DataFrame
    id_column: str
    k: int

    @classmethod
    def find(
        cls, items: DataFrame, id_column: str, content_cols: Sequence[str], k: int
    ) -> "Copies":
        """Group `items` by the non-null `content_cols`, for neighbour lists of up to `k` entries."""
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}.")
        # Concatenate two hashes, since 64 bits would collide across billions of distinct values.
        content_hash = F.concat_ws(
            " ", *(F.hex(F.xxhash64(F.lit(seed), *content_cols)) for seed in (1, 2))
        )
        members = materialize(items.withColumn("profile", content_hash), "members")
        groups = (
            top_k(members, ["profile"], [id_column], k + 1)
            .groupBy("profile")
            .agg(
                F.collect_list(id_column).alias("ids"),
                *(F.first(c).alias(c) for c in content_cols),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        return cls(members, materialize(groups, "groups"), id_column, k)

    def member_nodes(self) -> DataFrame:
        """Return the members with the node id of their group."""
        return skew_join(self.members, self.groups.select("profile", "node"), "profile")

    def loops(self, score: Column) -> DataFrame:
        """Return a self-loop per multi-member group, with `score` as the within-group similarity."""
        node = F.col("node")
        duplicate_groups = self.groups.filter("size(ids) > 1")
        return duplicate_groups.select(
            node.alias("src"), node.alias("dst"), score.alias("score")
        )

    def lists(self, edges: DataFrame) -> DataFrame:
        """Build each member's neighbour list from distinct group-level `edges`, including `loops`."""
        top_entries = _collect_top_entries(
            expand_to_group_members(edges, self.groups), self.k + 1
        )
        top_entries = top_entries.join(
            self.groups.selectExpr("node AS src", "profile"), "src"
        ).drop("src")
        non_self_entries = F.filter(
            "entries", lambda entry: entry["dst"] != F.col(self.id_column)
        )
        return skew_join(
            self.members, materialize(top_entries, "group-lists"), "profile", "left"
        ).select(
            *self.members.columns, *_unzip_entries(F.slice(non_self_entries, 1, self.k))
        )


def expand_to_group_members(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Explode each edge to a duplicate group into one edge per member in the group's `ids`."""
    member_ids = groups.selectExpr("node AS dst", "ids")
    return skew_join(edges, member_ids, "dst").selectExpr(
        "src", "explode(ids) AS dst", "score"
    )
