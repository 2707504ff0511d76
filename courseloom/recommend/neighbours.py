"""Course similarity search within each language, using the vectors from `Features`."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.functions.text import trim
from courseloom.functions.vectors import round_score, sparse_vector, total
from courseloom.operators.bucket_search import approximate_nearest
from courseloom.operators.cosine import (
    CosineIndex,
    linked_groups,
    nearest,
    pairs_above,
    require_cosine,
)
from courseloom.operators.joins import skew_join, tiled_join
from courseloom.operators.neighbour_lists import (
    Copies,
    build_neighbour_lists,
    expand_to_group_members,
)
from courseloom.sources.scratch import materialize

NUM_NEIGHBOURS = 5
MIN_COSINE = 0.25
STRICT_MIN_COSINE = 0.30
NEAR_DUPLICATE_MIN_COSINE = 0.9


@dataclass(frozen=True)
class CourseSpace:
    """Courses grouped by identical vectors, with one vector per group in `nodes`."""

    copies: Copies
    nodes: DataFrame
    min_cosine: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        min_cosine: float,
        k: int = NUM_NEIGHBOURS,
        apart_by: str | None = None,
        open_to_new_texts: bool = False,
        chosen: DataFrame | None = None,
    ) -> "CourseSpace":
        """Group duplicate vectors. Courses with the same `apart_by` value are never paired.

        A term that occurs in only one course adds nothing to any cosine similarity, so it is
        dropped unless `open_to_new_texts` is set. Courses that differ only in such terms can then
        be grouped as duplicates.

        If given, `chosen` restricts the search to its course_ids and supplies the `apart_by`
        column. It is joined after the vectors are pruned to the data the search needs.
        """
        require_cosine(min_cosine)
        exclusion_cols = [apart_by] if apart_by else []
        vector = _language_scoped_vector(min_df=1 if open_to_new_texts else 2)
        if chosen is None:
            items = vectors.select("course_id", "language", *exclusion_cols, vector)
        else:
            items = vectors.select("course_id", "language", vector).join(
                chosen, "course_id"
            )
        copies = Copies.find(
            items, "course_id", ["language", *exclusion_cols, "vector"], k
        )
        origin = F.xxhash64(apart_by) if apart_by else F.col("node")
        return cls(copies, copies.groups.withColumn("origin", origin), min_cosine)

    @cached_property
    def index(self) -> CosineIndex:
        """The index for exact search, built lazily on first access."""
        return CosineIndex.build(self.nodes, self.min_cosine, "language")

    def loops(self) -> DataFrame:
        """Return a self-loop for each group whose within-group similarity meets `min_cosine`."""
        score = round_score(
            total(F.transform("vector.weights", lambda weight: weight * weight))
        )
        return self.copies.loops(score).filter(F.col("score") >= self.min_cosine)

    def edges(self, exact: bool) -> DataFrame:
        """Return scored edges from each group to its nearest neighbours.

        Approximate search scales linearly but may miss a few neighbours.
        """
        if exact:
            return nearest(self.index, self.index, self.copies.k)
        return approximate_nearest(
            self.nodes, self.copies.k, self.min_cosine, index=self.index
        )

    def lists(self, exact: bool) -> DataFrame:
        """Build neighbour lists for all courses."""
        return self._lists(self.copies, self.edges(exact))

    def lists_of(self, query_ids: DataFrame) -> DataFrame:
        """Build exact neighbour lists for only the course_ids in `query_ids`."""
        members = self.copies.members.select("course_id", "language", "profile")
        members = materialize(
            members.join(query_ids, "course_id", "left_semi"), "owners"
        )
        query_copies = replace(self.copies, members=members)
        probes = self.index.restricted_to(
            query_copies.member_nodes().select("node").distinct()
        )
        return self._lists(query_copies, nearest(probes, self.index, self.copies.k))

    def _lists(self, query_copies: Copies, edges: DataFrame) -> DataFrame:
        lists = query_copies.lists(edges.unionByName(self.loops()))
        return lists.select("course_id", "language", "similar_ids", "scores")

    def pairs(self) -> DataFrame:
        """Return all pairs of similar courses, with the smaller id as `src`.

        Groups of up to k duplicates store all their members in `ids`, so pairs of such groups are
        expanded without a shuffle.
        """
        group_pairs = pairs_above(self.index.carrying(F.struct("language", "ids")))
        group_pairs = materialize(group_pairs, "group-pairs")
        has_all_ids = (
            F.greatest(F.size("src_detail.ids"), F.size("dst_detail.ids"))
            <= self.copies.k
        )
        exploded_pairs = (
            group_pairs.filter(has_all_ids)
            .withColumn("one", F.explode("src_detail.ids"))
            .selectExpr(
                "one",
                "explode(dst_detail.ids) AS other",
                "src_detail.language",
                "score",
            )
        )
        remaining_pairs = (
            group_pairs.filter(~has_all_ids)
            .select("src", "dst", "score")
            .unionByName(self.loops())
        )
        return exploded_pairs.unionByName(
            self._member_pairs(materialize(remaining_pairs, "copy-pairs"))
        ).selectExpr(
            "least(one, other) AS src",
            "greatest(one, other) AS dst",
            "language",
            "score",
        )

    def _member_pairs(self, pairs: DataFrame) -> DataFrame:
        members = self.copies.member_nodes().select("node", "course_id", "language")
        members = materialize(members, "member-nodes")
        pairs = tiled_join(
            pairs, members.toDF("src", "one", "language"), "src", ["src", "dst"]
        )
        dst_members = members.drop("language").toDF("dst", "other")
        pairs = tiled_join(pairs, dst_members, "dst", ["one", "dst"])
        return pairs.filter("src != dst OR one < other").select(
            "one", "other", "language", "score"
        )


def _language_scoped_vector(min_df: int) -> Column:
    """Drop `vector` terms below `min_df` and hash the rest to language-specific 64-bit keys."""
    entries = F.filter(
        F.arrays_zip("vector.terms", "vector.weights", "dfs"),
        lambda entry: entry["dfs"] >= min_df,
    )
    keys = F.transform(entries["terms"], lambda term: F.xxhash64("language", term))
    return sparse_vector(keys, entries["weights"]).alias("vector")


def find_neighbours_for_new_texts(
    vectors: DataFrame, index: CosineIndex, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find the nearest indexed courses for new texts, which must have numeric ids.

    `index` must come from a `CourseSpace` built with `open_to_new_texts=True`.
    """
    # Indexed groups never have a negative origin, so any of them can match a new text.
    query_vectors = vectors.select(
        F.col("course_id").alias("node"),
        F.lit(-1).cast("long").alias("origin"),
        "language",
        _language_scoped_vector(min_df=1),
    )
    probes = CosineIndex.build(
        materialize(query_vectors, "new-texts"), index.threshold, index.part
    )
    edges = expand_to_group_members(nearest(probes, index, k), index.vectors)
    query_ids = probes.vectors.selectExpr("node AS course_id", "language")
    return build_neighbour_lists(query_ids, "course_id", edges, k)


def find_cross_source_matches(
    vectors: DataFrame,
    courses: DataFrame,
    min_cosine: float = MIN_COSINE,
    exact: bool = False,
) -> DataFrame:
    """For each course with a source, find the most similar course from a different source."""
    sources = courses.select(
        "course_id", F.lower(trim("source.name")).alias("source_key")
    )
    valid_sources = sources.filter("source_key != ''")
    space = CourseSpace.build(
        vectors, min_cosine, k=1, apart_by="source_key", chosen=valid_sources
    )
    groups = space.copies.groups
    candidates = groups.selectExpr(
        "node AS dst", "array_min(ids) AS match_id", "source_key AS match_source"
    )
    best_matches = (
        skew_join(space.edges(exact), candidates, "dst")
        .groupBy("src")
        .agg(
            F.expr("min(struct(-score AS rank, match_id, match_source, score)) AS best")
        )
        .join(groups.selectExpr("node AS src", "profile"), "src")
    )
    return skew_join(
        space.copies.members, materialize(best_matches, "matches"), "profile", "left"
    ).select(
        "course_id", "source_key", "best.match_id", "best.match_source", "best.score"
    )


def find_near_duplicate_groups(
    vectors: DataFrame,
    courses: DataFrame,
    min_cosine: float = NEAR_DUPLICATE_MIN_COSINE,
) -> DataFrame:
    """Group near-duplicate courses into connected components, identified by their smallest id."""
    space = CourseSpace.build(vectors, min_cosine, k=1)
    components = (
        space.loops()
        .selectExpr("src AS node")
        .join(linked_groups(space.index), "node", "full")
        .selectExpr("node", "coalesce(component, node) AS component")
        .join(space.copies.groups.select("node", "profile"), "node")
    )
    sources = courses.selectExpr("course_id", "source.name AS source_name")
    members = skew_join(
        space.copies.members.select("course_id", "profile"), components, "profile"
    )
    members = materialize(members.join(sources, "course_id"), "relisted")
    group_stats = members.groupBy("component").agg(
        F.min("course_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("source_name").alias("sources"),
    )
    return skew_join(members, group_stats, "component").select(
        "course_id", "group_id", "group_size", "sources"
    )
