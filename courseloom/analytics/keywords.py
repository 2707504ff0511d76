"""Top keywords per language and keyword co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.labels import is_informative
from courseloom.functions.text import fingerprint
from courseloom.operators.joins import skew_join, tiled_join
from courseloom.operators.ranking import top_k
from courseloom.sources.scratch import materialize


def leading_keywords(courses: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` keywords per language, with occurrence and distinct course counts."""
    counts = (
        courses.filter("language != ''")
        .selectExpr("language", "keywords", "posexplode(keywords) AS (place, keyword)")
        .filter(is_informative(F.col("keyword")))
        .groupBy("language", "keyword")
        .agg(
            F.count("*").alias("occurrences"),
            F.expr(
                "count_if(array_position(keywords, keyword) = place + 1) AS courses"
            ),
        )
    )
    ranked = top_k(counts, ["language"], [F.desc("occurrences"), "keyword"], k)
    return ranked.select("language", "position", "keyword", "occurrences", "courses")


def top_related_keywords(courses: DataFrame, k: int = 5) -> DataFrame:
    """Return each keyword's top `k` related keywords by Jaccard similarity of their course sets.

    Courses with identical keywords are collapsed into one weighted set before generating pairs.
    """
    keywords = F.sort_array(F.array_distinct(F.filter("keywords", is_informative)))
    set_keywords = (
        courses.groupBy(keywords.alias("keywords"))
        .agg(F.count("*").alias("copies"))
        .withColumn("set_id", fingerprint("keywords"))
        .selectExpr("set_id", "copies", "explode(keywords) AS keyword")
    )
    course_counts = set_keywords.groupBy("keyword").agg(
        F.sum("copies").alias("holders")
    )
    set_keywords = materialize(
        skew_join(set_keywords, course_counts, "keyword"), "keyword-sets"
    )

    # Keywords unique to one set tie on similarity, so only the first k + 1 can reach the top k.
    is_unique_to_set = F.col("holders") == F.col("copies")
    candidates = (
        top_k(set_keywords.filter(is_unique_to_set), ["set_id"], ["keyword"], k + 1)
        .drop("position")
        .unionByName(set_keywords.filter(~is_unique_to_set))
        .selectExpr("set_id", "keyword AS related", "holders AS related_holders")
    )
    similarities = (
        tiled_join(set_keywords, candidates, "set_id", spread_by=["set_id", "keyword"])
        .filter("keyword != related")
        .groupBy("keyword", "related", "holders", "related_holders")
        .agg(F.sum("copies").alias("shared"))
        .withColumn("overlap", F.expr("shared / (holders + related_holders - shared)"))
    )
    ranked = top_k(similarities, ["keyword"], [F.desc("overlap"), "related"], k)
    return ranked.select("keyword", "position", "related", "shared", "overlap")
