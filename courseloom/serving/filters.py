"""Facet filters encoded as join keys.

Each of a request's four filters is optional, so evaluating them directly would require a cross join
of requests and courses. Instead, a request's filters are packed into one `filters` struct, and each
course is exploded into the structs it satisfies: one per shape (the bitmask of active filters) and,
for category filters, per keyword. The two sides can then be equi-joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_NAMES = ("language", "level", "source_name", "category")
FILTERED_COLUMNS = ["language", "level", "source_name", "keywords"]

_FILTER_BITS = {name: 1 << i for i, name in enumerate(FILTER_NAMES)}


def request_filters() -> Column:
    """Build a request's `filters` struct. Null or empty filters are inactive."""
    shape_expr = " + ".join(
        f"IF({name} != '', {bit}, 0)" for name, bit in _FILTER_BITS.items()
    )
    return _build_filters_struct(f"({shape_expr})")


def no_filters() -> Column:
    """Return the `filters` struct that matches every course."""
    null_fields = (F.lit(None).cast("string").alias(name) for name in FILTER_NAMES)
    return F.struct(F.lit(0).alias("shape"), *null_fields)


def explode_satisfied_filters(flat_courses: DataFrame, shapes: Column) -> DataFrame:
    """Explode each course into the distinct `filters` structs it satisfies for the given shapes."""
    categories = f"IF(shape & {_FILTER_BITS['category']} = 0, array(''), array_distinct(keywords))"
    return (
        flat_courses.withColumn("shape", F.explode(shapes))
        .withColumn("category", F.explode(F.expr(categories)))
        .withColumn("filters", _build_filters_struct("shape"))
        .drop("shape", "category", "keywords")
    )


def filter_labels() -> Column:
    """Return one label per active filter in `filters`. A course must have all of them to match."""
    return _compact_labels(
        F.array(*(_encode_label(name, F.col("filters")[name]) for name in FILTER_NAMES))
    )


def course_labels() -> Column:
    """Return a label for each individual filter that a flattened course satisfies."""
    scalar_labels = F.array(
        *(
            _encode_label(name, F.col(name))
            for name in FILTER_NAMES
            if name != "category"
        )
    )
    keywords = F.coalesce("keywords", F.array())
    return _compact_labels(
        F.concat(
            scalar_labels,
            F.transform(keywords, lambda keyword: _encode_label("category", keyword)),
        )
    )


def _encode_label(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{_FILTER_BITS[name]} "), value)


def _compact_labels(labels: Column) -> Column:
    return F.array_compact(labels).cast("array<binary>")


def _build_filters_struct(shape_expr: str) -> Column:
    fields = (
        f"IF({shape_expr} & {bit} = 0, NULL, {name}) AS {name}"
        for name, bit in _FILTER_BITS.items()
    )
    return F.expr(f"struct({shape_expr} AS shape, {', '.join(fields)})")


def filter_courses(
    courses: DataFrame,
    language: str | None = None,
    level: str | None = None,
    source_name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Apply a single set of filters to `courses` in a form that allows predicate pushdown."""
    for column, value in (
        ("language", language),
        ("level", level),
        ("source.name", source_name),
    ):
        if value:
            courses = courses.filter(F.col(column) == value)
    return (
        courses.filter(F.array_contains("keywords", category)) if category else courses
    )
