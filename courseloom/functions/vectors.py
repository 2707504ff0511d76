"""Sparse vectors, stored as a struct of two parallel arrays: distinct `terms` and `weights`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 6

# A cosine similarity within this margin of a threshold may still meet it after rounding.
ROUNDING_TOLERANCE = 10.0**-SCORE_DECIMALS


def sparse_vector(terms: Column, weights: Column) -> Column:
    """Build a sparse vector struct from parallel term and weight arrays."""
    return F.struct(terms.alias("terms"), weights.alias("weights"))


def explode_vector(vector_col: str = "vector") -> Column:
    """Explode a vector into one (`term`, `weight`) row per entry."""
    return F.inline(F.arrays_zip(f"{vector_col}.terms", f"{vector_col}.weights")).alias(
        "term", "weight"
    )


def total(values: Column) -> Column:
    """Sum an array in element order so that the floating-point result is deterministic."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def l2_normalize(weights: Column) -> Column:
    """Scale `weights` to unit L2 norm. A zero vector is returned unchanged."""
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda sum_squares, weight: sum_squares + weight * weight,
        lambda sum_squares: F.when(sum_squares == 0, weights).otherwise(
            F.transform(weights, lambda weight: weight / F.sqrt(sum_squares))
        ),
    )


def elementwise_product(left: Column, right: Column) -> Column:
    """Map each shared term to the product of its weights, using a single hash-based pass."""
    weight_maps = (
        F.map_from_arrays(vector["terms"], vector["weights"])
        for vector in (left, right)
    )
    products = F.map_zip_with(
        *weight_maps, lambda term, left_weight, right_weight: left_weight * right_weight
    )
    return F.map_filter(products, lambda term, product: product.isNotNull())


def dot(left: Column, right: Column) -> Column:
    """Return the dot product, or null if either vector is null."""
    return total(F.map_values(elementwise_product(left, right)))


def round_score(cosine: Column | str) -> Column:
    """Round a cosine for comparison and output, so floating-point error does not break ties."""
    return F.round(cosine, SCORE_DECIMALS)
