"""Double-precision vector arithmetic on array columns."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextpick.functions.numbers import is_finite

# Unrolled sums benefit from codegen, but the JVM won't JIT-compile methods that grow too large.
_MAX_UNROLLED_SIZE = 16


def is_vector(values: Column, size: int) -> Column:
    """Return true if the array contains exactly ``size`` elements, all finite."""
    return (F.size(values) == size) & F.forall(values, lambda value: is_finite(value))


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two array columns of length ``size``; null if either is null."""
    if size <= _MAX_UNROLLED_SIZE:
        terms = (f"double(get({left}, {i})) * get({right}, {i})" for i in range(size))
        return F.expr(" + ".join(terms))
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _add_square(total: Column, value: Column) -> Column:
    return total + value.cast("double") * value


def l2_norm(values: Column) -> Column:
    return F.sqrt(F.aggregate(values, F.lit(0.0), _add_square))


def unit_vector(values: Column) -> Column:
    """L2-normalize a vector so dot products give cosine similarity; null for a zero vector."""

    def normalize(squared_norm: Column) -> Column:
        return F.when(
            squared_norm > 0, F.transform(values, lambda x: x / F.sqrt(squared_norm))
        )

    return F.aggregate(values, F.lit(0.0), _add_square, normalize)


def clip_cosine(cosine: Column) -> Column:
    """Clip a cosine to [-1, 1] to correct for floating-point error. Nulls are preserved."""
    return F.when(F.abs(cosine) > 1, F.signum(cosine)).otherwise(cosine)


def vector_columns(values: Column, size: int) -> list[Column]:
    """Expand a vector into one column per dimension, named v1, v2 and so on."""
    return [values[i].alias(f"v{i + 1}") for i in range(size)]


def one_hot_vector(size: Column, index: Column) -> Column:
    """Build a sparse MLlib vector with a 1 at ``index``, or all zeros if ``index`` is null.

    ``OneHotEncoder`` lists every category in the schema, which doesn't scale to millions of
    categories. A JSON round trip is the only built-in way to convert columns to a sparse vector.
    """
    indices = F.array_compact(F.array(index))
    sparse_struct = F.struct(
        F.lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        F.array_repeat(F.lit(1.0), F.size(indices)).alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(sparse_struct.alias("vector"))), schema)[
        "vector"
    ]
