"""Vector maths as column expressions, in double.

Spark has no dot-product function, so ``aggregate(zip_with(...))`` stands in. The
angular distance is ``sqrt(max(0, 2 - 2 cos))``, with cosine 0 when either vector
is all zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_doubles(x: Column | str) -> Column:
    return F.transform(_c(x), lambda v: v.cast("double"))


def dot(a: Column | str, b: Column | str) -> Column:
    products = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def norm(a: Column | str) -> Column:
    return F.sqrt(dot(a, a))


def cosine_from_parts(ab: Column, norm_a: Column, norm_b: Column) -> Column:
    return F.when((norm_a == 0) | (norm_b == 0), F.lit(0.0)).otherwise(ab / (norm_a * norm_b))


def angular_from_cosine(cos: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), F.lit(2.0) - F.lit(2.0) * cos))


def angular_distance(a: Column | str, b: Column | str) -> Column:
    return angular_from_cosine(cosine_from_parts(dot(a, b), norm(a), norm(b)))


def unit(a: Column | str) -> Column:
    """``a / |a|``; an all-zero vector stays all zeros."""
    n = norm(a)
    return F.transform(_c(a), lambda v: F.when(n == 0, F.lit(0.0)).otherwise(v.cast("double") / n))


def array_to_columns(df, col: str, n: int = 20, prefix: str | None = None):
    """The first ``n`` items of an array column as columns ``<prefix>_0`` .. ``<prefix>_{n-1}``
    (NULL past the end), in one projection."""
    prefix = prefix or col
    return df.select("*", *[F.get(F.col(col), i).alias(f"{prefix}_{i}") for i in range(n)])
