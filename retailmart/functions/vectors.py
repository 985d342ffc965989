"""Arithmetic on low-dimensional dense vectors represented as ``array<double>``.

The dimension is known when the query plan is built, so every sum is unrolled. This keeps the expressions eligible for
whole-stage code generation, which ``zip_with`` and ``aggregate`` don't support.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vector with a norm below this threshold is numerical noise and is treated as the zero vector.
NORM_EPSILON = 1e-9

# An array column name or a sequence of literal values.
Vector = str | Sequence[float]


def _element_exprs(vector: Vector, rank: int) -> list[str]:
    if isinstance(vector, str):
        return [f"`{vector}`[{i}]" for i in range(rank)]
    return [f"({float(value)!r}D)" for value in vector]


def _sum_terms_sql(template: str, left: Vector, right: Vector, rank: int) -> str:
    terms = [
        template.format(a=a, b=b)
        for a, b in zip(
            _element_exprs(left, rank), _element_exprs(right, rank), strict=True
        )
    ]
    return " + ".join(terms) or "0D"


def _to_double_array(elements: Iterable[str]) -> Column:
    return F.expr(f"cast(array({', '.join(elements)}) as array<double>)")


def _norm_sql(vector: Vector, rank: int) -> str:
    return f"sqrt({_sum_terms_sql('{a} * {b}', vector, vector, rank)})"


def dot(left: Vector, right: Vector, rank: int) -> Column:
    """Return the dot product of two vectors."""
    return F.expr(_sum_terms_sql("{a} * {b}", left, right, rank))


def squared_distance(left: Vector, right: Vector, rank: int) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return F.expr(_sum_terms_sql("({a} - {b}) * ({a} - {b})", left, right, rank))


def length(vector: Vector, rank: int) -> Column:
    """Return the L2 norm, or 0 if it is below ``NORM_EPSILON``."""
    norm = _norm_sql(vector, rank)
    return F.expr(f"if({norm} < {NORM_EPSILON}, 0D, {norm})")


def l2_normalize(vector: str, rank: int) -> Column:
    """Scale the vector to unit length, or return all zeros if its norm is below ``NORM_EPSILON``."""
    norm = _norm_sql(vector, rank)
    return _to_double_array(
        f"if({norm} < {NORM_EPSILON}, 0D, {element} / {norm})"
        for element in _element_exprs(vector, rank)
    )


def cosine(left: Vector, right: Vector, rank: int) -> Column:
    """Return the cosine similarity of two vectors, or 0 if either norm is below ``NORM_EPSILON``."""
    return F.coalesce(
        F.try_divide(dot(left, right, rank), length(left, rank) * length(right, rank)),
        F.lit(0.0),
    )


def scale_vector(vector: str, scalar_column: str, rank: int) -> Column:
    """Multiply the vector by the value in ``scalar_column``."""
    return _to_double_array(
        f"{element} * `{scalar_column}`" for element in _element_exprs(vector, rank)
    )


def aggregate_elementwise(agg_func: str, vector: str, rank: int) -> Column:
    """Apply a SQL aggregate such as ``sum`` element-wise, allowing partial aggregation before the shuffle."""
    return _to_double_array(
        f"{agg_func}({element})" for element in _element_exprs(vector, rank)
    )
