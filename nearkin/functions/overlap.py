"""Set similarity measures computed from set sizes and intersection size."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class SetMeasure:
    """A similarity measure that increases with intersection size ``c`` and decreases with set sizes ``a`` and ``b``.

    ``formula`` is the SQL template for the similarity, and ``inequality`` is a division-free template for
    "similarity >= p / q". The methods take the three sizes as SQL expressions.
    """

    name: str
    formula: str
    inequality: str

    def value(
        self, n_common: str = "n_common", size_a: str = "size_a", size_b: str = "size_b"
    ) -> Column:
        """Return the similarity, or 0 if either set is empty."""
        return expr(
            f"coalesce({self.formula.format(**_as_doubles(n_common, size_a, size_b))}, 0)"
        )

    def reaches(
        self,
        threshold: float,
        n_common: str = "n_common",
        size_a: str = "size_a",
        size_b: str = "size_b",
    ) -> Column:
        """Check that the similarity is at least ``threshold``, comparing integer values so that exact ties pass."""
        p, q = Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        return expr(
            self.inequality.format(p=p, q=q, **_as_doubles(n_common, size_a, size_b))
        )


def _as_doubles(n_common: str, size_a: str, size_b: str) -> dict[str, str]:
    """Cast sizes to double, as their products can overflow int64. Equal products still round to equal values."""
    return {
        "c": f"double({n_common})",
        "a": f"double({size_a})",
        "b": f"double({size_b})",
    }


JACCARD = SetMeasure(
    "jaccard",
    "try_divide({c}, {a} + {b} - {c})",
    "{q} * {c} >= {p} * ({a} + {b} - {c})",
)
BINARY_COSINE = SetMeasure(
    "cosine",
    "try_divide({c}, sqrt({a} * {b}))",
    "({q} * {c}) * ({q} * {c}) >= ({p} * {a}) * ({p} * {b})",
)
SET_MEASURES = {measure.name: measure for measure in (JACCARD, BINARY_COSINE)}
