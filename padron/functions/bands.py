"""Performance bands of a rounded mean grade."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds (inclusive) of the performance bands, best first, and the label
# of a student without any grade.
BANDS = (
    (4.5, "Destacado"),
    (4.0, "Muy Bueno"),
    (3.5, "Bueno"),
    (3.0, "Regular"),
)
LOWEST_BAND = "En Riesgo"
NO_GRADES_BAND = "Sin Calificaciones"


def classify_bands(
    mean: Column | str,
    bands: tuple[tuple[float, str], ...] = BANDS,
    lowest: str = LOWEST_BAND,
    no_grades: str = NO_GRADES_BAND,
) -> Column:
    """Label a rounded mean: NULL first, then the bands from the highest bound down."""
    m = F.col(mean) if isinstance(mean, str) else mean
    expr = F.when(m.isNull(), F.lit(no_grades))
    for bound, label in sorted(bands, key=lambda b: -b[0]):
        expr = expr.when(m >= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(lowest))
