"""Pivot code/value pairs from long to wide format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when


def pivot_codes(
    df: DataFrame,
    keys: Sequence[str],
    code: str,
    value: str,
    columns: Mapping[str, str],
    labels: Sequence[str] = (),
    newest_by: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per key, with a column for each code in ``columns``. Other codes are ignored.

    Multiple values for a key resolve to the maximum, or to the latest non-null value if ``newest_by``
    gives an ordering. The ``labels`` columns are aggregated the same way across the codes. Unlike
    ``DataFrame.pivot``, this needs only one shuffle and also works on streaming DataFrames.
    """

    def aggregate_values(column: Column) -> Column:
        if not newest_by:
            return F.max(column)
        return max_by(column, when(column.isNotNull(), struct(*newest_by)))

    return (
        df.where(col(code).isin(*columns))
        .groupBy(*keys)
        .agg(
            *(aggregate_values(col(label)).alias(label) for label in labels),
            *(
                aggregate_values(when(col(code) == pivot_code, col(value))).alias(name)
                for pivot_code, name in columns.items()
            ),
        )
    )
