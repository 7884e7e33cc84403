"""Column expressions for exploding named conditions into labelled rows."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, explode, when


def explode_labels(**conditions: Column) -> Column:
    """Generate one row for each true condition, containing that condition's name."""
    return explode(
        array_compact(
            array(*(when(condition, label) for label, condition in conditions.items()))
        )
    )
