"""Sort keys for selecting one row per group with ``min`` or ``min_by``, which pre-aggregate before the shuffle."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def nulls_last(*columns: str) -> list[Column]:
    """Return struct fields that sort by ``columns`` ascending, nulls last. Structs sort nulls first by default."""
    return [
        field
        for name in columns
        for field in (expr(f"`{name}` IS NULL AS no_{name}"), col(name))
    ]
