"""Keep-first de-duplication in file order, built as an aggregate so hot keys pre-aggregate."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.config import FILE_ORDER


def keep_first(df: DataFrame, key: str, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """One row per distinct ``key`` (NULL is one group): the row that sorts first by ``order``.

    ``min`` over a struct led by the order columns picks the earliest record. Unlike a
    ``row_number`` window, an aggregate combines map-side, so a key holding a third of all
    rows (the NULL id, say) is reduced inside each input partition before the shuffle
    instead of landing whole in one task. Rows equal in ``order`` must be identical, which
    makes the result independent of partitioning and physical row order.
    """
    first, get = first_records(df, key, df.columns, order)
    return first.select(*[get(c).alias(c) for c in df.columns])


def first_records(
    df: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = FILE_ORDER
) -> tuple[DataFrame, Callable[[str], Column]]:
    """The keep-first aggregate (key plus the kept record as a struct) and a getter for its columns.

    Callers project straight from the struct, so de-duplication and typing cost one
    aggregate and one projection.
    """
    order = list(order)
    rest = [c for c in columns if c != key and c not in order]
    first = df.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_first"))

    def get(c: str) -> Column:
        return F.col(key) if c == key else F.col(f"_first.{c}")

    return first, get

