"""Codes compared the way the databases of older booking systems do."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

#: Letter case and trailing spaces don't count; accents and leading spaces do.
LOOSE = "UTF8_LCASE_RTRIM"


def compared_loosely(df: DataFrame, collation: str = LOOSE) -> DataFrame:
    """``df`` with all texts under ``collation``: filters, joins, groups and distinct rows then follow it.

    ``web`` and ``WEB `` so match ``WEB``. Values stay as they are stored. Without it, codes are compared exactly.
    """
    return df.withColumns({field.name: F.collate(field.name, collation)
                           for field in df.schema.fields if isinstance(field.dataType, T.StringType)})
