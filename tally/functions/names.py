"""Display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` where a missing part counts as empty text.

    So ('Ana', NULL) gives 'Ana ', (NULL, 'Ruiz') gives ' Ruiz' and two
    NULLs give a single blank.  Plain ``concat`` would give NULL and
    ``concat_ws`` would drop the blank, so neither is used.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
