"""Lines of a sequence search: which chains resemble each other, and how closely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescon.functions import text as T


def chain_links(lines: DataFrame, min_identity: float = 30.0) -> DataFrame:
    """Links (a, b) between chains with at least ``min_identity`` percent of their sequence in common.

    A good line has three tab-separated fields: two chain ids and a plain
    decimal number.  Comments, blank and broken lines, and ids that are missing
    (empty or ``?``) link nothing.
    """
    text = T.strip_cr(F.col("line"))
    fields = F.transform(F.split(text, "\t"), lambda x: F.btrim(x, F.lit(" ")))
    hits = lines.where(~text.startswith("#")).select(fields.alias("f")).where(F.size("f") == 3)
    a, b, identity = (F.get("f", F.lit(k)) for k in range(3))
    number = F.when(identity.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), identity).try_cast("double")
    named = ~a.isin("", "?") & ~b.isin("", "?")
    return hits.where(named & (number >= min_identity)).select(a.alias("a"), b.alias("b"))
