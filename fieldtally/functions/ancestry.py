"""Column expressions for a taxon's ``ancestry``, a slash-delimited path of ancestor ids starting at the root."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a full path element that is a canonical integer id (no leading zeros).
_ID_ELEMENT = r"(?<![^/])(0|-?[1-9][0-9]*)(?![^/])"


def parent_id() -> Column:
    """Return the last path element as a bigint, or null if it is not all digits or overflows."""
    last_element = F.substring_index("ancestry", "/", -1)
    return F.when(last_element.rlike(r"\A[0-9]+\z"), last_element.try_cast("bigint"))


def in_clade(clade_id: int) -> Column:
    """Check whether the taxon is ``clade_id`` or a descendant. Ids match in full: 20978 does not match 120978."""
    return F.expr(
        f"contains(concat_ws('/', '', ancestry, taxon_id, ''), '/{int(clade_id)}/')"
    )


def ancestor_ids(include_self: bool = False) -> Column:
    """Return the distinct ancestor ids. With ``include_self``, these are all the clades the taxon belongs to."""
    path = (
        F.concat_ws("/", "ancestry", "taxon_id") if include_self else F.col("ancestry")
    )
    ids = F.regexp_extract_all(path, F.lit(_ID_ELEMENT)).try_cast("array<bigint>")
    return F.array_except(ids, F.array(F.lit(None).cast("bigint")))
