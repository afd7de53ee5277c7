"""String column expressions: capitalisation, title case and crop-name folding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.numeric import col

# Default synonym folding applied after title-casing crop names.
CROP_SYNONYMS = {"Corn": "Maize"}


def capitalize(c: Column | str) -> Column:
    """First character upper case, the rest lower case; a leading space is the first character.

    A letter whose upper case is several letters, like ``ß``, stays as it is, so that
    capitalising again changes nothing.
    """
    c = col(c)
    first = F.substring(c, 1, 1)
    upper = F.upper(first)
    return F.concat(F.when(F.length(upper) > 1, first).otherwise(upper), F.lower(F.substring(c, 2, 2147483647)))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``pigeon-peas`` gives ``Pigeon-Peas``; white space and other characters are kept as they
    are. Spark's ``initcap`` only splits on spaces, so the text is cut into letter and
    non-letter runs instead.
    """
    c = col(c)
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"), capitalize(r)).otherwise(r),
    )
    return F.when(c.isNotNull(), F.array_join(fixed, ""))


def replace_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    c = col(c)
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def canonical_crop(c: Column | str, synonyms: Mapping[str, str] | None = None) -> Column:
    """Title-case a crop text, then fold synonyms (``Corn`` becomes ``Maize``)."""
    return replace_values(title_case(c), CROP_SYNONYMS if synonyms is None else synonyms)
