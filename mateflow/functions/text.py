"""Text expressions: code-point lengths, white space, and case/accent-insensitive matching."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mateflow.sources.schemas import ALLOWED_ROLES

# Unicode-aware white space at either end of a string.
_END_WS = r"(?U)^\s+|\s+$"


def char_length(c: Column) -> Column:
    """Length in Unicode code points, as stored (no trimming, no normalisation)."""
    return F.char_length(c)


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends (any Unicode white space, not only the ASCII space)."""
    return F.regexp_replace(c, _END_WS, "")


def canonical_role(role: Column) -> Column:
    """The declared spelling of the role that ``role`` names, or null when it names none.

    Matching trims white space at both ends and then compares under the ICU collation
    ``UNICODE_CI_AI``: case and accents are ignored and canonically equivalent forms (NFC or NFD) are
    equal. The empty string names no role.
    """
    folded = F.collate(strip_ws(role), "UNICODE_CI_AI")
    result = F.lit(None).cast("string")
    for allowed in reversed(ALLOWED_ROLES):
        result = F.when(folded == F.lit(allowed), F.lit(allowed)).otherwise(result)
    return result


def fold_description(c: Column) -> Column:
    """A task description made comparable: ends trimmed, lower case, compared as NFC.

    The result carries the ICU ``UNICODE`` collation, under which canonically equivalent strings are
    equal, so grouping or counting distinct values treats NFC and NFD spellings as one.
    """
    return F.collate(F.lower(strip_ws(c)), "UNICODE")


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Each text in Unicode's composed form, which canonically equivalent spellings share."""
    return texts.str.normalize("NFC")
