"""Role matching ignores case, accents, canonical form and end white space, and nothing else."""

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mateflow.functions import canonical_role
from mateflow.sources.schemas import ALLOWED_ROLES

ACCENTS = ["\u0301", "\u0300", "\u0308", "\u0302"]  # combining acute, grave, diaeresis, circumflex
SPACES = [" ", "\t", "\u00a0", "\n"]  # space, tab, no-break space, new line


@st.composite
def spelling(draw):
    """A made-up spelling of an allowed role: random case, stray accents, end spaces, NFC or NFD."""
    role = draw(st.sampled_from(ALLOWED_ROLES))
    chars = []
    for ch in role:
        ch = ch.upper() if draw(st.booleans()) else ch.lower()
        if ch.lower() in "aeiou" and draw(st.integers(0, 3)) == 0:
            ch += draw(st.sampled_from(ACCENTS))
        chars.append(ch)
    text = "".join(chars)
    text = unicodedata.normalize(draw(st.sampled_from(["NFC", "NFD"])), text)
    pad = st.text(alphabet=SPACES, max_size=3)
    return role, draw(pad) + text + draw(pad)


@st.composite
def near_miss(draw):
    """A made-up role that is not allowed: an allowed role with a letter dropped, doubled or inserted."""
    role = draw(st.sampled_from(ALLOWED_ROLES))
    i = draw(st.integers(0, len(role) - 1))
    change = draw(st.sampled_from(["drop", "double", "insert"]))
    if change == "drop":
        return role[:i] + role[i + 1:]
    if change == "double":
        return role[:i] + role[i] + role[i:]
    return role[:i] + "x" + role[i:]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(spelling(), min_size=30, max_size=80), st.lists(near_miss(), min_size=10, max_size=30))
def test_role_law(spark, spellings, misses):
    rows = [(i, text) for i, (_, text) in enumerate(spellings)] + \
           [(1000 + i, text) for i, text in enumerate(misses)]
    df = spark.createDataFrame(rows, "id long, role string")
    got = {r.id: r.canon for r in df.select("id", canonical_role(F.col("role")).alias("canon")).collect()}
    for i, (role, _) in enumerate(spellings):
        assert got[i] == role
    for i, text in enumerate(misses):
        assert got[1000 + i] is None, text
