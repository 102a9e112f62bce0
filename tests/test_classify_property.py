"""Cohort classification against a plain evaluation of the catalog terms, on generated cause lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mortstat.operators.cohorts import STANDARD_CATALOG, classify, corrected_catalog

# Made-up codes for the test: real categories near the catalog's bounds, with
# subcodes, the literal '%', lower case, blanks and Cyrillic look-alike letters.
STEMS = ["I20", "I21", "I22", "I24", "I25", "I60", "I63", "I65", "I66", "I67", "I69", "I70",
         "J00", "J12", "J17", "J18", "J44", "J98", "J99", "K00", "K25", "K26", "K92", "K93",
         "C00", "C44", "C97", "C98", "R99", "A41"]
SUFFIXES = ["", ".0", ".1", ".4", ".9", "%", "9"]


def _code(stem, suffix, style):
    code = stem + suffix
    if style == 1:
        return code.lower()
    if style == 2:
        return f" {code}"
    if style == 3:
        return code.replace("C", "С").replace("K", "К")
    return code


lines = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=6),
        st.sampled_from([0, 1, 2, 3, 4, 5, 6, None]),
        st.sampled_from(STEMS),
        st.sampled_from(SUFFIXES),
        st.integers(min_value=0, max_value=4),
    ),
    min_size=1,
    max_size=40,
)


def _matches(term, icd):
    if icd is None:
        return False
    if term.kind == "exact":
        return icd == term.lo
    if term.kind in ("prefix", "row_prefix"):
        return icd.startswith(term.lo)
    return term.lo <= icd < term.hi


def _brute_force(rows, catalog):
    out = set()
    certs = {r[0] for r in rows}
    entries = {}
    for c in catalog:
        entries.setdefault((c.family, c.name), []).extend(c.terms)
    for cert in certs:
        mine = [r for r in rows if r[0] == cert]
        has_chain_row = any(r[1] in (1, 2, 3) for r in mine)
        for (family, name), terms in entries.items():
            chain = any(r[1] in (1, 2, 3) and _matches(t, r[2]) for r in mine for t in terms if t.kind != "row_prefix")
            outer = has_chain_row and any(_matches(t, r[2]) for r in mine for t in terms if t.kind == "row_prefix")
            if chain or outer:
                out.add((family, name, cert, not chain))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(drawn=lines, corrected=st.booleans())
def test_classify_equals_plain_evaluation(spark, drawn, corrected):
    rows = [(cert, slot, _code(stem, suffix, style)) for cert, slot, stem, suffix, style in drawn]
    catalog = corrected_catalog(STANDARD_CATALOG) if corrected else STANDARD_CATALOG
    df = spark.createDataFrame(rows, "cert_id bigint, slot int, icd string")
    found = [(r.family, r.cohort, r.cert_id, r.only_outer) for r in classify(df, catalog).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _brute_force(rows, catalog)
