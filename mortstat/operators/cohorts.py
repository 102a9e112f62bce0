"""ICD-10 cause cohorts: the catalog as data, and classification of certificates.

A cohort is a set of terms over the ICD-10 code of a cause line. A certificate
belongs to a cohort when one of its cause lines in the causal chain (slots
1-3) has a code matching a term. Codes compare exactly as stored: case
sensitive, in code-point order, blanks kept.

Term kinds:

* ``exact``  code equals ``lo``
* ``prefix`` code starts with ``lo``
* ``range``  ``lo <= code < hi``. The standard catalog writes its ranges with a
  literal ``%`` after the first code (``I60%``); ``%`` sorts after the end of a
  code and before ``.`` and the digits, so the bare first code (``I60``) falls
  outside while its subcodes (``I60.0``) are inside.
* ``row_prefix`` code starts with ``lo`` on a cause line of *any* slot, provided
  the certificate has some line in slots 1-3. This is how the standard catalog
  words its I65/I66 terms of the cerebral infarction cohort. Certificates that
  only match this way are flagged ``only_outer``; their line lists show only
  the matching lines.

Matching is a projection: every term compiles to a ``Column`` predicate, and
each cause line carries two bitmasks (one bit per cohort) of the cohorts it
hits in the chain and by an outer-row term. One aggregation per certificate
ORs the masks (a fixed-width buffer, so it combines map-side before the
shuffle), and the set bits become membership rows. No join against the
catalog is needed, so the catalog is never broadcast, and matching, masks and
aggregation all stay inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOSPITAL = "hospital"
WORKING_AGE = "working_age"
CHAIN_SLOTS = (1, 2, 3)


@dataclass(frozen=True)
class Term:
    kind: str  # exact | prefix | range | row_prefix
    lo: str
    hi: str | None = None

    def predicate(self, icd: Column) -> Column:
        if self.kind == "exact":
            return icd == F.lit(self.lo)
        if self.kind in ("prefix", "row_prefix"):
            return icd.startswith(F.lit(self.lo))
        if self.kind == "range":
            return (icd >= F.lit(self.lo)) & (icd < F.lit(self.hi))
        raise ValueError(f"unknown term kind {self.kind}")

    def corrected(self) -> "Term":
        """The term as evidently meant: ranges without '%', outer-row prefixes as prefixes."""
        if self.kind == "range":
            return replace(self, lo=self.lo.replace("%", ""))
        if self.kind == "row_prefix":
            return replace(self, kind="prefix")
        return self


@dataclass(frozen=True)
class Cohort:
    family: str
    name: str
    terms: tuple[Term, ...]
    extended: bool = False  # line lists add the hospital of death

    @property
    def has_outer_terms(self) -> bool:
        return any(t.kind == "row_prefix" for t in self.terms)

    def corrected(self) -> "Cohort":
        return replace(self, terms=tuple(t.corrected() for t in self.terms))


def exact(code: str) -> Term:
    return Term("exact", code)


def prefix(code: str) -> Term:
    return Term("prefix", code)


def span(lo: str, hi: str) -> Term:
    return Term("range", lo, hi)


def outer_prefix(code: str) -> Term:
    return Term("row_prefix", code)


# Shared cohorts of both catalogs: ischaemic heart disease, stroke, respiratory
# and digestive diseases, with their ICD-10 terms.
_SHARED = {
    "I21_stac_pd": (prefix("I21"),),
    "I22_stac_pd": (prefix("I22"),),
    "I24_stac_pd": (prefix("I24"),),
    "I60-I66_stac_pd": (span("I60%", "I67"),),
    "I63,I65,I66_stac_pd": (prefix("I63"), outer_prefix("I65"), outer_prefix("I66")),
    "I60,I61,I62,I64_stac_pd": (prefix("I60"), prefix("I61"), prefix("I62"), prefix("I64")),
    "J12-J16,J18_stac_pd": (span("J12%", "J17"), prefix("J18")),
    "J44,J47_stac_pd": (prefix("J44"), prefix("J47")),
    "J45,J46_stac_pd": (prefix("J45"), prefix("J46")),
    "K00-K92_stac_pd": (span("K00%", "K93"),),
    "K25-K26_stac_pd": (span("K25%", "K27"),),
    "K70-K76_stac_pd": (span("K70%", "K77"),),
    "K85-K86_stac_pd": (span("K85%", "K87"),),
}

# Hospital catalog, in report order: unstable angina, infarction, subsequent
# infarction, other acute ischaemic disease, then the shared cohorts plus all
# respiratory disease. The four cardiac cohorts are extended.
_HOSPITAL_ORDER = [
    ("I20_stac_pd", (exact("I20.0"),)),
    ("I21_stac_pd", None), ("I22_stac_pd", None), ("I24_stac_pd", None),
    ("I60-I66_stac_pd", None), ("I63,I65,I66_stac_pd", None), ("I60,I61,I62,I64_stac_pd", None),
    ("J00-J98_stac_pd", (span("J00%", "J99"),)),
    ("J12-J16,J18_stac_pd", None), ("J44,J47_stac_pd", None), ("J45,J46_stac_pd", None),
    ("K00-K92_stac_pd", None), ("K25-K26_stac_pd", None), ("K70-K76_stac_pd", None),
    ("K85-K86_stac_pd", None),
]
EXTENDED_COHORTS = frozenset({"I20_stac_pd", "I21_stac_pd", "I22_stac_pd", "I24_stac_pd"})

# Working-age catalog, in report order: malignant neoplasms, other skin
# cancer, ischaemic heart disease, then the shared cohorts and all
# cerebrovascular disease.
_WORKING_AGE_ORDER = [
    ("C00-C98_trud_pd", (span("C00%", "C98"),)),
    ("C44_trud_pd", (prefix("C44"),)),
    ("I20-I25_trud_pd", (span("I20%", "I26"),)),
    ("I21_stac_pd", None), ("I22_stac_pd", None), ("I24_stac_pd", None),
    ("I60-I66_stac_pd", None),
    ("I60-I70_trud_pd", (span("I60%", "I70"),)),
    ("I63,I65,I66_stac_pd", None), ("I60,I61,I62,I64_stac_pd", None),
    ("J12-J16,J18_stac_pd", None), ("J44,J47_stac_pd", None), ("J45,J46_stac_pd", None),
    ("K00-K92_stac_pd", None), ("K25-K26_stac_pd", None), ("K70-K76_stac_pd", None),
    ("K85-K86_stac_pd", None),
]


def _family(family: str, order, extended: frozenset[str]) -> tuple[Cohort, ...]:
    return tuple(
        Cohort(family, name, terms if terms is not None else _SHARED[name], name in extended)
        for name, terms in order
    )


HOSPITAL_CATALOG = _family(HOSPITAL, _HOSPITAL_ORDER, EXTENDED_COHORTS)
WORKING_AGE_CATALOG = _family(WORKING_AGE, _WORKING_AGE_ORDER, frozenset())
STANDARD_CATALOG = HOSPITAL_CATALOG + WORKING_AGE_CATALOG


def corrected_catalog(catalog: tuple[Cohort, ...]) -> tuple[Cohort, ...]:
    return tuple(c.corrected() for c in catalog)


def cohort_names(catalog: tuple[Cohort, ...]) -> list[str]:
    """Distinct cohort names, first appearance first."""
    return list(dict.fromkeys(c.name for c in catalog))


def catalog_frame(spark, catalog: tuple[Cohort, ...]) -> DataFrame:
    """The catalog as rows (family, cohort, extended), for listing every cohort."""
    return spark.createDataFrame(
        [(c.family, c.name, c.extended) for c in catalog],
        "family string, cohort string, extended boolean",
    )


_BITS = 63  # cohorts per mask column; the sign bit stays unused


def _entries(catalog: tuple[Cohort, ...]) -> list[tuple[str, str, tuple[Term, ...]]]:
    """Distinct (family, cohort) pairs of the catalog with all of their terms."""
    terms: dict[tuple[str, str], list[Term]] = {}
    for c in catalog:
        terms.setdefault((c.family, c.name), []).extend(c.terms)
    return [(fam, name, tuple(ts)) for (fam, name), ts in terms.items()]


def _mask(conds: list[tuple[int, Column]], chunk: int) -> Column:
    """A long with bit ``i % 63`` set for each true condition ``i`` of one chunk."""
    out = F.lit(0).cast("long")
    for i, cond in conds:
        if i // _BITS == chunk:
            out = out.bitwiseOR(F.when(cond, F.lit(1 << (i % _BITS))).otherwise(F.lit(0)).cast("long"))
    return out


def _any(preds: list[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def classify(causes: DataFrame, catalog: tuple[Cohort, ...]) -> DataFrame:
    """Memberships (family, cohort, cert_id, only_outer) of the given cause lines.

    ``causes`` needs cert_id, slot and icd. Restrict it to the certificates of
    interest first (a semi join), so that matching runs only on their lines.
    """
    entries = _entries(catalog)
    chunks = range((len(entries) + _BITS - 1) // _BITS)
    icd, in_chain = F.col("icd"), F.col("slot").isin(*CHAIN_SLOTS)
    chain_conds, outer_conds = [], []
    for i, (_, _, terms) in enumerate(entries):
        chain = [t.predicate(icd) for t in terms if t.kind != "row_prefix"]
        outer = [t.predicate(icd) for t in terms if t.kind == "row_prefix"]
        if chain:
            chain_conds.append((i, in_chain & _any(chain)))
        if outer:
            outer_conds.append((i, _any(outer)))

    masks = [_mask(chain_conds, k).alias(f"chain_{k}") for k in chunks] + [_mask(outer_conds, k).alias(f"outer_{k}") for k in chunks]
    # No filter before the aggregation: Spark would push it below the masks and
    # inline every term into one predicate method too large for the JIT. The
    # partial aggregation already shrinks the lines to one row per certificate
    # and partition before the shuffle.
    lines = causes.select("cert_id", *masks, F.coalesce(in_chain, F.lit(False)).cast("int").alias("chain_row"))
    any_hit = _any([F.col(f"{kind}_{k}") != 0 for kind in ("chain", "outer") for k in chunks])
    per_cert = (
        lines.groupBy("cert_id")
        .agg(
            *[F.bit_or(f"{kind}_{k}").alias(f"{kind}_{k}") for kind in ("chain", "outer") for k in chunks],
            F.max("chain_row").alias("chain_row"),
        )
        .where(any_hit)
    )

    # One row per certificate and cohort index, kept where the cohort's bit is
    # set: a bit test per row keeps the generated code small.
    i = F.col("i")
    def bit(kind: str) -> Column:
        mask = F.element_at(F.array(*[F.col(f"{kind}_{k}") for k in chunks]), (i / _BITS).cast("int") + 1)
        return F.call_function("shiftright", mask, (i % _BITS).cast("int")).bitwiseAND(F.lit(1)) == 1

    by_chain, by_outer = bit("chain"), bit("outer") & (F.col("chain_row") == 1)
    members = per_cert.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(entries) - 1))).alias("i")).where(by_chain | by_outer)
    index = i + 1
    return members.select(
        F.element_at(F.array(*[F.lit(fam) for fam, _, _ in entries]), index).alias("family"),
        F.element_at(F.array(*[F.lit(name) for _, name, _ in entries]), index).alias("cohort"),
        "cert_id",
        (~by_chain).alias("only_outer"),
    )


def outer_row(catalog: tuple[Cohort, ...], icd: Column) -> Column:
    """True for a cause line matching an outer-row term of any cohort."""
    preds = [t.predicate(icd) for c in catalog for t in c.terms if t.kind == "row_prefix"]
    return _any(preds) if preds else F.lit(False)


def classify_certificates(certificates: DataFrame, causes: DataFrame, catalog: tuple[Cohort, ...] = STANDARD_CATALOG) -> DataFrame:
    """Every certificate's cohorts: cause lines of known certificates only."""
    known = causes.join(certificates.select("cert_id"), "cert_id", "left_semi")
    return classify(known, catalog)


def by_name(catalog: tuple[Cohort, ...]) -> tuple[Cohort, ...]:
    """One cohort per distinct name (a name shared by two families is one cohort).

    Same-named cohorts must have the same terms; the first one is kept.
    """
    seen: dict[str, Cohort] = {}
    for c in catalog:
        if c.name in seen:
            if seen[c.name].terms != c.terms:
                raise ValueError(f"cohort {c.name} has different terms in two families")
            continue
        seen[c.name] = replace(c, family="any")
    return tuple(seen.values())


def cohort_members(certificates: DataFrame, causes: DataFrame, catalog: tuple[Cohort, ...] = STANDARD_CATALOG) -> DataFrame:
    """(cohort, cert_id) for each distinct cohort name and member certificate.

    ``certificates`` may be pre-filtered (kind, period); only their cause
    lines are matched.
    """
    known = causes.join(certificates.select("cert_id"), "cert_id", "left_semi")
    return classify(known, by_name(catalog)).select("cohort", "cert_id")
