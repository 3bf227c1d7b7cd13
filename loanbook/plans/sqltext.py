"""SQL text fragments for the reference SQL kept beside each report.

The reference SQL states in DuckDB dialect what a report returns over the
tables registered as views under their own names; tests compare each report
with its SQL.  These helpers spell the shared rules once.
"""

from __future__ import annotations


def trimmed_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def readable_date_sql(col: str) -> str:
    """The date a text means: trimmed yyyy-mm-dd, optionally with one space
    and a valid hh:mm:ss; NULL for anything else or an impossible day."""
    t = trimmed_sql(col)
    pattern = r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"(CASE WHEN regexp_full_match({t}, '{pattern}') THEN try_cast(substr({t}, 1, 10) AS DATE) END)"


def finite_sql(col: str) -> str:
    return f"(CASE WHEN NOT isnan({col}) THEN {col} END)"


def score_sql(weights) -> str:
    """Weighted sum added left to right in rule order."""
    terms = [f"{f} * CAST({float(w)!r} AS DOUBLE)" for f, w in weights]
    return "(" + " + ".join(terms) + ")" if terms else "CAST(NULL AS DOUBLE)"


def band_sql(score: str, bands) -> str:
    whens = " ".join(
        f"WHEN {score} <= CAST({float(u)!r} AS DOUBLE) THEN '{label}'" for label, u in bands.bands if u is not None
    )
    fallback = bands.fallback
    return f"(CASE {whens} ELSE '{fallback}' END)" if whens else f"'{fallback}'"


def money_sum_sql(col: str) -> str:
    """Exact sum of the finite amounts, rounded once to double."""
    return f"CAST(sum(CAST({finite_sql(col)} AS DECIMAL(38, 10))) AS DOUBLE)"
