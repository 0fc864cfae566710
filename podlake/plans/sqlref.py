"""Building blocks for the DuckDB reference SQL that tests compare the jobs with.

The reference queries restate each job's rules in plain SQL over the landing
tables (registered as views under their table names). They are written
independently of the Spark code and share only these expression templates.
Decimal division in DuckDB yields doubles, so exact half-up rounding is done
in integer arithmetic here.
"""

from __future__ import annotations

TS_FORM = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
           r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$")
NUM_FORM = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A title-cased word starts after white space or ASCII punctuation except the apostrophe.
TITLE_PIECES = r"[^\s!-&(-/:-@\[-`{-~]+|[\s!-&(-/:-@\[-`{-~]"


def sk(x: str) -> str:
    return f"md5(coalesce({x}, ''))"


def ts(x: str) -> str:
    t = f"trim({x})"
    return (f"(case when regexp_full_match({t}, '{TS_FORM}') then try_cast("
            f"regexp_extract({t}, '{TS_FORM}', 1) || coalesce(' ' || nullif("
            f"regexp_extract({t}, '{TS_FORM}', 2), ''), '') as timestamp) end)")


def date(x: str) -> str:
    return f"cast({ts(x)} as date)"


def num(x: str) -> str:
    t = f"trim({x})"
    return (f"(case when regexp_full_match({t}, '{NUM_FORM}') then "
            f"try_cast(try_cast({t} as decimal(38,0)) as bigint) end)")


def dec(x: str) -> str:
    t = f"trim({x})"
    return f"(case when regexp_full_match({t}, '{NUM_FORM}') then try_cast({t} as decimal(10,2)) end)"


def blank(x: str) -> str:
    return f"nullif(trim({x}), '')"


def enum(x: str, default: str = "unknown") -> str:
    return f"lower(coalesce({x}, '{default}'))"


def unicode_lower(x: str) -> str:
    """Lower case with the Greek final-sigma rule (a word-final capital sigma becomes ς)."""
    return f"regexp_replace(lower({x}), '(\\p{{L}})σ([^\\p{{L}}]|$)', '\\1ς\\2', 'g')"


def title(x: str) -> str:
    return (f"(case when {blank(x)} is not null then array_to_string(list_transform("
            f"regexp_extract_all({unicode_lower(f'trim({x})')}, '{TITLE_PIECES}'), "
            f"lambda p: upper(left(p, 1)) || substr(p, 2)), '') end)")


def secs(a: str, b: str) -> str:
    return f"date_diff('second', date_trunc('second', {a}), date_trunc('second', {b}))"


def half_up_div(a: str, b: str) -> str:
    """Integer a / b rounded half away from zero (b > 0)."""
    return f"(((2 * ({a})) + sign({a}) * ({b})) // (2 * ({b})))"


def scaled(units: str, scale: int, typ: str) -> str:
    """An integer count of 10^-scale units as a decimal."""
    return f"cast(cast({units} as decimal(38,0)) * cast(1e-{scale} as decimal(18,{scale})) as {typ})"


def cents(x: str) -> str:
    """A decimal with two places as an integer count of hundredths."""
    return f"cast(round({x} * 100) as hugeint)"


def compose(ctes: list[tuple[str, str]], body: str) -> str:
    """A standalone query: ``with name as (sql), ... body``."""
    if not ctes:
        return body
    head = "with " + ",\n".join(f"{n} as (\n{s}\n)" for n, s in ctes)
    stripped = body.lstrip()
    if stripped.lower().startswith("with "):
        return head + ",\n" + stripped[5:]
    return head + "\n" + body
