"""Scalar column expressions: result codes, labels, dates, rounding and probability helpers.

Everything here builds a ``Column`` from built-in functions, so it stays inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "EPS", "col", "home_result", "result_letter", "outcome_from_goals", "season_label",
    "season_from_path_code", "parse_match_date", "local_matchday", "day_label", "date_label",
    "time_label", "iso_date", "lenient_number", "lenient_int", "round_half_away", "round_half_even",
    "argmax3", "softmax3", "normalise3", "poisson_pmf", "low_score_tau", "python_float_text",
    "signed_one_decimal",
]

# Smallest probability a log-loss term uses: the machine epsilon of a double.
EPS = 2.220446049250313e-16


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def outcome_from_goals(home_goals, away_goals) -> Column:
    """Home result code 2, 1 or 0 from the goals; null when either is null."""
    hg, ag = col(home_goals), col(away_goals)
    return F.when(hg > ag, F.lit(2)).when(hg == ag, F.lit(1)).when(hg < ag, F.lit(0))


def home_result(outcome="outcome", home_goals="home_goals", away_goals="away_goals") -> Column:
    """Home result code from the letter H, D or A, falling back to the goals otherwise."""
    o = col(outcome)
    return (
        F.when(o == "H", F.lit(2))
        .when(o == "D", F.lit(1))
        .when(o == "A", F.lit(0))
        .otherwise(outcome_from_goals(home_goals, away_goals))
        .cast("int")
    )


def result_letter(result) -> Column:
    """W, D or L for result codes 2, 1, 0."""
    r = col(result)
    return F.when(r == 2, F.lit("W")).when(r == 1, F.lit("D")).when(r == 0, F.lit("L"))


def season_label(start_year) -> Column:
    """Start year 2024 to the label ``2024-25``."""
    y = col(start_year).cast("int")
    return F.format_string("%d-%02d", y, (y + 1) % 100)


def season_from_path_code(code) -> Column:
    """Four-digit file code ``2425`` to ``2024-25``."""
    c = col(code)
    return F.concat(F.lit("20"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 3, 2))


def parse_match_date(text) -> Column:
    """Day-first dates with a two-digit (20yy) or four-digit year."""
    t = F.trim(col(text))
    four = F.try_to_timestamp(t, F.lit("d/M/yyyy"))
    two = F.try_to_timestamp(
        F.concat(F.regexp_extract(t, r"^(\d{1,2}/\d{1,2}/)(\d{2})$", 1), F.lit("20"),
                 F.regexp_extract(t, r"^(\d{1,2}/\d{1,2}/)(\d{2})$", 2)),
        F.lit("d/M/yyyy"),
    )
    return F.to_date(
        F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), four)
        .when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"), two)
    )


def local_matchday(utc_timestamp) -> Column:
    """The local match day of a UTC kickoff: three hours earlier, truncated to the day."""
    return F.to_date(col(utc_timestamp) - F.expr("INTERVAL 3 HOURS"))


def day_label(c) -> Column:
    return F.date_format(col(c), "EEE")


def date_label(c) -> Column:
    return F.date_format(col(c), "MMM dd")


def time_label(c) -> Column:
    return F.date_format(col(c), "HH:mm")


def iso_date(c) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd")


def lenient_number(text) -> Column:
    """Text to double: thousands commas removed, blank or malformed gives null."""
    t = F.regexp_replace(F.trim(col(text).cast("string")), ",", "")
    return F.when(t != "", t.try_cast("double"))


def lenient_int(text) -> Column:
    t = F.regexp_replace(F.trim(col(text).cast("string")), ",", "")
    d = F.when(t != "", t.try_cast("double"))
    return F.when(d == F.floor(d), d.cast("long")).cast("int")


def round_half_away(c, digits: int) -> Column:
    """Round the decimal form half away from zero."""
    return F.round(col(c), digits)


def round_half_even(c, digits: int) -> Column:
    return F.bround(col(c), digits)


def argmax3(p0, p1, p2) -> Column:
    """Index of the largest of three values; the lowest index wins ties."""
    a, b, c = col(p0), col(p1), col(p2)
    return (
        F.when((a >= b) & (a >= c), F.lit(0))
        .when(b >= c, F.lit(1))
        .otherwise(F.lit(2))
    )


def softmax3(x0, x1, x2):
    """Softmax of three scores, returned as three columns."""
    a, b, c = col(x0), col(x1), col(x2)
    m = F.greatest(a, b, c)
    ea, eb, ec = F.exp(a - m), F.exp(b - m), F.exp(c - m)
    s = ea + eb + ec
    return ea / s, eb / s, ec / s


def normalise3(p0, p1, p2):
    a, b, c = col(p0), col(p1), col(p2)
    s = a + b + c
    return a / s, b / s, c / s


def poisson_pmf(k, rate) -> Column:
    """Poisson mass of ``k`` (0 to 20) at ``rate``."""
    kk, lam = col(k), col(rate)
    return F.exp(-lam) * F.pow(lam, kk) / F.factorial(kk)


def low_score_tau(home_goals, away_goals, a, b, rho) -> Column:
    """Dixon-Coles low-score factor for the scores 0-0, 0-1, 1-0 and 1-1."""
    h, g, ra, rb, r = col(home_goals), col(away_goals), col(a), col(b), col(rho)
    return (
        F.when((h == 0) & (g == 0), 1 - ra * rb * r)
        .when((h == 0) & (g == 1), 1 + ra * r)
        .when((h == 1) & (g == 0), 1 + rb * r)
        .when((h == 1) & (g == 1), 1 - r)
        .otherwise(F.lit(1.0))
    )


def python_float_text(c) -> Column:
    """A double as Python prints it for the values metrics take (up to 4 decimals)."""
    v = col(c)
    txt = F.regexp_replace(F.format_number(v, 4).cast("string"), ",", "")
    trimmed = F.regexp_replace(txt, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def signed_one_decimal(c) -> Column:
    """One decimal with a leading plus sign when positive."""
    v = col(c)
    body = F.format_string("%.1f", v)
    return F.when(v > 0, F.concat(F.lit("+"), body)).otherwise(body)
