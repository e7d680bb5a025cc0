"""Team spellings: mapping each source's spelling to the canonical name.

Each source (``results``, ``xg``, ``fixtures``) spells some teams its own way. The alias table
maps a source spelling to its canonical team; spellings it does not list stand as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alias_map(aliases: DataFrame, source: str) -> DataFrame:
    """Distinct (alias, team) pairs of one source; repeated rows collapse."""
    return (
        aliases.filter(F.col("source") == source)
        .select("alias", "team")
        .dropDuplicates(["alias"])
    )


def apply_aliases(df: DataFrame, aliases: DataFrame, source: str, columns) -> DataFrame:
    """Replace each name in ``columns`` by its canonical team when it is a known alias.

    The lookup is an equi-join on the exact spelling; Spark broadcasts the alias side when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    amap = alias_map(aliases, source)
    out = df
    for c in columns:
        m = amap.select(F.col("alias").alias(f"__{c}_alias"), F.col("team").alias(f"__{c}_team"))
        out = (
            out.join(m, out[c] == m[f"__{c}_alias"], "left")
            .withColumn(c, F.coalesce(F.col(f"__{c}_team"), F.col(c)))
            .drop(f"__{c}_alias", f"__{c}_team")
        )
    return out


def known_teams(current: DataFrame) -> DataFrame:
    """Distinct (league_id, team) names that occur in current matches."""
    return (
        current.select("league_id", F.col("home_team").alias("team"))
        .union(current.select("league_id", F.col("away_team").alias("team")))
        .distinct()
    )


def normalize_team_names(xg_spellings: DataFrame, fixture_spellings: DataFrame,
                         aliases: DataFrame, current: DataFrame) -> DataFrame:
    """Every source spelling with its canonical team and whether the league's results know it.

    ``xg_spellings`` and ``fixture_spellings`` hold (league_id, spelling).
    """
    parts = []
    for source, sp in (("xg", xg_spellings), ("fixtures", fixture_spellings)):
        amap = alias_map(aliases, source).withColumnRenamed("alias", "spelling")
        parts.append(
            sp.distinct()
            .join(amap, "spelling", "left")
            .select(F.lit(source).alias("source"), "league_id", "spelling",
                    F.coalesce("team", "spelling").alias("team"))
        )
    names = parts[0].unionByName(parts[1])
    known = known_teams(current).withColumn("known", F.lit(True))
    out = names.join(known, ["league_id", "team"], "left")
    known_flag = F.coalesce(F.col("known"), F.lit(False))
    return out.select(
        "source", "league_id", "spelling", "team", known_flag.alias("known"),
        F.when(known_flag, F.col("team")).alias("strict_team"),
    )
