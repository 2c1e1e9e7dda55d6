"""Link written names to a registry despite misspellings, without comparing every pair.

Two names within two edits of each other share all but six of their three-letter groups. So if each name
offers its seven rarest groups, a pair that is close enough meets at one of them. Names too short for that
are offered with every choice of up to two letters left out, of which a close pair shares one.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from orcaspark.session import stored

MAX_EDITS = 2
GROUP = 3
OFFERED = MAX_EDITS * GROUP + 1
# A name of fewer letters may have no group that survives the edits; its partner has at most two more.
SHORT = OFFERED + GROUP - 2 + MAX_EDITS


def plain_name(name: str) -> str:
    """A name without accents, capitals and extra spaces."""
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return re.sub(" +", " ", bare.lower()).strip(" ")


def letter_groups(name: str) -> list[str]:
    """All three-letter groups; a repeated one carries its number."""
    seen: Counter = Counter()
    out = []
    for i in range(len(name) - GROUP + 1):
        group = name[i : i + GROUP]
        seen[group] += 1
        out.append(f"{group}{seen[group]}")
    return out


def shortened(name: str) -> list[str]:
    """A short name with up to two letters left out in every way, marked apart from letter groups."""
    if len(name) > SHORT:
        return []
    left = {"".join(name[i] for i in kept) for n in range(MAX_EDITS + 1) for kept in combinations(range(len(name)), max(0, len(name) - n))}
    return [f"-{x}" for x in sorted(left)]


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


@F.pandas_udf(ArrayType(StringType()))
def _groups(names: pd.Series) -> pd.Series:
    return names.map(letter_groups)


@F.pandas_udf(ArrayType(StringType()))
def _shortened(names: pd.Series) -> pd.Series:
    return names.map(shortened)


def close_names(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(asked, known, distance) for all pairs of the distinct plain names ``asked(name)`` and ``known(name)`` within two edits."""
    both = asked.select("name", F.lit(True).alias("asks")).unionByName(known.select("name", F.lit(False).alias("asks")))
    groups = stored(both.select("name", "asks", F.explode(_groups("name")).alias("key")), "letter-groups")
    counts = groups.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = Window.partitionBy("name", "asks").orderBy("n", "key")
    offered = groups.join(counts, "key").withColumn("place", F.row_number().over(rarest)).filter(F.col("place") <= OFFERED)
    offered = offered.select("name", "asks", "key").unionByName(both.select("name", "asks", F.explode(_shortened("name")).alias("key")))
    offered = stored(offered, "offered-groups")
    left = offered.filter("asks").select(F.col("name").alias("asked"), "key")
    right = offered.filter("not asks").select(F.col("name").alias("known"), "key")
    pairs = left.join(right, "key").filter(F.abs(F.char_length("asked") - F.char_length("known")) <= MAX_EDITS)
    pairs = pairs.select("asked", "known").distinct().withColumn("distance", F.levenshtein("asked", "known", MAX_EDITS))
    return pairs.filter("distance >= 0")


def linked_names(written: DataFrame, registry: DataFrame) -> DataFrame:
    """Each distinct row of ``written(written, entity_id)`` with the nearest names of ``registry(entity_id, institution)``.

    distance (null beyond two edits), matches (registry rows that near), the match with the smallest code, and
    whether the row's own code is among the matches. Case, accents and extra spaces do not count as
    edits, and codes take no part in the search. Null names match nothing.
    """
    names = stored(written.select("written", "entity_id").distinct().withColumn("name", _plain("written")), "written-names")
    known = stored(registry.select(F.col("entity_id").alias("registry_id"), F.col("institution").alias("registry_name"), _plain("institution").alias("known")), "registry-names")
    pairs = close_names(names.filter("name is not null").select("name").distinct(), known.filter("known is not null").select(F.col("known").alias("name")).distinct())
    nearest = Window.partitionBy("asked")
    pairs = pairs.withColumn("least", F.min("distance").over(nearest)).filter("distance = least").drop("least")
    matches = stored(pairs.join(known, "known").select(F.col("asked").alias("name"), "distance", "registry_id", "registry_name"), "name-matches")
    summary = matches.groupBy("name").agg(
        F.first("distance").alias("distance"), F.count(F.lit(1)).alias("matches"), F.min(F.struct("registry_id", "registry_name")).alias("first")
    )
    own = matches.select("name", F.col("registry_id").alias("entity_id"), F.lit(True).alias("agrees")).distinct()
    found = names.join(summary, "name", "left").join(own, ["name", "entity_id"], "left")
    return found.select(
        "written",
        "entity_id",
        "distance",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        "first.registry_id",
        "first.registry_name",
        F.when(F.col("matches").isNotNull(), F.coalesce("agrees", F.lit(False))).alias("code_agrees"),
    )
