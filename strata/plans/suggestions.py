"""Suggestions for the alias table: spellings that nearly match a name of the population feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import missing_to_null, normalize_key
from strata.operators.reshape import last_field
from strata.sources.tables import Sources

MAX_DISTANCE = 2


def near_names(spellings: DataFrame, names: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(spelling, known_name, distance)`` at most ``distance`` edits apart.

    A name is cut into one piece more than there may be edits, so one piece survives them all
    and stands in the spelling, moved by ``distance`` places at most.  Pairs that share such a
    piece meet in an equality join; only they are compared in full.  Both inputs are distinct.
    """
    pieces = distance + 1
    # Piece i of a text of n characters has (n + i) div pieces of them.
    start = f"aggregate(sequence(0, piece), 0L, (a, i) -> a + (n + i) div {pieces}) - (n + piece) div {pieces}"
    known = (
        names.select("known_name", F.length("known_name").alias("n"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(distance))))
        .select("known_name", "n", "piece", F.expr(f"substring(known_name, int({start}) + 1, int((n + piece) div {pieces}))").alias("part"))
    )
    moves = F.sequence(F.lit(-distance), F.lit(distance))
    looked_for = (
        spellings.select("spelling", F.length("spelling").alias("size"))
        .withColumn("n", F.explode(F.sequence(F.greatest(F.col("size") - distance, F.lit(0)), F.col("size") + distance)))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(distance))))
        .withColumn("move", F.explode(moves))
        .withColumn("at", F.expr(f"int({start}) + move"))
        .withColumn("long", F.expr(f"int((n + piece) div {pieces})"))
        .where("at >= 0 AND at + long <= size")
        .select("spelling", "n", "piece", F.expr("substring(spelling, at + 1, long)").alias("part"))
        .distinct()
    )
    return (
        looked_for.join(known, ["n", "piece", "part"])
        .select("spelling", "known_name")
        .distinct()
        .withColumn("distance", F.levenshtein("spelling", "known_name", distance))
        .where(F.col("distance").between(1, distance))
    )


def alias_suggestions(sources: Sources) -> DataFrame:
    """Survey and GDP spellings that the population feed lacks, with its names one or two edits
    away, the number of rows that a new alias would mend, and whether the alias exists."""
    survey = sources.quality_survey.select(normalize_key(missing_to_null("country")).alias("spelling"))
    sheet = sources.gdp_sheet.select(normalize_key("country").alias("spelling"))
    names = (
        sources.population_records.select(
            normalize_key(last_field("field", "Country or Area")["_VALUE"]).alias("known_name")
        )
        .where("known_name IS NOT NULL")
        .distinct()
    )
    unknown = (
        survey.unionByName(sheet)
        .where("spelling IS NOT NULL")
        .groupBy("spelling")
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .join(names, F.col("spelling") == F.col("known_name"), "left_anti")
    )
    lookup = sources.country_aliases.select(
        F.col("alias").alias("spelling"), F.col("canonical").alias("known_name"), F.lit(True).alias("found")
    ).distinct()
    return (
        near_names(unknown.select("spelling"), names)
        .join(unknown, "spelling")
        .join(lookup, ["spelling", "known_name"], "left")
        .select("spelling", "known_name", "distance", "source_rows", F.coalesce("found", F.lit(False)).alias("in_lookup"))
    )
