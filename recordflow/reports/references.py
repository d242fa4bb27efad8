"""Check the referential integrity of person events against the office and person reference tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.frames import materialize
from recordflow.functions.times import day_of
from recordflow.operators.skew import lookup
from recordflow.operators.validate import Check, split

UNKNOWN_VALUE = "Error: unknown value"
CLOSED_OFFICE = "Error: closed office"


def find_broken_references(
    events: DataFrame, offices: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return events that reference an unknown or closed office or an unknown person, with their errors. Nulls pass."""
    known_offices = offices.select(
        "office", "closed_on", F.lit(True).alias("_office_listed")
    )
    known_persons = registry.select("person_id", F.lit(True).alias("_person_id_listed"))
    joined = lookup(
        lookup(events, known_offices, ["office"]),
        known_persons,
        ["person_id"],
        costly=True,
    )

    def build_fk_check(field: str) -> Check:
        return Check(
            field,
            "listed",
            UNKNOWN_VALUE,
            F.col(field).isNotNull() & F.isnull(f"_{field}_listed"),
        )

    is_closed = F.coalesce(F.col("closed_on") <= day_of("arrived_at"), F.lit(False))
    checks = [
        build_fk_check("office"),
        Check("office", "open", CLOSED_OFFICE, is_closed),
        build_fk_check("person_id"),
    ]
    return split(joined, checks).invalid.drop(
        "closed_on", "_office_listed", "_person_id_listed"
    )


def find_unlisted_offices(events: DataFrame, offices: DataFrame) -> DataFrame:
    """Return each sender's office values that are missing from `offices`, with a record count and a `diagnosis`.

    A value is `blank` if it is empty or all whitespace. It is `misspelt` if, ignoring case and whitespace, it equals
    exactly one code, or equals none and is one edit away from exactly one. That code is the `listed_office`.
    An edit is an insertion, deletion, substitution or adjacent transposition. Any other value is `unknown`.
    """
    normalized = F.upper(F.regexp_replace("office", r"[\t-\r\p{Z}]", "")).alias("bare")
    codes = offices.select(F.col("office").alias("code"), normalized).filter(
        F.col("bare") != ""
    )
    # Aggregate first so the joins and the regex process one row per sender and spelling.
    counts = (
        events.filter(F.col("office").isNotNull())
        .groupBy("sender", "office")
        .agg(F.count("*").alias("records"))
    )
    unmatched = lookup(
        counts, offices.select("office"), ["office"], "left_anti", costly=True
    )
    unlisted = materialize(unmatched.select("*", normalized), "unlisted-offices")

    is_misspelt = F.col("listed_office").isNotNull()
    diagnosis = (
        F.when(F.col("bare") == "", "blank")
        .when(is_misspelt, "misspelt")
        .otherwise("unknown")
    )
    matched = lookup(
        unlisted,
        _fuzzy_match_codes(unlisted.select("bare").distinct(), codes),
        ["bare"],
    )
    return matched.select(
        "sender", "office", "records", diagnosis.alias("diagnosis"), "listed_office"
    )


def _fuzzy_match_codes(spellings: DataFrame, codes: DataFrame) -> DataFrame:
    """Match normalized spellings (`bare`) to an unambiguous code (`listed_office`) within one edit.

    Uses symmetric deletion: strings one edit apart are equal after deleting at most one character from each.
    """
    max_length = codes.agg(F.max(F.length("bare"))).first()[0] or 0
    input_variants = _generate_deletion_variants(
        spellings.filter(F.length("bare").between(1, max_length + 1)), "typed"
    )
    code_variants = _generate_deletion_variants(codes, "listed").withColumnRenamed(
        "bare", "bare_code"
    )
    input_pos = F.col("typed.place")
    code_pos = F.col("listed.place")
    is_swap = (F.abs(input_pos - code_pos) == 1) & (
        F.col("typed.character") == F.col("listed.character")
    )
    matches = input_variants.join(code_variants, "variant").filter(
        (F.least(input_pos, code_pos) == 0) | (input_pos == code_pos) | is_swap
    )

    def get_if_unique(code: Column) -> Column:
        return F.when(F.min(code) == F.max(code), F.min(code))

    exact_match = F.when(F.col("bare") == F.col("bare_code"), F.col("code"))
    return matches.groupBy("bare").agg(
        F.coalesce(get_if_unique(exact_match), get_if_unique(F.col("code"))).alias(
            "listed_office"
        )
    )


def _generate_deletion_variants(df: DataFrame, deletion_col: str) -> DataFrame:
    """Explode each `bare` string into one `variant` per deleted character, plus the original at position 0.

    `deletion_col` is a struct of the position (`place`) and the deleted `character`.
    """
    normalized = F.col("bare")
    position = F.col("place")
    deletion = F.struct(
        position, F.substr(normalized, position, F.lit(1)).alias("character")
    )
    variant = F.concat(
        F.left(normalized, position - 1), F.substr(normalized, position + 1)
    )
    exploded = df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length(normalized)))
    )
    return exploded.withColumns({"variant": variant, deletion_col: deletion}).drop(
        "place"
    )
