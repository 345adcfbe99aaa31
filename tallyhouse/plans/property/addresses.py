"""Standardize property and mailing addresses, normalizing punctuation and abbreviations.

Each address is parsed into components. Missing values are then inferred from other rows: the city
from an unambiguous match on house number and street, and the state from the most frequent state
for that city.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    desc,
    from_csv,
    lit,
    regexp_replace,
    replace,
)

from tallyhouse.functions.columns import inline_rows
from tallyhouse.functions.text import empty_to_null, plain_capitals, recode_values
from tallyhouse.operators.duplicates import dedupe_keep_first
from tallyhouse.operators.joins import lookup_join, skew_join
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import evaluate_once

# Standard postal abbreviations, mapped to their spelling variants.
STREET_TYPES = {
    "ALY": ("ALLEY",),
    "AVE": ("AVENUE", "AV"),
    "BLVD": ("BOULEVARD",),
    "CIR": ("CIRCLE",),
    "CT": ("COURT", "CRT"),
    "DR": ("DRIVE", "DRV"),
    "HWY": ("HIGHWAY",),
    "LN": ("LANE",),
    "PIKE": (),
    "PKWY": ("PARKWAY",),
    "PL": ("PLACE",),
    "RD": ("ROAD",),
    "SQ": ("SQUARE",),
    "ST": ("STREET", "STR"),
    "TER": ("TERRACE",),
    "TRL": ("TRAIL",),
    "WAY": (),
}
DIRECTIONS = {
    "N": ("NORTH",),
    "NE": ("NORTHEAST",),
    "E": ("EAST",),
    "SE": ("SOUTHEAST",),
    "S": ("SOUTH",),
    "SW": ("SOUTHWEST",),
    "W": ("WEST",),
    "NW": ("NORTHWEST",),
}
UNIT_WORDS = ("APARTMENT", "APT", "FLAT", "ROOM", "STE", "SUITE", "UNIT")


def _alternation_pattern(abbreviations: Mapping[str, tuple[str, ...]]) -> str:
    return (
        "(?:"
        + "|".join(
            w for abbr, variants in abbreviations.items() for w in (abbr, *variants)
        )
        + r")\b"
    )


# These patterns apply to upper-case text with single spaces and no spaces around commas.
_TYPE = _alternation_pattern(STREET_TYPES)
_DIRECTION = _alternation_pattern(DIRECTIONS)
_NUMBER = r"[0-9]+[A-Z]?(?:-[0-9]+)?(?: [0-9]/[0-9])?"
_NAME = r"[^ ,][^,]*?"
_UNIT_DESIGNATOR = rf"(?:(?:{'|'.join(UNIT_WORDS)}) (?:# ?)?|# ?)"
_UNIT = r"(?:[A-Z]?-?[0-9][^ ,]*|[A-Z]\b)"
_ADDRESS_PATTERN = (
    # Leading text before the house number or PO box, an optional unit, then the house number.
    rf"\A(?:(?<note>[^0-9]+?)(?:,(?={_NUMBER} )|[ ,](?=PO BOX |{_NUMBER} {_NAME} {_TYPE})))?"
    rf"(?:{_UNIT_DESIGNATOR}(?<firstunit>{_UNIT})[ ,])?"
    rf"(?:(?<number>{_NUMBER}) )?"
    # A PO box, a street name with a type suffix, or else everything up to the next comma or unit.
    r"(?:(?<box>PO BOX [^ ,]+)"
    rf"|(?:(?<before>{_DIRECTION}) )?(?<name>{_NAME}) (?<type>{_TYPE})(?! {_TYPE})"
    rf"(?: (?<after>{_DIRECTION})(?=,|\z| {_UNIT_DESIGNATOR}))?"
    rf"|(?<untyped>[^,]*?)(?=,|\z| {_UNIT_DESIGNATOR}{_UNIT}))"
    # The unit, any extra segments, the city, and the trailing state and postal code.
    rf"(?:[ ,]{_UNIT_DESIGNATOR}(?<unit>{_UNIT}))?"
    r"(?:(?:,(?<extra>.*?))??[ ,](?<city>[^,]+?))??"
    r"(?:[ ,](?<state>[A-Z]{2}))?(?:[ ,](?<zip>[0-9]{5}(?:-[0-9]{4})?))?\z"
)
_GROUP_NAMES = re.findall(r"\(\?<(\w+)>", _ADDRESS_PATTERN)
_TSV_OPTIONS = {"sep": "\t", "quote": ""}

ADDRESS_PARTS = (
    "house_number",
    "street",
    "unit",
    "city",
    "state",
    "postal_code",
    "note",
)


def parse_addresses(df: DataFrame, col: str) -> DataFrame:
    """Add the ``ADDRESS_PARTS`` columns, upper-cased and without accents; missing parts are null.

    ``note`` holds any text that is not part of the address itself, such as a care-of line.
    """
    single_spaced = regexp_replace(
        replace(plain_capitals(col), lit(".")), r"\h\h+|\t", " "
    )
    normalized = btrim(
        regexp_replace(single_spaced, r" ?[,;\v][ ,;\v]*", ","), lit(" ,")
    )
    # Extract all capture groups as TSV in one match. Tabs were removed above, so they are a safe
    # delimiter.
    replacement = "\t".join(f"${n}" for n, _ in enumerate(_GROUP_NAMES, 1))
    schema = ", ".join(f"{name} string" for name in _GROUP_NAMES)
    fields = from_csv(
        regexp_replace(normalized, _ADDRESS_PATTERN, replacement), schema, _TSV_OPTIONS
    )
    groups = {name: F.col(f"_fields.{name}") for name in _GROUP_NAMES}
    street_with_type = concat_ws(
        " ",
        _abbreviate(groups["before"], DIRECTIONS),
        groups["name"],
        _abbreviate(groups["type"], STREET_TYPES),
        _abbreviate(groups["after"], DIRECTIONS),
    )
    parts = {
        "house_number": groups["number"],
        "street": empty_to_null(
            coalesce(groups["box"], groups["untyped"], street_with_type)
        ),
        "unit": empty_to_null(concat_ws(" ", groups["firstunit"], groups["unit"])),
        "city": groups["city"],
        "state": groups["state"],
        "postal_code": groups["zip"],
        "note": empty_to_null(concat_ws(",", groups["note"], groups["extra"])),
    }
    return (
        df.withColumn("_fields", evaluate_once(fields))
        .withColumns(parts)
        .drop("_fields")
    )


def standardize_addresses(raw_df: DataFrame) -> DataFrame:
    """Return one row per sale and address_kind ('property' or 'owner'), skipping blank addresses.

    The output includes ``ADDRESS_PARTS``, raw_address, a single-line standard_address, and flags
    indicating whether the city or state was inferred.
    """
    address_rows = [
        {"address_kind": "property", "raw_address": F.col("propertyaddress")},
        {"address_kind": "owner", "raw_address": F.col("owneraddress")},
    ]
    addresses_df = raw_df.select("uniqueid", inline_rows(address_rows)).filter(
        F.col("raw_address").rlike(r"[^\s,]")
    )
    parsed_df = materialize(parse_addresses(addresses_df, "raw_address"), "addresses")
    imputed_df = _infer_states(_infer_cities(parsed_df), parsed_df)
    unit = concat(lit("UNIT "), "unit")
    street_line = empty_to_null(concat_ws(" ", "house_number", "street", unit))
    state_and_zip = empty_to_null(concat_ws(" ", "state", "postal_code"))
    return imputed_df.select(
        *addresses_df.columns,
        *ADDRESS_PARTS,
        concat_ws(", ", street_line, "city", state_and_zip).alias("standard_address"),
        "city_inferred",
        "state_inferred",
    )


def _abbreviate(word: Column, abbreviations: Mapping[str, tuple[str, ...]]) -> Column:
    variant_to_abbr = {
        variant: abbr
        for abbr, variants in abbreviations.items()
        for variant in variants
    }
    return recode_values(word, variant_to_abbr)


def _infer_cities(parsed_df: DataFrame) -> DataFrame:
    join_keys = ["house_number", "street"]
    city_is_null = F.col("city").isNull()
    candidates_df = parsed_df.groupBy(*join_keys).agg(
        F.min("city").alias("known"), F.max("city").alias("rival")
    )
    unambiguous_df = candidates_df.filter(F.col("known") == F.col("rival")).drop(
        "rival"
    )
    inferred_df = skew_join(
        parsed_df.filter(city_is_null), unambiguous_df, join_keys, "uniqueid", "left"
    )
    return _fill_address_part(
        parsed_df.filter(~city_is_null).unionByName(inferred_df, True), "city"
    )


def _infer_states(addresses_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    state_counts_df = (
        parsed_df.dropna(subset=["city", "state"]).groupBy("city", "state").count()
    )
    most_frequent_df = dedupe_keep_first(
        state_counts_df, ["city"], [desc("count"), "state"]
    )
    lookup_df = materialize(
        most_frequent_df.select("city", F.col("state").alias("known")), "states"
    )
    return _fill_address_part(
        lookup_join(addresses_df, lookup_df, ["city"], "uniqueid", "left"), "state"
    )


def _fill_address_part(addresses_df: DataFrame, part: str) -> DataFrame:
    is_inferred = F.col(part).isNull() & F.col("known").isNotNull()
    updated_cols = {part: coalesce(part, "known"), f"{part}_inferred": is_inferred}
    return addresses_df.withColumns(updated_cols).drop("known")
