"""Data contracts: one rule set drives a violations table, a per-row failure
list, a valid/rejected split and a gate that raises before anything is written.

A rule is a name, the column it is about, and a Column that is true when a row
fails.  The gate is one aggregate of ``count_if`` per rule, so it reads the data
once and never ships rows to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.functions.normalize import cast_integer_text, parse_decimal, unicode_trim


class ContractViolation(ValueError):
    """Raised by a gate when rows break the contract."""


@dataclass(frozen=True)
class Rule:
    column_name: str
    rule: str
    fails: Column


def require_columns(df: DataFrame, names, contract: str) -> None:
    """A missing column fails the whole table."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ContractViolation(f"{contract}: missing columns {missing}")


def violations(df: DataFrame, keys: list[str], rules: list[Rule]) -> DataFrame:
    """One row per (row, failed rule): the keys, column_name and rule."""
    checks = F.array(*[
        F.when(r.fails, F.struct(F.lit(r.column_name).alias("column_name"), F.lit(r.rule).alias("rule")))
        for r in rules
    ])
    failed = df.select(*keys, F.explode(F.array_compact(checks)).alias("v"))
    return failed.select(*keys, "v.column_name", "v.rule")


def failure_list(rules: list[Rule], label=lambda r: r.column_name) -> Column:
    """The names of the rules a row fails, in rule order; empty when none."""
    return F.array_compact(F.array(*[F.when(r.fails, F.lit(label(r))) for r in rules]))


def failure_counts(df: DataFrame, rules: list[Rule]) -> dict[str, int]:
    row = df.agg(*[F.count_if(r.fails).alias(f"r{i}") for i, r in enumerate(rules)]).first()
    return {f"{r.column_name}:{r.rule}": int(row[f"r{i}"]) for i, r in enumerate(rules)}


def watched(df: DataFrame, rules: list[Rule], contract: str, only: Column | None = None) -> tuple[DataFrame, Callable[[], None]]:
    """``df``, and a gate to call once it has been written: it raises
    ``ContractViolation`` when a row (``only`` those so marked) failed a rule.

    Failures are counted while the rows are written, so nothing is read again."""
    if not rules:
        return df, lambda: None
    seen = Observation()
    fails = [r.fails if only is None else r.fails & only for r in rules]

    def check() -> None:
        counts = seen.get
        bad = {f"{r.column_name}:{r.rule}": n for i, r in enumerate(rules) if (n := counts.get(f"r{i}"))}
        if bad:
            raise ContractViolation(f"{contract}: {bad}")

    return df.observe(seen, *[F.count_if(f).alias(f"r{i}") for i, f in enumerate(fails)]), check


def gate(df: DataFrame, rules: list[Rule], contract: str) -> None:
    """Raise ``ContractViolation`` when any row fails any rule."""
    bad = {k: v for k, v in failure_counts(df, rules).items() if v}
    if bad:
        raise ContractViolation(f"{contract}: {bad}")


def stop_at_first_failure(df: DataFrame, rules: list[Rule], contract: str) -> None:
    """Strict mode: raise ``ContractViolation`` for the first row found that
    fails a rule, without reading on."""
    failures = failure_list(rules).cast("array<string>")
    for row in df.select(failures.alias("failures")).where(F.size("failures") > 0).take(1):
        raise ContractViolation(f"{contract}: a row lacks {row.failures}")


# --- the stage contracts ---------------------------------------------------

def raw_rules() -> list[Rule]:
    """Generated columns non-null; fingerprint of exactly 64 characters."""
    rules = [Rule(c, "not_null", F.col(c).isNull()) for c in profile.RAW_REQUIRED]
    rules.insert(1, Rule("record_hash", "length_64", F.length("record_hash") != 64))
    return rules


def clean_rules() -> list[Rule]:
    """Id, name, street, borough and fingerprint non-null."""
    return [Rule(c, "not_null", F.col(c).isNull()) for c in (*profile.CLEAN_REQUIRED, "record_hash")]


def normalized_rules(
    lat: str = "latitude", lon: str = "longitude",
    lat_range=(profile.LAT_MIN, profile.LAT_MAX), lon_range=(profile.LON_MIN, profile.LON_MAX),
) -> list[Rule]:
    """Clean rules plus each coordinate null or within its range (NaN fails)."""
    def out_of(c: str, lo: float, hi: float) -> Column:
        return F.col(c).isNotNull() & ~F.coalesce(F.col(c).between(lo, hi), F.lit(False))

    return clean_rules() + [
        Rule(lon, "in_range", out_of(lon, *lon_range)),
        Rule(lat, "in_range", out_of(lat, *lat_range)),
    ]


def parse_decimal_keep_special(value: Column) -> Column:
    """Like ``parse_decimal`` but 'NaN' and infinities keep their special
    double values, so that a range rule can fail them."""
    key = F.lower(unicode_trim(value))
    return (
        F.when(key == "nan", F.lit(float("nan")))
        .when(key.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(key.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .otherwise(parse_decimal(value))
    )


ENRICHED_REQUIRED = ("id", "nom_historique", "adresse", "arrondissement", "text", "entities",
                     "record_hash", "ingested_at", "pipeline_version")
ENTITY_LISTS = ("persons", "orgs", "dates", "locations")


def enriched_rules() -> list[Rule]:
    """Required output fields non-null; each entity list present."""
    rules = [Rule(c, "not_null", F.col(c).isNull()) for c in ENRICHED_REQUIRED]
    rules += [
        Rule(f"entities.{k}", "not_null", F.col("entities").isNotNull() & F.col(f"entities.{k}").isNull())
        for k in ENTITY_LISTS
    ]
    return rules


TYPED_TEXT_FIELDS = ("identifiant_batiment", "nom_historique", "typologie", "no_civique", "civique_max",
                     "type_de_voie", "voie", "est_ouest", "arrondissement")


def typed_record(df: DataFrame) -> DataFrame:
    """Cast to the 19-field typed building record and flag what the cast lost.

    Years become int (integer text, '1931.0' allowed), coordinates double
    (decimal text, NaN rejected).  ``lost`` names, in field order, the fields
    whose raw value was non-null but cast to null; ``missing`` names the
    required fields that are null."""
    typed = {
        "debut_des_travaux": cast_integer_text(F.col("debut_des_travaux")),
        "fin_des_travaux": cast_integer_text(F.col("fin_des_travaux")),
        "centro_x": parse_decimal(F.col("centro_x")),
        "centro_y": parse_decimal(F.col("centro_y")),
    }
    lost = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(c)) for c in typed
    ]))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in profile.RAW_PRESENT]))
    return df.withColumns({
        "lost": lost,
        "missing": missing,
    }).withColumns({c: e.alias(c) for c, e in typed.items()})
