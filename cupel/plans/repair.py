"""Repair quarantined values that can be recovered unambiguously, and rebuild silver and gold with them.

* ``unwrapped``: extract the object from a single-element JSON array.
* ``closed``: close truncated JSON after the longest prefix of complete members.
* ``day_first``: parse a dd/MM/yyyy date as midnight UTC.
* ``epoch``: parse ten digits as Unix epoch seconds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.binding import let
from cupel.functions.json_text import is_object, object_field, parse_object
from cupel.functions.times import parse_time, to_utc_ntz
from cupel.plans.gold import run_gold
from cupel.plans.silver import (
    VALUE_QUARANTINE,
    build_bronze_warehouse,
    get_record_id_columns,
    run_silver,
    store_silver,
    to_applications,
)
from cupel.schemas import BRONZE, NESTED_FIELDS, TIME_FIELDS
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse
from cupel.sources.landing import repartition_for_parsing

REPAIRS = "value_repairs"

_NAME_FIELD_BY_SOURCE = {"org": "org_name", "application_details": "application_name"}
# Matches from the end of the previous match through the next comma outside a string.
_UP_TO_COMMA_PATTERN = r'(?s)\G(?:[^",]++|"(?:[^"\\]++|\\.)*+")*+,'


def unwrapped(text: Column) -> Column:
    """Return the object in a single-element JSON array, or null for any other input."""
    return let(F.regexp_extract(text, r"(?s)\A\s*+\[(.*)]\s*+\z", 1), _if_object)


def closed(text: Column) -> Column:
    """Return the longest valid JSON object made by truncating before a comma and adding a closing brace, or null."""

    def try_prefix(acc: Column, segment: Column) -> Column:
        candidate = F.concat(F.left(text, acc["length"] - 1), F.lit("}"))
        return build_state(
            F.coalesce(acc["found"], let(candidate, _if_object)),
            acc["length"] - F.length(segment),
        )

    def build_state(found: Column, length: Column) -> Column:
        return F.struct(found.alias("found"), length.alias("length"))

    def find_longest_object(segments: Column) -> Column:
        initial_state = build_state(
            F.lit(None).cast("string"), F.length(F.array_join(segments, ""))
        )
        return F.aggregate(F.reverse(segments), initial_state, try_prefix)["found"]

    return F.when(
        text.rlike(r"\A\s*+\{"),
        let(
            F.regexp_extract_all(text, F.lit(_UP_TO_COMMA_PATTERN), 0),
            find_longest_object,
        ),
    )


def day_first(text: Column) -> Column:
    """Convert a valid dd/MM/yyyy date to an ISO string; return null for any other input."""
    pattern = r"\A *(\d\d)/(\d\d)/(\d{4}) *\z"
    return F.when(
        text.rlike(pattern),
        parse_time(F.regexp_replace(text, pattern, "$3-$2-$1")).cast("string"),
    )


def epoch(text: Column) -> Column:
    """Convert ten-digit Unix epoch seconds to an ISO string in UTC; return null for any other input."""
    seconds = F.regexp_extract(text, r"\A *(\d{10}) *\z", 1).try_cast("bigint")
    return to_utc_ntz(F.timestamp_seconds(seconds)).cast("string")


def propose_repairs(quarantine_df: DataFrame) -> DataFrame:
    """Add the matching ``repair`` rule (or ``none``) and the ``repaired_value`` to each quarantined value."""
    rules_by_reason = {
        "not_an_object": [unwrapped],
        "invalid_json": [closed],
        "bad_timestamp": [day_first, epoch],
    }
    attempts = [
        F.struct(
            F.lit(rule.__name__).alias("repair"),
            F.when(F.col("reason") == reason, rule(F.col("raw_value"))).alias(
                "repaired_value"
            ),
        )
        for reason, rules in rules_by_reason.items()
        for rule in rules
    ]
    successful_attempts = F.filter(
        F.array(*attempts), lambda attempt: attempt["repaired_value"].isNotNull()
    )
    return quarantine_df.select("*", F.inline_outer(successful_attempts)).fillna(
        {"repair": "none"}
    )


def read_repaired_records(warehouse: Warehouse) -> DataFrame:
    """Read bronze and apply each stored repair only where its record ID, field and raw value all match."""
    bronze_df = warehouse.read(BRONZE)
    id_columns = get_record_id_columns(bronze_df)
    repair_struct = F.struct("field_name", "raw_value", "repaired_value")
    repairs = (
        warehouse.read(REPAIRS)
        .groupBy(id_columns)
        .agg(F.collect_list(repair_struct).alias("_repairs"))
    )

    def apply_repair(field: str) -> Column:
        matches = F.filter(
            "_repairs",
            lambda repair: (repair["field_name"] == field)
            & (repair["raw_value"] == F.col(field)),
        )
        return F.coalesce(F.get(matches, 0)["repaired_value"], field)

    records = repartition_for_parsing(bronze_df, *id_columns).join(
        repairs, id_columns, "left"
    )
    return records.withColumns(
        {field: apply_repair(field) for field in (*NESTED_FIELDS, *TIME_FIELDS)}
    ).drop("_repairs")


def repair_quarantine(warehouse: Warehouse) -> None:
    """Move recoverable values from quarantine to the ``REPAIRS`` table, and rebuild silver and gold.

    Bronze is not modified. Earlier repairs are retained, so the job is idempotent.
    """
    invalid_values = warehouse.read(VALUE_QUARANTINE)
    columns = invalid_values.columns
    if warehouse.exists(REPAIRS):
        invalid_values = invalid_values.union(
            warehouse.read(REPAIRS).select(columns)
        ).distinct()
    with Scratch(warehouse.spark) as scratch:
        proposed_repairs = scratch.store(propose_repairs(invalid_values))
        warehouse.replace(REPAIRS, proposed_repairs.filter("repair != 'none'"))
        store_silver(warehouse, to_applications(read_repaired_records(warehouse)))
        run_gold(warehouse)
        warehouse.replace(
            VALUE_QUARANTINE, proposed_repairs.filter("repair = 'none'").select(columns)
        )


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the landed records; return each quarantined value's rule, result, and whether its record is in silver."""
    with build_bronze_warehouse(spark, folder) as warehouse:
        run_silver(warehouse, quarantine=True)
        repair_quarantine(warehouse)
        repair_results = warehouse.read(REPAIRS).unionByName(
            warehouse.read(VALUE_QUARANTINE), allowMissingColumns=True
        )
        silver_ids = to_applications(
            read_repaired_records(warehouse), ["seq"]
        ).withColumn("survives", F.lit(True))

    field = F.col("field_name")
    repaired = F.col("repaired_value")
    name_exprs = [
        F.when(field == source, object_field(parse_object(repaired, [name]), name))
        for source, name in _NAME_FIELD_BY_SOURCE.items()
    ]
    return repair_results.join(silver_ids, "seq", "left").select(
        "seq",
        field,
        F.coalesce("repair", F.lit("none")).alias("repair"),
        F.trim(F.coalesce(*name_exprs)).alias("recovered_name"),
        F.when(field.isin(*TIME_FIELDS), parse_time(repaired)).alias("recovered_time"),
        F.isnotnull("survives").alias("in_silver"),
    )


def _if_object(text: Column) -> Column:
    return F.when(is_object(text), text)
