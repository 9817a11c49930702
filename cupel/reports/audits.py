"""Audits of input data quality issues that no job rejects, so they silently reach the summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.json_text import member_kind, member_name, members
from cupel.functions.times import truncate_to_hour
from cupel.functions.values import ascii_lower, normalize_text
from cupel.plans.bronze import classify_responses
from cupel.plans.gold import TOTAL
from cupel.plans.silver import read_applications
from cupel.schemas import FLAG_FIELDS, NESTED_FIELDS
from cupel.sinks.scratch import Scratch
from cupel.sources.landing import RECORDS, RESPONSES

# Categorical fields that should come from a fixed list but are entered as free text.
CATEGORY_FIELDS = (
    "service_domain",
    "usage_channel",
    "org_type",
    "industry_type",
    "state",
    "city",
)


def audit_deliveries(responses: DataFrame) -> DataFrame:
    """Count failed, unusable, accepted and duplicate responses per fetch hour.

    ``repeats`` counts accepted responses whose body duplicates one with a lower id. Their records
    inflate bronze and are all deduplicated in silver. Bodies are hashed before the shuffle.
    """
    verdict = F.col("verdict")
    is_failed = verdict.isin("no_response", "http_error")
    is_accepted = verdict == "accepted"
    digest_stats = Scratch(responses.sparkSession).store(
        classify_responses(responses)
        .groupBy(
            truncate_to_hour("fetched_at").alias("fetch_hour"),
            F.when(is_accepted, F.sha2("body", 256)).alias("digest"),
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_failed).alias("failed"),
            F.count_if(~is_failed & ~is_accepted).alias("unusable"),
            F.count_if(is_accepted).alias("accepted"),
            F.zeroifnull(F.sum("record_count")).alias("records"),
            F.min("response_id").alias("first_id"),
            F.min("record_count").alias("records_each"),
        )
    )
    first_seen_counts = (
        digest_stats.filter("digest IS NOT NULL")
        .groupBy("digest", "records_each")
        .agg(F.min_by("fetch_hour", "first_id").alias("fetch_hour"))
        .groupBy("fetch_hour")
        .agg(
            F.count("*").alias("originals"),
            F.sum("records_each").alias("original_records"),
        )
    )
    count_columns = ("responses", "failed", "unusable", "accepted", "records")
    return (
        digest_stats.groupBy("fetch_hour")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .join(first_seen_counts, "fetch_hour", "left")
        .select(
            "fetch_hour",
            *count_columns,
            (F.col("accepted") - F.zeroifnull("originals")).alias("repeats"),
            (F.col("records") - F.zeroifnull("original_records")).alias(
                "repeated_records"
            ),
        )
    )


def audit_nested_fields(records: DataFrame) -> DataFrame:
    """Count records by nested object, field name and JSON type, and report how silver handles each.

    ``treatment`` is ``kept``; ``as_text`` for a string field sent as another type; ``nulled`` for a
    non-boolean flag; ``miscased`` for a schema field name in the wrong case; or ``ignored`` for a
    name outside the schema. The last three discard the value.
    """
    member = F.col("member")
    field_name = F.col("field_name")
    json_kind = F.col("json_kind")
    schema_paths = [
        f"{source}.{field}"
        for source, fields in NESTED_FIELDS.items()
        for field in fields
    ]
    path = F.concat_ws(".", "source", field_name)
    treatment = (
        F.when(~ascii_lower(path).isin(schema_paths), "ignored")
        .when(~path.isin(schema_paths), "miscased")
        .when(
            field_name.isin(*FLAG_FIELDS),
            F.when(json_kind.isin("boolean", "null"), "kept").otherwise("nulled"),
        )
        .when(json_kind.isin("string", "null"), "kept")
        .otherwise("as_text")
    )
    return (
        records.unpivot([], list(NESTED_FIELDS), "source", "object")
        .select("source", F.explode(members(F.col("object"))).alias("member"))
        .groupBy(
            "source",
            member_name(member).alias("field_name"),
            member_kind(member).alias("json_kind"),
        )
        .agg(F.count("*").alias("records"))
        .withColumn("treatment", treatment)
    )


def find_category_spellings(applications: DataFrame) -> DataFrame:
    """Find category values that differ from their most frequent spelling only in case or padding.

    Each variant forms a separate group in the summaries. The result maps it to the canonical spelling.
    """
    spelling_counts = Scratch(applications.sparkSession).store(
        applications.unpivot([], list(CATEGORY_FIELDS), "field_name", "spelling")
        .groupBy("field_name", "spelling")
        .agg(F.count("*").alias(TOTAL))
        .withColumn("category", normalize_text("spelling"))
        .filter("category != ''")
    )
    main_spelling = F.min_by("spelling", F.struct(-F.col(TOTAL), "spelling")).alias(
        "main_spelling"
    )
    return (
        spelling_counts.join(
            spelling_counts.groupBy("field_name", "category").agg(main_spelling),
            ["field_name", "category"],
        )
        .filter("spelling != main_spelling")
        .select("field_name", "spelling", "main_spelling", TOTAL)
    )


def response_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the report service's hourly delivery reliability from the landed responses."""
    return audit_deliveries(RESPONSES.read(spark, folder))


def nested_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the two nested objects in the landed records, including the values that silver discards."""
    return audit_nested_fields(RECORDS.read(spark, folder))


def category_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map category spelling variants in the landed records to their most frequent spelling."""
    return find_category_spellings(read_applications(spark, folder, *CATEGORY_FIELDS))
