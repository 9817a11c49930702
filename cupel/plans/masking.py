"""Create a development copy of silver with PII masked.

Pseudonymization is deterministic, so keys, joins and distinct counts behave as they do in production.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import ReconciliationError
from cupel.operators.comparison import differing_rows
from cupel.plans.gold import SUMMARIES, Summary, build_gold_warehouse, run_gold
from cupel.plans.migration import require_no_overlap
from cupel.schemas import SILVER, SILVER_COLUMNS
from cupel.session import run_concurrently
from cupel.sinks.warehouse import Warehouse

PSEUDONYMIZED_FIELDS = ("api_key_name", "email", "application_name", "org_name", "gst")
REDACTED_FIELDS = (
    "org_website",
    "org_address",
    "pincode",
    "use_case",
    "hackathon_details",
)

# SHA-256 block size and the HMAC inner and outer pads (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonymize(column: str, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column, preserving nulls and empty strings.

    The padded secret is a literal in the query plan, so anyone who can read the Spark event log can recover it.
    """
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    ).ljust(_BLOCK_BYTES, b"\0")

    def digest(pad: int, message: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), message), 256)

    text = F.col(column)
    return F.when(text == "", "").otherwise(
        digest(_OUTER_PAD, F.unhex(digest(_INNER_PAD, text.cast("binary"))))
    )


def mask_pii(df: DataFrame, secret: bytes) -> DataFrame:
    """Pseudonymize or null out the PII columns present in ``df``."""
    masked_columns = {
        field: pseudonymize(field, secret) for field in PSEUDONYMIZED_FIELDS
    }
    masked_columns |= dict.fromkeys(REDACTED_FIELDS, F.lit(None).cast("string"))
    return df.withColumns(
        {field: expr for field, expr in masked_columns.items() if field in df.columns}
    )


def copy_masked(source: Warehouse, target: Warehouse, secret: bytes) -> None:
    """Overwrite the target's silver with masked data, rebuild its summaries, and reconcile them with the source."""
    if not secret:
        raise ValueError("the secret must not be empty")
    require_no_overlap(source, target)
    target.replace(
        SILVER, mask_pii(source.read(SILVER).select(*SILVER_COLUMNS), secret)
    )
    run_gold(target)

    def reconcile_summary(summary: Summary) -> None:
        if diff_count := differing_rows(
            mask_pii(source.read(summary.table), secret), target.read(summary.table)
        ):
            raise ReconciliationError(
                f"{summary.table} of the masked copy differs from the source's in {diff_count} rows"
            )

    run_concurrently(source.spark, reconcile_summary, SUMMARIES)


def masked_dev_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from the landed records and return a copy masked with the sample secret ``dev-copy``."""
    with build_gold_warehouse(spark, folder) as source, Warehouse.scratch(
        spark
    ) as target:
        copy_masked(source, target, b"dev-copy")
        return target.read(SILVER)
