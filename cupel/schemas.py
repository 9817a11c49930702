"""Field and table names of the application report for the bronze, silver and gold layers."""

BRONZE = "bronze"
SILVER = "silver"

# Top-level fields of a report record. Their JSON types vary, so bronze stores them all as strings.
REPORT_FIELDS = (
    "api_key_name",
    "email",
    "org",
    "application_details",
    "created_on",
    "updated_on",
    "hackathon_details",
    "parikshan_application",
    "plugin_details",
)

# Fields of the JSON object in `org`.
ORG_FIELDS = (
    "org_type",
    "org_name",
    "org_website",
    "org_address",
    "pincode",
    "state",
    "city",
    "industry_type",
    "is_startup",
    "is_dpiit_certified",
    "is_interested_in_api_integration",
    "gst",
)

# Fields of the JSON object in `application_details`.
APPLICATION_FIELDS = ("application_name", "service_domain", "usage_channel", "use_case")

NESTED_FIELDS = {"application_details": APPLICATION_FIELDS, "org": ORG_FIELDS}
FLAG_FIELDS = ("is_startup", "is_dpiit_certified", "is_interested_in_api_integration")
TIME_FIELDS = ("created_on", "updated_on")
TRIMMED_FIELDS = ("api_key_name", "email", "org_name", "application_name")
PASSTHROUGH_FIELDS = ("hackathon_details", "parikshan_application", "plugin_details")
LOAD_TIME = "_ingestion_timestamp"

# Record IDs assigned by the loaders. Deduplication keeps the record with the lowest ID per application.
RECORD_ID_COLUMNS = ("seq", "response_id", "record_position", "line_id")

# Business key of an application, compared after trimming and with null-safe equality.
APPLICATION_KEY = ("api_key_name", "email", "application_name")

# The same key with its highest-cardinality field first: Spark sorts fastest when key prefixes differ.
SORT_KEY = ("email", "application_name", "api_key_name")

# Dimensions by which the gold summaries group applications.
GROUPED_FIELDS = ("service_domain", "usage_channel", "org_name", "state")

SILVER_COLUMNS = (
    "api_key_name",
    "email",
    *APPLICATION_FIELDS,
    *ORG_FIELDS,
    *TIME_FIELDS,
    *PASSTHROUGH_FIELDS,
    LOAD_TIME,
)
