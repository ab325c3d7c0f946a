"""Column names and types of the two report feeds and the name tables."""

from pyspark.sql import types as T

ACTIVITY_FEED = "by_user_analytic"
CREDIT_FEED = "user_report"
FEEDS = (ACTIVITY_FEED, CREDIT_FEED)

MONEY = T.DecimalType(18, 6)

# The 31 activity counters, in the order the activity feed defines them.
ACTIVITY_COUNTERS = [
    "chat_aicodelines", "chat_messagesinteracted", "chat_messagessent",
    "inline_aicodelines", "inline_acceptancecount", "inline_suggestionscount",
    "codefix_acceptanceeventcount", "codefix_acceptedlines", "codefix_generatedlines",
    "codefix_generationeventcount",
    "codereview_failedeventcount", "codereview_findingscount", "codereview_succeededeventcount",
    "dev_acceptanceeventcount", "dev_acceptedlines", "dev_generatedlines",
    "dev_generationeventcount",
    "testgeneration_acceptedlines", "testgeneration_acceptedtests", "testgeneration_eventcount",
    "testgeneration_generatedlines", "testgeneration_generatedtests",
    "inlinechat_acceptanceeventcount", "inlinechat_acceptedlineadditions",
    "inlinechat_acceptedlinedeletions", "inlinechat_totaleventcount",
    "docgeneration_eventcount", "docgeneration_acceptedfilescreations",
    "docgeneration_acceptedlineadditions",
    "transformation_eventcount", "transformation_linesgenerated",
]

# The per-row activity view carries every counter except the two transformation ones.
VIEW_COUNTERS = ACTIVITY_COUNTERS[:29]

# The 21 counters of the activity dataset behind the behaviour dashboard, in its order.
DATASET_COUNTERS = [
    "chat_aicodelines", "chat_messagesinteracted", "chat_messagessent",
    "inline_aicodelines", "inline_acceptancecount", "inline_suggestionscount",
    "codefix_generationeventcount", "codefix_acceptanceeventcount",
    "codereview_findingscount", "codereview_succeededeventcount",
    "dev_generationeventcount", "dev_acceptanceeventcount", "dev_generatedlines",
    "testgeneration_eventcount", "testgeneration_acceptedtests",
    "inlinechat_totaleventcount", "inlinechat_acceptanceeventcount",
    "docgeneration_eventcount", "docgeneration_acceptedfilescreations",
    "transformation_eventcount", "transformation_linesgenerated",
]

# Assistant feature families; a counter belongs to the family named before its first underscore.
FEATURE_FAMILIES = [
    "chat", "inline", "codefix", "codereview", "dev", "testgeneration",
    "inlinechat", "docgeneration", "transformation",
]

# The eleven credit report columns, in report order, with their types.
CREDIT_COLUMNS = [
    ("date", T.StringType()),
    ("userid", T.StringType()),
    ("client_type", T.StringType()),
    ("subscription_tier", T.StringType()),
    ("profileid", T.StringType()),
    ("total_messages", T.LongType()),
    ("chat_conversations", T.LongType()),
    ("credits_used", MONEY),
    ("overage_enabled", T.StringType()),
    ("overage_cap", MONEY),
    ("overage_credits_used", MONEY),
]
CREDIT_NAMES = [name for name, _ in CREDIT_COLUMNS]

ACTIVITY_COLUMNS = (
    [("date", T.StringType()), ("userid", T.StringType())]
    + [(name, T.LongType()) for name in ACTIVITY_COUNTERS]
)
ACTIVITY_NAMES = [name for name, _ in ACTIVITY_COLUMNS]

# Column order of the credit dataset behind the overview and cost dashboards.
CREDIT_DATASET_COLUMNS = [
    "date", "userid", "username", "client_type", "subscription_tier", "total_messages",
    "chat_conversations", "credits_used", "overage_cap", "overage_credits_used",
    "overage_enabled", "profileid",
]

# Columns that ingest adds after the report columns.
ACTIVITY_INGEST_EXTRAS = ["report_date", "region", "client_type", "folder_date", "file_path"]
CREDIT_INGEST_EXTRAS = ["report_date", "region", "folder_date", "file_path"]

FEED_COLUMNS = {ACTIVITY_FEED: ACTIVITY_COLUMNS, CREDIT_FEED: CREDIT_COLUMNS}
FEED_NAMES = {ACTIVITY_FEED: ACTIVITY_NAMES, CREDIT_FEED: CREDIT_NAMES}

# Date form of each feed's `date` column.
DATE_FORMATS = {ACTIVITY_FEED: "MM-dd-yyyy", CREDIT_FEED: "yyyy-MM-dd"}

# Default thresholds and rates of the analytic views.
HEAVY_LINES = 500
MEDIUM_LINES = 50
WARNING_SHARE = 0.8
OVERAGE_RATE_USD = "0.04"
