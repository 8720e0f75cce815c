"""Schemas for the input tables, their JSON payloads and the main outputs.

Schemas are never inferred. IDs are strings because markets ``1.100`` and ``1.1`` are distinct; a
string field accepts both quoted and unquoted numeric IDs.
"""

# Input tables.

FEED_LINES = "line_id bigint, capture_id bigint, received_at timestamp_ntz, body string"

REPLIES = "response_id bigint, fetched_at bigint, body string"

CAPTURE_FILES = "file_id bigint, path string, modified_at bigint, content string"

RUNNER_RESULTS = (
    "market_id string, selection_id string, status string, settled_at bigint"
)

QUALITY_CHECKPOINTS = "run_id bigint, last_time bigint, last_count bigint"

# JSON payloads. A ladder entry is [level, odds, amount].

MESSAGE = """
    initialClk string, clk string, pt bigint,
    mc array<struct<
        id string,
        rc array<struct<id string, batb array<array<double>>, batl array<array<double>>>>>>
"""

MESSAGE_HEADER = "initialClk string, clk string, pt bigint, mc array<struct<id string>>"

MESSAGE_WITH_RUNNER_MAPS = """
    initialClk string, clk string, pt bigint,
    mc array<struct<id string, rc array<map<string, variant>>>>
"""

CATALOGUE_ENTRY = """
    marketId string, marketName string, marketStartTime string, totalMatched double,
    marketType string, inPlay boolean,
    competition struct<name string>,
    eventType struct<id string, name string>,
    event struct<name string, openDate string>,
    runners array<struct<selectionId string, runnerName string>>
"""

MARKET_HEADER = "marketId string, totalMatched double"

BOOK = f"""
    {MARKET_HEADER},
    runners array<struct<
        selectionId string, status string,
        ex struct<
            availableToBack array<struct<price double, size double>>,
            availableToLay array<struct<price double, size double>>>>>
"""

SPORT = "eventType struct<id string, name string>"

REPLY_OUTCOME = "result array<struct<>>, error struct<code bigint, message string>"

# Outputs. In a tick, `image` is the message's clock token and `id` is the runner ID.

TICK_IDENTITY = "market_id string, image string, timestamp bigint, id string"

PRICES = "batb_odds double, batb_amount double, batl_odds double, batl_amount double"

TICKS = f"{TICK_IDENTITY}, {PRICES}"

TICK_ENTRIES = f"{TICK_IDENTITY}, back array<double>, lay array<double>"

MARKET_RUNNERS = """
    competition_name string, as_of bigint, opendate bigint, eventtype_name string,
    mkt_id string, runner_name string, selection_id string, total_matched double
"""

ODDS_HISTORY = f"""
    as_of_time timestamp_ntz, match_start_time timestamp_ntz, change_time timestamp_ntz,
    {MARKET_RUNNERS}, {TICKS}
"""

LATEST_ENTRIES = f"""
    market_id string, response_id bigint, fetched_at bigint, position int, total_matched double,
    market_type string, item struct<{CATALOGUE_ENTRY}>
"""

LOGGED_MESSAGES = f"line_id bigint, capture_id bigint, {MESSAGE}, body string"

# Column groups.

RUNNER_KEY = ("market_id", "id")

TICK_KEY = ("timestamp", "market_id", "id", "image")
"""Unique tick key. Timestamp is first because Spark sorts fastest on a high-cardinality number."""

PRICE_COLUMNS = ("batb_odds", "batb_amount", "batl_odds", "batl_amount")

TICK_COLUMNS = ("market_id", "image", "timestamp", "id", *PRICE_COLUMNS)
