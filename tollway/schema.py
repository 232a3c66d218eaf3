"""Schemas and constants shared by every module."""

from pyspark.sql import types as T

# The fixed 15-field layout of a record: position report (type 0), balance
# request (2), daily-expenditure request (3) or travel-time request (4).
# A field that does not apply to a record's type holds -1.
REPORT_COLUMNS = (
    "type", "time", "vid", "spd", "xway", "lane", "dir", "seg", "pos",
    "qid", "s_init", "s_end", "dow", "tod", "day",
)
LONG_REPORT_COLUMNS = ("vid", "qid")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name in LONG_REPORT_COLUMNS else T.IntegerType(), True)
        for name in REPORT_COLUMNS
    ]
)

# Fields of a position report that the tolling and accident rules read.
POSITION_COLUMNS = ("time", "vid", "spd", "xway", "lane", "dir", "seg")

# A location on the road network: expressway, direction, one-mile segment.
LOCATION = ("xway", "dir", "seg")

TOLL_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("vid", T.LongType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("xway", T.IntegerType(), True),
        T.StructField("toll", T.IntegerType(), True),
    ]
)

SPEED_HISTORY_SCHEMA = "obs_id bigint, xway int, dir int, seg int, week int, dow int, hour int, spd int"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("file", T.StringType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Record types.
POSITION_REPORT = 0
BALANCE_REQUEST = 2
EXPENDITURE_REQUEST = 3
TRAVEL_TIME_REQUEST = 4

# Valid ranges of position fields, inclusive.
SPEED_RANGE = (0, 100)
LANE_RANGE = (0, 4)
DIR_RANGE = (0, 1)
SEG_RANGE = (0, 99)
EXIT_LANE = 4

# Windows, in seconds.
MINUTE = 60
LAV_WINDOW = 300            # latest average velocity: 5 minutes sliding by 1
STOP_WINDOW = 120           # stopped vehicle: 2 minutes sliding by 30 s
STOP_SLIDE = 30
STOP_MIN_REPORTS = 4        # distinct standstill times for "stopped"
ACCIDENT_MIN_VEHICLES = 2   # stopped vehicles at one location for an accident
ZONE_UPSTREAM = 4           # segments behind an accident that are alerted
SILENCE_SECONDS = 120       # without a report for longer, a vehicle is silent and its trip over

# Congestion toll: 2 * (nov - 50)^2 when nov > 50 and lav < 40.
TOLL_MIN_VEHICLES = 50
TOLL_MAX_LAV = 40
LAV_DECIMALS = 6

# Response-time limits, in seconds, by output.
RESPONSE_LIMITS = {
    "toll_notifications": 5, "accident_notifications": 5, "account_balances": 5, "daily_expenditures": 10,
}
