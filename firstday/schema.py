"""Schemas and column constants for daily readings."""

from datetime import date

ASSET = "asset_id"
DAY = "reading_date"
ASSET_DAY = (ASSET, DAY)

# A reading is uniquely identified by its source and its position within that source.
ROW_KEY = ("file_no", "line_no")
TRAIN_FILE, TEST_FILE, FEED_FILE = 1, 2, 3

READING_TYPES = {
    ASSET: "bigint",
    DAY: "date",
    "var0": "int",
    "var1": "double",
    "var2": "double",
    "var3": "double",
    "var4": "double",
    "var5": "double",
    "var6": "double",
    "var7": "double",
    "var8": "double",
    "var9": "double",
    "var10": "int",
    "var11": "int",
    "var12": "int",
    "var13": "int",
    "var14": "int",
    "var15": "double",
    "var16": "int",
    "var17": "int",
    "var18": "int",
    "var19": "int",
    "var20": "int",
    "var21": "int",
    "var22": "double",
    "var23": "double",
    "var25": "int",
    "var27": "int",
    "target": "double",
}
READING_COLUMNS = tuple(READING_TYPES)
VALUE_COLUMNS = tuple(name for name in READING_TYPES if name not in ASSET_DAY)

FILE_TYPES = {"line_no": "bigint", **READING_TYPES}
FEED_TYPES = {"message_no": "bigint", "received_at": "timestamp_ntz", **READING_TYPES}
UPLOAD_TYPES = {"upload_id": "bigint", "file_name": "string", "content": "string"}
CORRECTION_TYPES = {
    "correction_no": "bigint",
    ASSET: "bigint",
    "date_from": "date",
    "date_to": "date",
}

# Header names of the two columns that are named differently in CSV files.
CSV_NAMES = {ASSET: "ID", DAY: "Date"}

# var16 flags the first day after a maintenance job and var27 holds the job type.
EVENT_FLAG = "var16"
JOB_TYPE = "var27"
JOB_TYPES = tuple(range(1, 14))
FORECAST_JOB_TYPE = 6
IS_FLAGGED = f"({EVENT_FLAG} = 1 AND {JOB_TYPE} = {FORECAST_JOB_TYPE})"

# Events before this date are used for training; events on or after it are forecast.
CUTOFF = date(2017, 1, 1)

SWITCH_COLUMNS = (
    "var0",
    "var10",
    "var11",
    "var12",
    "var13",
    "var16",
    "var17",
    "var18",
    "var21",
)
DAY_COUNTERS = ("var14", "var19", "var20")

# The documented range of every value column. Doubles must exceed -1 so that ln(1 + x) is defined.
VALID_RANGES = {
    **{name: "> -1" for name in VALUE_COLUMNS if READING_TYPES[name] == "double"},
    **dict.fromkeys(SWITCH_COLUMNS, "IN (0, 1)"),
    **dict.fromkeys(DAY_COUNTERS, ">= 0"),
    "var25": "BETWEEN 0 AND 2",
    "var27": "BETWEEN 0 AND 13",
}


def to_ddl(types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
