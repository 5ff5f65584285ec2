"""Column definitions and schemas for the test log and its source tables.

Each record is one run of one test on one device. Records have no primary key and are not deduplicated.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Maps the headers of a tester's CSV export to column names.
CSV_HEADERS = {
    "Timestamp": "ts",
    "Device_ID": "device_id",
    "Batch_ID": "batch_id",
    "Test_Name": "test_name",
    "Voltage": "voltage",
    "Temperature": "temperature",
    "Frequency": "frequency",
    "Result": "result",
    "Error_Code": "error_code",
    "Execution_Time": "execution_time",
}

LOG_COLUMNS = tuple(CSV_HEADERS.values())
IDENTIFIER_COLUMNS = ("device_id", "batch_id", "test_name")

# Conditions are set before a run starts; its duration is known only afterwards.
CONDITION_COLUMNS = ("temperature", "voltage", "frequency")
READING_COLUMNS = (*CONDITION_COLUMNS, "execution_time")

PASS = "PASS"
FAIL = "FAIL"

# Sentinel for "all values" in a subtotal row. Cleaning turns empty identifiers into null, so it cannot collide.
ROLLUP_VALUE = ""

RAW_LOG_SCHEMA = ", ".join(f"{name} string" for name in LOG_COLUMNS)
CLEAN_LOG_SCHEMA = (
    "ts timestamp_ntz, device_id string, batch_id string, test_name string, voltage double, "
    "temperature double, frequency double, result string, error_code string, execution_time double"
)
MESSAGE_SCHEMA = "message_id bigint, received_at timestamp_ntz"
FEED_SCHEMA = f"{MESSAGE_SCHEMA}, {RAW_LOG_SCHEMA}"
DELIVERY_COLUMNS = ("file_id", "file_name", "received_at")
DELIVERY_SCHEMA = "file_id bigint, file_name string, received_at timestamp_ntz"
FILES_SCHEMA = f"{DELIVERY_SCHEMA}, csv_text string"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = tuple(missing)
        super().__init__(f"input lacks the columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with :class:`MissingColumnsError` if ``df`` is missing any of ``names``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(missing)
