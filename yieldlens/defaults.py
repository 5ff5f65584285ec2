"""Default settings for the test floor. Operators accept parameters that override them."""

# Missing-value markers written by spreadsheets, C runtimes and scripts. Treated as null in every column.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Inclusive (min, max) valid range for each reading. Out-of-range values indicate a sensor fault.
READING_LIMITS = {
    "voltage": (0.5, 2.0),
    "temperature": (-40.0, 150.0),
    "frequency": (0.5, 5.0),
    "execution_time": (0.0, 10000.0),
}

# Bin edges used to report failure rates.
BIN_EDGES = {
    "temperature": (20, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120),
    "voltage": (0.7, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3, 1.4, 1.5),
    "execution_time": (0, 50, 100, 150, 200, 250, 300, 350),
}

# Error codes by failure category. The letter in a code identifies the test, not the category.
CATEGORY_CODES = {
    "Timing Failure": ("ERR_T01", "ERR_T02", "ERR_T03", "ERR_F01"),
    "Overcurrent": ("ERR_V01", "ERR_V02", "ERR_F02", "ERR_L01", "ERR_P02"),
    "Thermal Issue": ("ERR_B01", "ERR_B02", "ERR_S01", "ERR_L02"),
    "Data Corruption": ("ERR_B03", "ERR_S02", "ERR_D01", "ERR_D02", "ERR_P01"),
}
ERROR_TAXONOMY = {
    code: category for category, codes in CATEGORY_CODES.items() for code in codes
}
UNKNOWN_CATEGORY = "Unknown"
