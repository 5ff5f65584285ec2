"""Unit conversion for readings that a tester logged in a non-standard unit or with a unit suffix."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    when,
)

from yieldlens.defaults import READING_LIMITS
from yieldlens.functions.numeric import round_half_even
from yieldlens.functions.parsing import DECIMAL_PATTERN, parse_number
from yieldlens.operators.cleaning import Limits
from yieldlens.operators.reshaping import computed_once
from yieldlens.schema import READING_COLUMNS, require_columns


class Unit(NamedTuple):
    """A unit whose values convert to the standard unit as ``(value - zero) * factor``."""

    factor: float = 1.0
    zero: float = 0.0


_FAHRENHEIT = Unit(5 / 9, zero=32.0)

# Supported suffixes per reading. The standard units are V, °C, GHz and ms. Suffixes are case-sensitive, as in mV.
UNITS = {
    "voltage": {"V": Unit(), "mV": Unit(1e-3), "µV": Unit(1e-6), "uV": Unit(1e-6)},
    "temperature": {
        "°C": Unit(),
        "C": Unit(),
        "°F": _FAHRENHEIT,
        "F": _FAHRENHEIT,
        "K": Unit(zero=273.15),
    },
    "frequency": {
        "GHz": Unit(),
        "MHz": Unit(1e-3),
        "kHz": Unit(1e-6),
        "Hz": Unit(1e-9),
    },
    "execution_time": {
        "ms": Unit(),
        "s": Unit(1e3),
        "min": Unit(6e4),
        "µs": Unit(1e-3),
        "us": Unit(1e-3),
    },
}

# The unit inferred for a number without a suffix that is only valid in that unit. None is inferred for temperature,
# where 300 could be kelvins or Fahrenheit, or for duration, where 65535 is more likely a counter overflow.
INFERRED_UNITS = {"voltage": "mV", "frequency": "MHz"}

# Sentinel values that testers log for a failed measurement: all nines, and the limits of common converter ranges.
SENSOR_FAULT_VALUES = (999, 999.9, 999.99, 999.999, 4095, 9999, 32767, 65535)

_NUMBER_WITH_UNIT_PATTERN = rf"\A\s*+({DECIMAL_PATTERN})\s*+(\S++)\s*+\z"

# Precise enough for any sensor, while rounding off the floating-point error that would push 423.15 K past 150 °C.
_DECIMALS = 9


def standardize_units(
    raw: DataFrame,
    limits: Limits = READING_LIMITS,
    units: Mapping[str, Mapping[str, Unit]] = UNITS,
    inferred_units: Mapping[str, str] = INFERRED_UNITS,
    fault_values: Collection[float] = SENSOR_FAULT_VALUES,
) -> DataFrame:
    """Convert raw readings such as ``1045 mV``, ``149°F`` or a frequency of ``2600`` to the standard unit.

    The result is still a raw log and needs cleaning as usual. Valid readings, unknown suffixes and ``fault_values``
    without a suffix are left unchanged. The added ``converted`` column records each conversion, e.g.
    ``voltage from mV``, and is null if there is none.
    """
    require_columns(raw, READING_COLUMNS)
    records, conversion_notes = raw, []
    for name, known_units in units.items():
        records = _with_number_and_unit(
            records,
            name,
            known_units,
            inferred_units.get(name),
            limits.get(name),
            fault_values,
        )
        number, unit = col(f"_{name}_number"), col(f"_{name}_unit")
        value = coalesce(
            *[
                when(unit == suffix, _to_standard_unit(number, u))
                for suffix, u in known_units.items()
            ]
        )
        is_known_unit = unit.isin(*known_units)
        converted = round_half_even(value, _DECIMALS).cast("string")
        records = records.withColumn(
            name, when(is_known_unit, converted).otherwise(col(name))
        )
        conversion_notes.append(when(is_known_unit, concat(lit(f"{name} from "), unit)))
    return records.select(
        *raw.columns,
        nullif(concat_ws(", ", *conversion_notes), lit("")).alias("converted"),
    )


def _with_number_and_unit(
    records: DataFrame,
    name: str,
    known_units: Mapping[str, Unit],
    inferred_unit: str | None,
    limits: tuple[float, float] | None,
    fault_values: Collection[float],
) -> DataFrame:
    text = col(name)
    unitless = col(f"_{name}_number")
    records = computed_once(records, {f"_{name}_number": parse_number(text)})
    number = coalesce(
        unitless, parse_number(regexp_extract(text, _NUMBER_WITH_UNIT_PATTERN, 1))
    )
    unit = when(unitless.isNull(), regexp_extract(text, _NUMBER_WITH_UNIT_PATTERN, 2))
    if inferred_unit and limits:
        valid_only_if_converted = ~unitless.between(*limits) & _to_standard_unit(
            unitless, known_units[inferred_unit]
        ).between(*limits)
        unit = unit.when(
            valid_only_if_converted & ~unitless.isin(list(fault_values)), inferred_unit
        )
    return computed_once(records, {f"_{name}_number": number, f"_{name}_unit": unit})


def _to_standard_unit(number: Column, unit: Unit) -> Column:
    return (number - unit.zero) * unit.factor
