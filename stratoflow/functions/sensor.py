"""Fields of weather-station sensor lines.

A line looks like ``<epoch seconds>\\t<record type>,<name>=<number><unit>,...``,
for example ``1772409600\\t0R1,Dn=301D,Dm=312D,Dx=327D,Sn=2.1M,Sm=3.4M,Sx=5.0M``.
``Dm`` is the mean wind direction in degrees and ``Sm`` the mean wind speed.
Every extractor is a native regular-expression expression; a line that does
not carry a field gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text before the first tab.
_EPOCH_TEXT = r"^([^\t]*)\t"
# The last "Dm=" directly followed by digits ((?s) lets '.' cross stray line breaks).
_DIRECTION = r"(?s).*Dm=([0-9]+)"
# The last "Sm=" directly followed by a decimal number.
_SPEED = r"(?s).*Sm=([0-9]+(?:\.[0-9]+)?)"
# The last "Ta=" directly followed by a decimal number, maybe negative.
_AIR_TEMPERATURE = r"(?s).*Ta=(-?[0-9]+(?:\.[0-9]+)?)"
# Record type: after the first tab, up to the first comma or the end.
_RECORD_TYPE = r"(?s)^[^\t]*\t([^,]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(line) -> Column:
    """Epoch of a line: the space-trimmed text before its first tab, if 1 to 10 digits."""
    line = _col(line)
    text = F.btrim(F.regexp_extract(line, _EPOCH_TEXT, 1), F.lit(" "))
    has_tab = line.contains("\t")
    return F.when(has_tab & text.rlike(r"^[0-9]{1,10}\z"), text.cast("long"))


def event_time(line) -> Column:
    """Event time of a line (epoch seconds as a timestamp), NULL without an epoch."""
    return F.timestamp_seconds(epoch_seconds(line))


def wind_direction(line) -> Column:
    """Mean wind direction (``Dm``) as an integer; NULL when absent or above the int range."""
    line = _col(line)
    digits = F.regexp_extract(line, _DIRECTION, 1)
    return F.when(digits != "", digits.try_cast("int"))


def wind_speed(line) -> Column:
    """Mean wind speed (``Sm``) as a double; NULL when absent."""
    line = _col(line)
    num = F.regexp_extract(line, _SPEED, 1)
    return F.when(num != "", num.try_cast("double"))


def air_temperature(line) -> Column:
    """Air temperature (``Ta``) as a double; NULL when absent."""
    num = F.regexp_extract(_col(line), _AIR_TEMPERATURE, 1)
    return F.when(num != "", num.try_cast("double"))


def record_type(line) -> Column:
    """Record type of a line: the text after the first tab up to the first comma."""
    line = _col(line)
    return F.when(line.contains("\t"), F.regexp_extract(line, _RECORD_TYPE, 1))


def hour_start(epoch: Column) -> Column:
    """The whole UTC hour containing an epoch, as a timestamp."""
    return F.timestamp_seconds(F.floor(epoch / 3600) * 3600)
