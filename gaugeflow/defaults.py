"""Gauge service constants and the default thresholds derived from them."""

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Key columns that identify a time series, at station or sensor granularity.
STATION_KEYS = ("station_id",)
SENSOR_KEYS = ("station_id", "measure_id")

# Gauges report every 15 minutes.
CADENCE_SECONDS = 900

# Up to four missing readings are filled, so their measured neighbours may be five intervals apart.
# Interpolating any further could flatten a flood peak.
MAX_FILL_SECONDS = 5 * CADENCE_SECONDS

# Six hours of identical readings suggest a stuck sensor.
FLATLINE_READINGS = 24

# The service revises readings for weeks, so each fetch starts this many days before the watermark.
LOOKBACK_DAYS = 35

# Maximum number of items per request, and the request timeout.
REQUEST_LIMIT = 5_000
REQUEST_TIMEOUT_SECONDS = 30

# Maximum number of concurrent requests.
MAX_CONNECTIONS = 8

# Quality flags that the service attaches to level and flow readings.
QUALITY_FLAGS = ("Unchecked", "Good", "Estimated", "Suspect", "Missing")
QUALITY_GOOD = "Good"
QUALITY_SUSPECT = "Suspect"

# The water-quality parameters that are loaded for reporting, as a comma-separated list.
WATER_QUALITY_PARAMETERS = "DISSOLVED OXYGEN,CONDUCTIVITY"
