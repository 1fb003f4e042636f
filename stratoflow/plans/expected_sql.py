"""Expected-result SQL of the reports that plain SQL can state, keyed by report name."""

from stratoflow.plans import bookings, sensors, weather_history

ORACLE = {
    "temperature_trend": weather_history.COUNTRY_TREND_SQL,
    "temperature_trend_pairwise": weather_history.COUNTRY_TREND_PAIRWISE_SQL,
    "city_temperature_trend": weather_history.CITY_TREND_SQL,
    "history_partition_counts": weather_history.PARTITION_COUNTS_SQL,
    "daily_country_weather": weather_history.DAILY_COUNTRY_WEATHER_SQL,
    "history_rollup_daily_city": weather_history.ROLLUP_DAILY_CITY_SQL,
    "condition_counts": weather_history.CONDITION_COUNTS_SQL,
    "history_key_duplicates": weather_history.KEY_DUPLICATES_SQL,
    "latest_localtime_per_country": weather_history.LATEST_LOCALTIME_SQL,
    "weather_observation_gaps": weather_history.OBSERVATION_GAPS_SQL,
    "sensor_readings": sensors.READINGS_SQL,
    "sensor_wind_rose": sensors.WIND_ROSE_SQL,
    "sensor_window_counts": sensors.WINDOW_COUNTS_SQL,
    "sensor_global_window_extrema": sensors.GLOBAL_WINDOW_EXTREMA_SQL,
    "sensor_tumbling_extrema": sensors.TUMBLING_EXTREMA_SQL,
    "sensor_record_type_counts": sensors.RECORD_TYPE_COUNTS_SQL,
    "sensor_station_gaps": sensors.STATION_GAPS_SQL,
    "sensor_live_results": sensors.LIVE_RESULTS_SQL,
    "sensor_silence_alarms": sensors.SILENCE_ALARMS_SQL,
    "sensor_stream_dedup": sensors.STREAM_DEDUP_SQL,
    "latest_booking_cells": bookings.LATEST_CELLS_SQL,
}
