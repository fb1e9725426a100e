"""DuckDB SQL equivalents of the sensor, reading and weather jobs, querying the raw table views."""

from collections.abc import Mapping

from smeltery.jobs.sensors import SENSOR
from smeltery.jobs.weather import WEATHER

# Maps each declared type to the DuckDB JSON types it accepts.
_COMPATIBLE_JSON_TYPES = {
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _parse_field_types(ddl: str) -> dict[str, str]:
    pairs = (field.strip().rsplit(" ", 1) for field in ddl.split(","))
    return {name.strip("`"): dtype for name, dtype in pairs}


def _build_fields_query(table: str, ddl: str, aliases: Mapping[str, str]) -> str:
    """Build a query that parses messages into a validated `body`, `body_kind` and field columns."""
    select_exprs, mismatch_conditions = [], []
    for name, dtype in _parse_field_types(ddl).items():
        json_args = f"""body, '$."{name}"'"""
        value_expr = f"json_extract_string({json_args})"
        if dtype in _COMPATIBLE_JSON_TYPES:
            value_expr = f"if(json_type({json_args}) IN ({_COMPATIBLE_JSON_TYPES[dtype]}), try_cast({value_expr} AS {dtype}), NULL)"
            mismatch_conditions.append(
                f"(json_type({json_args}) <> 'NULL' AND {value_expr} IS NULL)"
            )
        select_exprs.append(
            f'''{value_expr} AS "{aliases.get(name, name.lower().replace(" ", "_"))}"'''
        )
    return f"""
        SELECT *, {", ".join(select_exprs)},
            CASE WHEN NOT has_record THEN 'blank' WHEN body IS NULL THEN 'broken'
                WHEN {" OR ".join(mismatch_conditions)} THEN 'mistyped' ELSE 'sound' END AS body_kind
        FROM (
            SELECT *, msg_timestamp AS eh_enqueued_timestamp,
                make_timestamp(epoch_us(msg_timestamp))::DATE AS eh_enqueued_date,
                NOT regexp_full_match(coalesce(hex(msg_value), ''), '(20|09|0A|0D)*') AS has_record,
                if(json_valid(text) AND regexp_matches(text, '^\\s*[{{]'), text, NULL) AS body
            FROM (SELECT *, try(decode(msg_value)) AS text FROM {table})
        )
    """


def _build_members_query(fields_query: str, ddl: str) -> str:
    """Build a query that explodes each message body into one row per top-level JSON key."""
    return f"""
        SELECT *, list_contains({list(_parse_field_types(ddl))}, field_name) AS is_declared,
            json_extract(body, '$."' || field_name || '"') AS member
        FROM (SELECT *, unnest(json_keys(body)) AS field_name FROM ({fields_query}))
    """


SENSOR_FIELDS = f"""
    SELECT *, CASE WHEN event_ms BETWEEN epoch_ms(DATE '0001-01-01')
            AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
        THEN make_timestamp(event_ms // 1000 * 1000000) END AS iot_event_timestamp
    FROM ({_build_fields_query("sensor_messages", SENSOR.declared, {"timestamp": "event_ms"})})
"""

WEATHER_FIELDS = _build_fields_query(
    "weather_messages", WEATHER.declared, {"Date": "report_date"}
)

PARSED_SENSOR_MESSAGES = f"""
    SELECT topic, msg_partition, msg_offset, timestamp_type, has_record, battery_level, c02_level,
        cca2, cca3, cn, device_id, device_name, humidity, ip, latitude, lcd, longitude, scale,
        "temp", event_ms, iot_event_timestamp, eh_enqueued_timestamp, eh_enqueued_date
    FROM ({SENSOR_FIELDS})
"""

SITE_RECORDS = f"""
    SELECT msg_partition, msg_offset, has_record, cn, device_id::VARCHAR AS device_id,
        "temp"::DOUBLE AS "temp", NULL::VARCHAR AS site
    FROM ({SENSOR_FIELDS})
"""

MESSAGE_DESTINATIONS = f"""
    SELECT msg_partition, msg_offset, if(reason IS NULL, 'clean', 'quarantine') AS destination,
        reason, if(reason IS NULL, device_id, NULL) AS device_id,
        if(reason IS NULL, NULL, octet_length(msg_value)) AS kept_bytes
    FROM (
        SELECT *, CASE WHEN body_kind <> 'sound' THEN body_kind
            WHEN topic IS NULL THEN 'no_topic' END AS reason
        FROM ({SENSOR_FIELDS})
    )
"""

_NUMBER_FIELDS = "|".join(
    name
    for name, dtype in _parse_field_types(SENSOR.declared).items()
    if dtype in _COMPATIBLE_JSON_TYPES
)
_QUOTED_NUMBER = rf'("(?:{_NUMBER_FIELDS})"\s*:\s*)"(-?(?:0|[1-9]\d*)(?:\.\d+)?)"'
_REPAIRED_MESSAGES = rf"""(
    SELECT * REPLACE (
        encode(regexp_replace(try(decode(msg_value)), '{_QUOTED_NUMBER}', '\1\2', 'g')) AS msg_value
    ) FROM sensor_messages
)"""
RELEASED_MESSAGES = f"""
    SELECT msg_partition, msg_offset, reason, body_kind IS NOT NULL AS released,
        repaired.device_id, humidity, latitude
    FROM ({MESSAGE_DESTINATIONS}) LEFT JOIN (
        FROM ({_build_fields_query(_REPAIRED_MESSAGES, SENSOR.declared, {})}) WHERE body_kind = 'sound'
    ) repaired USING (msg_partition, msg_offset)
    WHERE reason IS NOT NULL
"""

OFFSET_GAPS = """
    SELECT msg_partition, previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
        msg_offset - previous - 1 AS missing_count, msg_timestamp AS resumed_at
    FROM (
        SELECT *, lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS previous
        FROM sensor_messages
    )
    WHERE msg_offset - previous > 1
"""

_UNPARSED_NUMBER_CONDITION = " OR ".join(
    f"""(field_name = '{name}' AND "{"event_ms" if name == "timestamp" else name}" IS NULL)"""
    for name, dtype in _parse_field_types(SENSOR.declared).items()
    if dtype in _COMPATIBLE_JSON_TYPES
)
RESCUED_VALUES = f"""
    SELECT msg_partition, msg_offset, field_name,
        if(is_declared, 'wrong_type', 'undeclared') AS reason, member::VARCHAR AS json_value
    FROM ({_build_members_query(SENSOR_FIELDS, SENSOR.declared)})
    WHERE NOT is_declared OR (json_type(member) <> 'NULL' AND ({_UNPARSED_NUMBER_CONDITION}))
"""

FIELD_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{stream_name}' AS stream_name, field_name,
        CASE json_type(member) WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'decimal' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(json_type(member)) END AS json_type,
        is_declared, count(*) AS messages,
        min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
    FROM ({_build_members_query(fields_query, payload.declared)}) GROUP BY ALL
    """
    for stream_name, fields_query, payload in [
        ("sensor", SENSOR_FIELDS, SENSOR),
        ("weather", WEATHER_FIELDS, WEATHER),
    ]
)

DISTINCT_READINGS = f"""
    SELECT DISTINCT ON (msg_value)
        device_id, event_ms, battery_level, c02_level, humidity, "temp", lcd
    FROM ({SENSOR_FIELDS}) WHERE device_id IS NOT NULL AND event_ms IS NOT NULL
"""

LATEST_DEVICE_READINGS = f"""
    SELECT device_id, event_ms, msg_partition, msg_offset, battery_level, c02_level, lcd,
        count(*) OVER (PARTITION BY device_id) AS messages
    FROM ({SENSOR_FIELDS}) WHERE device_id IS NOT NULL AND iot_event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device_id ORDER BY event_ms DESC, msg_partition DESC, msg_offset DESC
    ) = 1
"""

HOURLY_READINGS = f"""
    SELECT date_trunc('hour', iot_event_timestamp) AS hour_start, cca3, count(*) AS messages,
        avg(c02_level) AS avg_c02_level, max(c02_level) AS max_c02_level,
        min(battery_level) AS min_battery_level
    FROM ({SENSOR_FIELDS}) WHERE iot_event_timestamp IS NOT NULL GROUP BY ALL
"""

DAILY_HUMIDITY = f"""
    SELECT country, eh_enqueued_date, sensor_readings, weather_reports,
        sensor_humidity, weather_humidity
    FROM (
        SELECT cn AS country, eh_enqueued_date, count(*) AS sensor_readings,
            avg(humidity) AS sensor_humidity
        FROM ({SENSOR_FIELDS}) WHERE humidity IS NOT NULL GROUP BY ALL
    ) JOIN (
        SELECT country, eh_enqueued_date, count(*) AS weather_reports,
            avg(humidity) AS weather_humidity
        FROM ({WEATHER_FIELDS}) WHERE humidity IS NOT NULL GROUP BY ALL
    ) USING (country, eh_enqueued_date)
"""

PARSED_WEATHER_MESSAGES = f"""
    SELECT topic, msg_partition, msg_offset, timestamp_type, has_record, country, city, report_date,
        temperature, humidity, wind_speed, wind_direction, precipitation, cloud_cover, visibility,
        pressure, dew_point, uv_index, sunrise, sunset, moonrise, moonset, moon_phase, conditions,
        icon, eh_enqueued_timestamp, eh_enqueued_date
    FROM ({WEATHER_FIELDS})
"""

THREE_DAYS_OF_WEATHER = f"""
    SELECT msg_partition, msg_offset, eh_enqueued_date, city, report_date, temperature, uv_index
    FROM ({WEATHER_FIELDS}) WHERE eh_enqueued_date BETWEEN '2025-03-08' AND '2025-03-10'
"""

LATEST_CITY_REPORTS = f"""
    SELECT msg_partition, msg_offset, country, city, report_date, temperature, wind_speed,
        conditions, eh_enqueued_timestamp
    FROM ({WEATHER_FIELDS})
    WHERE country IS NOT NULL AND city IS NOT NULL AND report_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY country, city, report_date ORDER BY msg_timestamp DESC) = 1
"""
