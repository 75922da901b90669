"""DuckDB reference queries for the fixed-format ``printing`` plans, run on the same tables."""

_UTC_TIMESTAMP = "make_timestamp(epoch_us(ts))"
_FORMATTED_TIMESTAMP = f"strftime({_UTC_TIMESTAMP}, '%a %b %d %H:%M:%S UTC %Y')"

RECORD_KEY = f"strftime({_UTC_TIMESTAMP}, '[%Y-%m-%d %H:%M:%S]')"


def _build_line_sql(*fields: str) -> str:
    """Concatenate SQL expressions into a log line; double-quoted ones are quoted in the output."""
    field_exprs = []
    for field in fields:
        expr = f"""coalesce(({field.strip('"')})::VARCHAR, '-')"""
        field_exprs.append(
            f"chr(34) || {expr} || chr(34)" if field.startswith('"') else expr
        )
    line_expr = f"concat_ws(' ', {', '.join(field_exprs)})"
    return rf"regexp_replace({line_expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


_COMBINED_LINE = _build_line_sql(
    *(
        "remote_host",
        "logname",
        "remote_user",
        _FORMATTED_TIMESTAMP,
        '"request_line"',
        "status",
    ),
    *("nullif(response_bytes, 0) || 'Bytes'", '"request_header"', '"request_header"'),
)
_FULL_LINE = _build_line_sql(
    *(
        "remote_ip",
        "local_ip",
        "response_bytes || 'Bytes'",
        "nullif(response_bytes, 0) || 'Bytes'",
    ),
    *(
        "'cookie=' || cookie",
        "duration_ms || 'ms'",
        "coalesce(env_value, 'null')",
        "file_name",
    ),
    *(
        "remote_host",
        "protocol",
        '"request_header"',
        "keepalives || '(alives)'",
        '"logname"',
    ),
    *(
        '"request_method"',
        '"note"',
        '"response_header"',
        "port",
        "pid",
        '"query_string"',
    ),
    *(
        '"request_line"',
        '"handler_name"',
        "status",
        "floor(epoch_us(ts) / 1e6)::BIGINT",
    ),
    *("floor(epoch_us(ts) / 1e3)::BIGINT * 1000", f'"{_FORMATTED_TIMESTAMP}"'),
    *("serve_time::BIGINT * 1000000 || 'us'", '"remote_user"', "url", "server_name"),
    *("server_authority", "connection_status", "bytes_received || 'Bytes'"),
    *("bytes_sent || 'Bytes'", '"request_trailer"', '"response_trailer"', "NULL"),
)

COMBINED_LINES = f"""
SELECT record_id, {RECORD_KEY} AS log_key, {_COMBINED_LINE} AS log_value FROM access_records
"""

FULL_LINES = f"SELECT record_id, {_FULL_LINE} AS log_value FROM access_records"
