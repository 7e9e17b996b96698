"""Fixed schemas of the stored tables and of the probe-agent message body.

Reading with an explicit schema makes a type change in the files fail the
scan instead of silently flowing into every roll-up.
"""

from pyspark.sql import types as T

S, I, L, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


PROBE_HISTORY = T.StructType([
    _f("monitor_id", S), _f("region", S), _f("probe_type", S), _f("success", B),
    _f("failure_reason", S), _f("status_code", T.ShortType()), _f("latency_ms", I),
    _f("response_body", S), _f("tls_version", S), _f("tls_cipher", S), _f("tls_expiry", TS),
    _f("tls_cert_not_before", TS), _f("tls_cert_issuer", S), _f("tls_cert_subject", S),
    _f("tls_cert_dn", S), _f("tls_cert_fingerprint", S), _f("tls_cert_is_expired", B),
    _f("timing_conn_acquired_ms", I), _f("timing_first_response_byte_ms", I),
    _f("timing_dns_lookup_start_ms", I), _f("timing_dns_lookup_done_ms", I),
    _f("timing_tls_handshake_start_ms", I), _f("timing_tls_handshake_done_ms", I),
    _f("created_at", TS),
])

PROBE_HISTORY_COLUMNS = [f.name for f in PROBE_HISTORY.fields]

SUBMISSIONS = T.StructType([
    _f("message_id", L), _f("received_at", TS), _f("request_id", S), _f("api_key", S), _f("body", S),
])

HTTP_BLOCK = T.StructType([
    _f("method", S), _f("url", S), _f("expected_status_codes", T.ArrayType(I)),
    _f("skip_tls_verify", B), _f("ca_cert_path", S), _f("client_cert_path", S),
    _f("client_key_path", S), _f("client_key_password", S), _f("timeout_seconds", I),
])

MONITORS = T.StructType([
    _f("monitor_id", S), _f("name", S), _f("description", S), _f("interval", S), _f("type", S),
    _f("method", S), _f("url", S), _f("expected_status_codes", T.ArrayType(I)),
    _f("timeout_seconds", I), _f("http", HTTP_BLOCK), _f("tcp_address", S), _f("icmp_host", S),
    _f("redis_address", S), _f("postgres_dsn", S), _f("mysql_dsn", S), _f("mssql_dsn", S),
    _f("clickhouse_dsn", S), _f("checker_names", T.ArrayType(S)), _f("alert_names", T.ArrayType(S)),
])

MONITOR_GROUPS = T.StructType([
    _f("group_id", S), _f("name", S), _f("description", S), _f("monitor_ids", T.ArrayType(S)),
])

CHECKERS = T.StructType([_f("name", S), _f("region", S), _f("api_key", S)])

ALERT_TARGETS = T.StructType([
    _f("provider", S), _f("name", S), _f("enabled", B), _f("url", S),
    _f("suppress_window_minutes", I), _f("digest_interval_minutes", I),
])

ALERT_MESSAGES = T.StructType([
    _f("message_id", L), _f("monitor_id", S), _f("incident_id", S), _f("name", S), _f("status", S),
    _f("scope", S), _f("reason", S), _f("occurred_at", TS), _f("affected_regions", T.ArrayType(S)),
    _f("alert_names", T.ArrayType(S)),
])

DELIVERY_ATTEMPTS = T.StructType([
    _f("attempt_id", L), _f("message_id", L), _f("target_name", S), _f("attempted_at", TS),
    _f("delivered", B), _f("http_status", I), _f("error", S),
])

TABLES = {
    "probe_history": PROBE_HISTORY,
    "submissions": SUBMISSIONS,
    "monitors": MONITORS,
    "monitor_groups": MONITOR_GROUPS,
    "checkers": CHECKERS,
    "alert_targets": ALERT_TARGETS,
    "alert_messages": ALERT_MESSAGES,
    "delivery_attempts": DELIVERY_ATTEMPTS,
}

# Decoded probe-agent message.  Field names follow the JSON body.
TLS_CERT_INFO = T.StructType([
    _f("version", S), _f("cipher", S), _f("not_before", TS), _f("not_after", TS), _f("issuer", S),
    _f("subject", S), _f("dn", S), _f("fingerprint", S), _f("is_expired", B),
])

TIMINGS = T.StructType([
    _f("conn_acquired_ms", L), _f("first_response_byte_ms", L), _f("dns_lookup_start_ms", L),
    _f("dns_lookup_done_ms", L), _f("tls_handshake_start_ms", L), _f("tls_handshake_done_ms", L),
])

SUBMISSION_BODY = T.StructType([
    _f("monitor_id", S), _f("probe_type", S), _f("success", B), _f("failure_reason", S),
    _f("latency_ms", L), _f("status_code", I), _f("response_headers", T.MapType(S, S)),
    _f("response_body", S), _f("tls_version", S), _f("tls_cipher", S), _f("tls_expiry", TS),
    _f("tls_cert_info", TLS_CERT_INFO), _f("timestamp", TS), _f("timings", TIMINGS),
])

# Stored history table: the history columns plus the UTC date it is partitioned by.
PROBE_HISTORY_PARTITIONED = T.StructType(PROBE_HISTORY.fields + [_f("date", T.DateType())])
