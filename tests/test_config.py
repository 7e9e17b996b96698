from probelake.functions.config import duration_seconds
from probelake.operators import config, quality
from probelake.sources.schemas import CHECKERS, MONITORS


def _mon(monitor_id, **kw):
    base = dict(monitor_id=monitor_id, name=monitor_id, description=None, interval=None, type=None, method=None,
                url=None, expected_status_codes=None, timeout_seconds=None, http=None, tcp_address=None,
                icmp_host=None, redis_address=None, postgres_dsn=None, mysql_dsn=None, mssql_dsn=None,
                clickhouse_dsn=None, checker_names=None, alert_names=None)
    base.update(kw)
    return tuple(base[f] for f in MONITORS.fieldNames())


def _http(**kw):
    base = dict(method=None, url=None, expected_status_codes=None, skip_tls_verify=None, ca_cert_path=None,
                client_cert_path=None, client_key_path=None, client_key_password=None, timeout_seconds=None)
    base.update(kw)
    return tuple(base.values())


def test_effective_type_and_http(spark):
    rows = [
        _mon("a", type="tcp", tcp_address="x:1"),
        _mon("b", type="", mysql_dsn="m", redis_address="r"),
        _mon("c", redis_address="", icmp_host="h"),
        _mon("d", url="https://legacy.test", method="POST", expected_status_codes=[201, 201],
             http=_http(url="", expected_status_codes=[], skip_tls_verify=False, timeout_seconds=3)),
        _mon("e", http=_http(method="HEAD", url="https://n.test", expected_status_codes=[204])),
        _mon("f", type="Custom"),
    ]
    m = spark.createDataFrame(rows, MONITORS)
    out = {r.monitor_id: r for r in config.effective_http(m).collect()}
    assert {k: r.effective_type for k, r in out.items()} == {
        "a": "tcp", "b": "mysql", "c": "icmp", "d": "http", "e": "http", "f": "Custom"}
    d, e = out["d"], out["e"]
    assert (d.method, d.url, d.expected_status_codes, d.skip_tls_verify, d.timeout_seconds) == (
        "POST", "https://legacy.test", [201, 201], False, 3)
    assert (e.method, e.url, e.expected_status_codes, e.skip_tls_verify) == ("HEAD", "https://n.test", [204], False)
    assert out["a"].expected_status_codes == [200] and out["a"].method == "GET"


def test_alert_names_and_interval(spark):
    rows = [_mon("a", alert_names=[" oncall-slack ", "", "pager", "oncall-slack", "Oncall-Slack"], interval="1h30m"),
            _mon("b", alert_names=["  ", ""], interval="bogus"), _mon("c", alert_names=None, interval="30s")]
    m = spark.createDataFrame(rows, MONITORS)
    dims = {r.monitor_id: r for r in config.dim_monitors(m).collect()}
    assert dims["a"].alert_names == ["oncall-slack", "pager", "Oncall-Slack"]
    assert dims["b"].alert_names is None and dims["c"].alert_names is None
    assert (dims["a"].interval_seconds, dims["b"].interval_seconds, dims["c"].interval_seconds) == (5400, 60, 30)
    assert spark.range(1).select(duration_seconds(__import__("pyspark.sql.functions", fromlist=["lit"]).lit("2m")))\
        .first()[0] == 120


def test_checker_assignment_and_quality(spark):
    checkers = spark.createDataFrame([("use1", "us-east-1", "k1"), ("", "eu-west-1", "k2"), ("use1", "us-east-1", "k3"),
                                      ("lab", "", None)], CHECKERS)
    mons = spark.createDataFrame([_mon("all", checker_names=[]), _mon("named", checker_names=["eu-west-1", "ghost", "eu-west-1"])],
                                 MONITORS)
    pairs = sorted(tuple(r) for r in config.checker_assignment(mons, checkers).collect())
    assert pairs == [("all", "eu-west-1"), ("all", "lab"), ("all", "use1"), ("named", "eu-west-1")]
    refs = sorted(tuple(r) for r in quality.dq_checker_refs(mons, checkers).collect())
    assert refs == [("duplicate_checker", "named", "eu-west-1"), ("unknown_checker", "named", "ghost")]
    dq = sorted(tuple(r) for r in quality.dq_checkers(checkers).collect())
    assert dq == [("duplicate_name", "use1"), ("missing_api_key", "lab"), ("missing_region", "lab")]


def test_monitor_target_violations(spark):
    rows = [_mon("a", type="tcp"), _mon("b", type="smtp"),
            _mon("c", url="https://x", http=_http(client_cert_path="/c.pem", client_key_password="pw")),
            _mon("d", postgres_dsn="")]
    out = sorted(tuple(r) for r in quality.dq_monitor_targets(spark.createDataFrame(rows, MONITORS)).collect())
    assert out == [("cert_key_pair", "c", "http"), ("missing_target", "a", "tcp"), ("missing_target", "d", "http"),
                   ("password_without_key", "c", "http"), ("unsupported_type", "b", "smtp")]
