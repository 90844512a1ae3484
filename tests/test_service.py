"""Tests for fetching series from the service. No network is used; the URL and API key are fake."""

import html
import json
from dataclasses import replace
from types import SimpleNamespace
from urllib.error import URLError
from urllib.parse import parse_qs, quote, quote_plus, urlsplit

import pytest

from basinscope import cli
from basinscope.errors import DataQualityError
from basinscope.jobs import reports
from basinscope.jobs.fetch import fetch_markets
from basinscope.sources.outlook import OutlookSource
from basinscope.sources.service import LiveService, StoredService, redact_api_key
from basinscope.sources.tables import InputTables
from tests.helpers import add_file, make_market, month, rows_of

URL = "https://outlook.invalid/data"
KEY = "made/up+key"


def make_fake_service(broken=("DOWN",)):
    """Build a fake service that echoes each request and varies its behaviour by requested series ID."""

    def transport(url, timeout):
        query = parse_qs(urlsplit(url).query)
        series_ids = query["facets[seriesId][]"]
        if query["api_key"] != [KEY] or "SECRET" in series_ids:
            return 403, f"Refused: {url}, see /help?for={quote(url, safe='')}"
        if set(series_ids) & set(broken):
            raise URLError(f"cannot reach {url}")
        if "BUSY" in series_ids:
            return 429, "{}"
        data = [
            {"period": "2020-01", "seriesId": series_id, "value": query["frequency"][0]}
            for series_id in series_ids
        ]
        copies = int(query["length"][0]) if "LONG" in series_ids else 1
        return 200, json.dumps({"response": {"data": data * copies}, "request": query})

    return LiveService(URL, connections=2, backoff_seconds=0, transport=transport)


def make_long_history_service(num_months=2000):
    """Build a fake service with `num_months` of history ending 2027-12; each value is the 1-based month index times the ID length."""

    def transport(url, timeout):
        query = parse_qs(urlsplit(url).query)
        data = [
            {
                "period": period,
                "seriesId": series_id,
                "value": len(series_id) * (num_months - offset),
            }
            for offset, period in enumerate(
                f"{2027 - offset // 12}-{12 - offset % 12:02d}"
                for offset in range(num_months)
            )
            for series_id in query["facets[seriesId][]"]
        ]
        return 200, json.dumps(
            {"response": {"data": data[: int(query["length"][0])]}, "request": query}
        )

    return LiveService(URL, connections=2, transport=transport)


def make_requests(spark, *series_ids):
    rows = [(1, "production", [series_id]) for series_id in series_ids]
    return spark.createDataFrame(
        rows, "market_id bigint, request_kind string, requested_series array<string>"
    )


def test_live_and_stored_services_are_interchangeable(spark, caplog):
    live_source = OutlookSource(
        make_fake_service(), ["A", "B", "A", "LONG", "SECRET", "DOWN"], KEY
    )
    responses_df = live_source.service.answer(
        make_requests(spark, *live_source.series, "UNWANTED"), KEY
    )
    for source in (
        live_source,
        replace(live_source, service=StoredService(responses_df)),
    ):
        scan = source.read(spark)
        assert rows_of(scan.records.groupBy("series_id", "value").count()) == [
            ("A", "monthly", 1),
            ("B", "monthly", 1),
            ("LONG", "monthly", 5000),
        ]
        assert rows_of(scan.capped, "series_id") == [("LONG",)]
        assert rows_of(scan.unanswered) == [("DOWN",), ("SECRET",)]
    assert "1 series were answered with 5000 records" in caplog.text


def test_only_transient_failures_are_retried(spark):
    responses_df = make_fake_service().answer(
        make_requests(spark, "A", "SECRET", "BUSY", "DOWN"), KEY
    )
    assert rows_of(responses_df.groupBy("status").count()) == [
        (None, 3),
        (200, 1),
        (403, 1),
        (429, 3),
    ]


def test_api_key_is_not_leaked(spark, caplog, capsys):
    source = OutlookSource(
        make_fake_service(), ["A", "SECRET", "DOWN"], KEY, strict=True
    )
    with pytest.raises(DataQualityError) as exc_info:
        source.read(spark)
    responses_df = source.service.answer(make_requests(spark, *source.series), KEY)
    responses_df.explain(extended=True)
    assert (
        "made"
        not in f"{source!r} {exc_info.value} {caplog.text} {capsys.readouterr()} {responses_df.collect()}"
    )


@pytest.mark.parametrize("key", [KEY, "madeUp0123456789", "made", "m a&é"])
@pytest.mark.parametrize(
    "spell",
    [
        str,
        quote_plus,
        lambda text: quote_plus(quote_plus(text)).replace("%252F", "%252f"),
        lambda text: json.dumps(text).replace("=", r"=").replace("/", r"\/"),
        lambda text: json.dumps(json.dumps(text.replace("=", "\n"))),
        lambda text: "".join(rf"\u{ord(character):04X}" for character in text),
        lambda text: html.escape(text).replace("=", "&#61;").replace("/", "&#x2F;"),
    ],
    ids=["plain", "url", "url twice", "json", "json twice", "all escaped", "html"],
)
def test_api_key_is_redacted_across_encodings(key, spell):
    assert (
        redact_api_key(spell(f"api_key={key}"), key).rstrip('\\"')
        == spell("api_key=").rstrip('\\"') + "***"
    )


def test_redacting_short_api_key_preserves_data():
    assert (
        redact_api_key(
            '{"value": "12.12", "seriesId": "A12", "api_key": "12"}', "12"
        ).count("***")
        == 1
    )


def test_truncated_response_is_refetched_per_series(spark, tmp_path, caplog):
    add_file(tmp_path, "markets", [make_market()])
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    failing_service = replace(
        service := make_long_history_service(),
        attempts=1,
        transport=make_transport_failing_for("B", service.transport),
    )

    def publish_and_get_coverage():
        reports.publish_reports(spark, input_dir, output_dir, reports=[reports.TREND])
        earliest_months_df = reports.read_report(
            spark, output_dir, reports.TREND
        ).selectExpr("min(a_vol)", "min(b_vol)")
        return earliest_months_df.first(), rows_of(
            reports.read_capped(spark, output_dir), "curve"
        )

    assert fetch_markets(spark, input_dir, failing_service, KEY) == 5
    assert publish_and_get_coverage() == ((1, 334), [("b",)])
    assert "1 markets rest on an answer cut off at 5000 records" in caplog.text
    assert [
        fetch_markets(spark, input_dir, service, KEY, resume=True) for _ in range(2)
    ] == [1, 0]
    assert publish_and_get_coverage() == ((1, 1), [])


def make_transport_failing_for(series_id, transport):
    """Wrap `transport` to return HTTP 500 when `series_id` is the only series requested."""

    def failing_transport(url, timeout):
        return (
            (500, "")
            if parse_qs(urlsplit(url).query)["facets[seriesId][]"] == [series_id]
            else transport(url, timeout)
        )

    return failing_transport


def test_run_command_fetches_and_publishes_reports(
    spark, tmp_path, monkeypatch, stop_before_commit
):
    add_file(tmp_path, "markets", [make_market()])
    monkeypatch.setenv(cli.ACCESS_KEY_VARIABLE, KEY)
    monkeypatch.setattr(
        cli, "_service", lambda tables, args: make_long_history_service()
    )
    output_dir = str(tmp_path / "output")
    command = [
        "run",
        "--input",
        str(tmp_path),
        "--output",
        output_dir,
        "--strict",
        "--lags",
        "12",
        "--predictor",
        "OIL",
    ]
    assert cli.main([*command, "--start-year", "2027"], spark) == 0
    stop_before_commit(output_dir)
    with pytest.raises(InterruptedError):
        cli.main(command, spark)

    detail_rows = rows_of(
        reports.read_report(spark, output_dir, reports.DETAIL, lags=[12])
    )
    assert len(detail_rows) == 12 and detail_rows[0] == (
        1,
        0,
        month("2027-01"),
        2027,
        1989,
        1989,
        1989,
        3 * 1989,
        3 * 1977,
    )
    assert [
        reports.read_report(spark, output_dir, name).count() for name in reports.REPORTS
    ] == [167, 2, 2000]
    assert not any(b"made" in path.read_bytes() for path in tmp_path.rglob("part-*"))


def test_publish_from_service_quarantines_invalid_input_or_fails_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    tables = InputTables(spark, awkward_dir)
    reports.publish_from_service(
        StoredService(tables.api_responses), tables.markets, str(tmp_path)
    )
    reasons = rows_of(
        reports.read_quarantine(spark, str(tmp_path))
        .select("outcome", "reason")
        .distinct()
    )
    assert {
        ("refused", "http_error"),
        ("refused", "bad_json"),
        ("rejected", "bad_value"),
    } <= set(reasons)
    assert set(rows_of(reports.read_capped(spark, str(tmp_path)), "market_id")) == {
        (1,),
        (2,),
        (5,),
    }
    with pytest.raises(DataQualityError):
        reports.publish_from_service(
            StoredService(tables.api_responses),
            tables.markets,
            str(tmp_path),
            strict=True,
        )


def test_invalid_options_are_rejected(spark):
    with pytest.raises(ValueError, match="without parameters"):
        LiveService(f"{URL}?api_key={KEY}")
    with pytest.raises(TypeError):
        OutlookSource(make_fake_service(), "AB").read(spark)


def test_resumed_fetch_retries_only_failed_requests(spark, tmp_path):
    add_file(tmp_path, "markets", [make_market(1), make_market(2, price="DOWN")])
    assert (
        fetch_markets(spark, str(tmp_path), make_fake_service(), KEY, resume=True) == 6
    )
    assert (
        fetch_markets(
            spark, str(tmp_path), make_fake_service(broken=()), KEY, resume=True
        )
        == 1
    )
    assert (
        fetch_markets(
            spark, str(tmp_path), make_fake_service(broken=()), KEY, resume=True
        )
        == 0
    )
    assert (
        InputTables(spark, str(tmp_path))
        .api_responses.select("response_id")
        .distinct()
        .count()
        == 7
    )


def test_interrupted_fetch_preserves_completed_batches(spark, tmp_path):
    add_file(tmp_path, "markets", [make_market(market_id) for market_id in range(12)])
    service = make_fake_service()
    batch_succeeds = iter([True, False])

    def interrupt_after_first_batch(requests_df, access_key):
        if not next(batch_succeeds):
            raise InterruptedError
        return service.answer(requests_df, access_key)

    with pytest.raises(InterruptedError):
        fetch_markets(
            spark,
            str(tmp_path),
            SimpleNamespace(answer=interrupt_after_first_batch),
            KEY,
            calls_per_portion=8,
        )
    saved_count = InputTables(spark, str(tmp_path)).api_responses.count()
    assert (
        0
        < saved_count
        == 24
        - fetch_markets(
            spark, str(tmp_path), service, KEY, resume=True, calls_per_portion=8
        )
        < 24
    )
    responses_df = InputTables(spark, str(tmp_path)).api_responses
    assert (
        len(set(rows_of(responses_df, "response_id")))
        == len(set(rows_of(responses_df, "market_id", "request_kind")))
        == 24
    )
