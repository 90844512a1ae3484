"""Tests for JSON response validation and parsing. All bodies, including the corrupted ones, are synthetic."""

import json
import random

import pytest

from basinscope.errors import DataQualityError
from basinscope.jobs.screening import validate_dump, validate_responses
from basinscope.operators.cleaning import clean_records, classify_response_records
from basinscope.sources.responses import (
    MAX_RECORDS_PER_RESPONSE,
    TEXT_FIELDS,
    judge_responses,
    explode_records,
)
from tests.helpers import make_response_body, record, response, rows_of, table

VALID_BODY = make_response_body([record("A", "2020-01", "1.5")])


def make_response_log(spark, bodies):
    return table(
        spark,
        "api_responses",
        [response(response_id, body) for response_id, body in enumerate(bodies)],
    )


def compute_reference_verdict(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "bad_json"
    match document:
        case {"response": {"data": list(data)}} if all(
            isinstance(element, dict) for element in data
        ):
            return "ok" if data else "empty"
    return "no_data"


def test_classifies_responses_by_status_and_body(spark):
    cases = [
        (None, VALID_BODY, "no_answer", None),
        (400, VALID_BODY, "http_error", None),
        (399, VALID_BODY, "ok", 1),
        (200, f" \n{json.dumps(json.loads(VALID_BODY), indent=2)}\r\n", "ok", 1),
        (200, make_response_body([]), "empty", 0),
        (
            200,
            make_response_body([{}] * (MAX_RECORDS_PER_RESPONSE - 1)),
            "ok",
            MAX_RECORDS_PER_RESPONSE - 1,
        ),
        (
            200,
            make_response_body([{}] * MAX_RECORDS_PER_RESPONSE),
            "capped",
            MAX_RECORDS_PER_RESPONSE,
        ),
        *(
            (200, body, "bad_json", None)
            for body in (
                None,
                "",
                " ",
                VALID_BODY + VALID_BODY,
                f"{VALID_BODY},{VALID_BODY}",
                VALID_BODY + "]}",
            )
        ),
        *(
            (200, body, "bad_json", None)
            for body in (
                VALID_BODY.replace('"', "'"),
                VALID_BODY.replace('"1.5"', "NaN"),
            )
        ),
        *(
            (200, body, "no_data", None)
            for body in (
                "null",
                '"text"',
                f"[{VALID_BODY}]",
                VALID_BODY.replace("data", "Data"),
            )
        ),
        *(
            (200, make_response_body([{}, element]), "no_data", None)
            for element in (None, "", 1, [])
        ),
    ]
    responses_df = table(
        spark,
        "api_responses",
        [
            response(response_id, case[1], status=case[0])
            for response_id, case in enumerate(cases)
        ],
    )
    actual = rows_of(
        judge_responses(responses_df), "response_id", "verdict", "record_count"
    )
    assert actual == [
        (response_id, *case[2:]) for response_id, case in enumerate(cases)
    ]


@pytest.mark.parametrize(("fields", "verbatim"), [((), False), (TEXT_FIELDS, True)])
def test_corrupted_body_verdicts_match_strict_json_parser(spark, fields, verbatim):
    body = make_response_body(
        [
            record("A", "2020-01", 10.5),
            {"unit": 'a\\"b', "note": {"value": [1, None]}, "value": -2e-9},
        ]
    )
    rng = random.Random(3)
    bodies = [body[:end] for end in range(len(body))] + [
        body[start:] for start in range(len(body))
    ]
    for _ in range(3000):
        offset = rng.randrange(len(body))
        bodies.append(
            body[:offset]
            + rng.choice(["", *'{}[]",:\\0.e-x\n'])
            + body[offset + rng.randint(0, 2) :]
        )
    verdicts = rows_of(
        judge_responses(make_response_log(spark, bodies), fields, verbatim),
        "body",
        "verdict",
    )
    assert [
        (body, verdict)
        for body, verdict in verdicts
        if verdict != compute_reference_verdict(body)
    ] == []


def test_text_fields_are_decoded_without_normalization(spark):
    body = """{"response": {"data": [
        {"value": 0.000039, "unit": " \\u76c6\\n", "extra": {"period": "1999-01"}},
        {"value" : 1.50, "SeriesId": "A", "seriesDescription": "said \\"value\\": 1.0"},
        {}
    ]}}"""
    assert rows_of(
        explode_records(
            judge_responses(
                make_response_log(spark, [body]), TEXT_FIELDS, verbatim=True
            )
        )
    ) == [
        (0, None, None, None, "0.000039", " 盆\n"),
        (1, None, None, 'said "value": 1.0', "1.50", None),
        (2, None, None, None, None, None),
    ]


def test_assigns_outcome_to_every_record_and_failed_response(spark):
    records = [
        ("A", "2020-01", "1"),
        ("A", "2020-1", "x"),
        ("A", "", "x"),
        ("A", None, "1"),
        ("A", "2020-01", " "),
    ]
    body = make_response_body(
        [record(*fields) for fields in [*records, (None, "2020-01", "1")]]
    )
    classified_df = classify_response_records(
        judge_responses(
            make_response_log(spark, [body, "<html>", make_response_body([])]),
            TEXT_FIELDS,
        )
    )
    assert rows_of(
        classified_df, "response_id", "ordinal", "outcome", "reason", "value_text"
    ) == [
        (0, 0, "accepted", None, None),
        (0, 1, "rejected", "bad_period", "x"),
        (0, 2, "rejected", "bad_value", "x"),
        (0, 3, "rejected", "missing_period", "1"),
        (0, 4, "rejected", "missing_value", " "),
        (0, 5, "rejected", "missing_series", "1"),
        (1, None, "refused", "bad_json", None),
        (2, None, "empty", "empty", None),
    ]


def test_invalid_responses_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    responses_df = make_response_log(spark, [VALID_BODY, "<html>"])
    assert rows_of(validate_responses(responses_df, str(tmp_path)).refused) == [
        (1, 200, "bad_json", "<html>")
    ]
    with pytest.raises(DataQualityError, match="bad_json"):
        validate_responses(responses_df, str(tmp_path), strict=True)
    assert rows_of(
        validate_responses(
            make_response_log(spark, [VALID_BODY]), str(tmp_path), strict=True
        ).verdicts
    ) == [(0, "ok", True, 1)]


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    malformed_lines = ["17", "[{}]", "null", '{"unit": "a", "value"', "{} {}"]
    dump_dir = tmp_path / "dump"
    output_dir = str(tmp_path / "records")
    dump_dir.mkdir()
    (dump_dir / "lines.txt").write_bytes(
        "\n".join(
            ['{"unit": "b", "value": 2}\r', "{}", "", "  ", *malformed_lines]
        ).encode()
    )
    result = validate_dump(spark, str(dump_dir), output_dir)
    assert rows_of(result.records, "value", "unit") == [(None, None), ("2", "b")]
    assert rows_of(result.unreadable) == [(line,) for line in malformed_lines]
    with pytest.raises(DataQualityError):
        validate_dump(spark, str(dump_dir), output_dir, strict=True)


def test_strict_cleaning_allows_missing_values_but_rejects_malformed_values(spark):
    incomplete_records = [
        {"record_id": 1, "period": "", "value": " NaN "},
        {"record_id": 2},
    ]
    assert (
        clean_records(
            table(spark, "raw_records", incomplete_records), strict=True
        ).count()
        == 2
    )
    with pytest.raises(DataQualityError, match="1,204.5"):
        clean_records(
            table(
                spark,
                "raw_records",
                [*incomplete_records, {"record_id": 3, "value": "1,204.5"}],
            ),
            strict=True,
        )
