"""Validating and judging refresh messages. The broken bodies here are made up for the tests."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainage.jobs.triggers import TARGETS_BY_KEY, log_outcomes, outcome_log_table
from chainage.plans import messages
from tests.helpers import make_delivery, make_message_body, collect_tuples

INVALID_PAYLOAD = "invalid_payload"


def checked(tables, bodies: list[str], *columns: str) -> list[tuple]:
    deliveries_df = tables(
        "refresh_messages",
        *(make_delivery(i, envelope={"body": body}) for i, body in enumerate(bodies)),
    )
    return [
        row[1:]
        for row in collect_tuples(
            messages.validate_deliveries(deliveries_df), "delivery_id", *columns
        )
    ]


def test_body_must_be_single_json_object(tables):
    valid_body = make_message_body()
    bodies = [
        "",
        "null",
        "7",
        '"text"',
        valid_body[:-9],
        f"[{valid_body}]",
        f"{valid_body} more",
        f"{valid_body},{valid_body}",
        f"{valid_body}]",
    ]
    bodies.append(valid_body.replace('"', "'"))
    assert checked(tables, bodies, "reason", "job_id") == [
        (INVALID_PAYLOAD, None)
    ] * len(bodies)


def test_invalid_field_rejects_message_but_preserves_job_id(tables):
    invalid_values = {
        "year": [None, 2025.5, "20 25", "2025.0", "", True, 2**31, [2025]],
        "semester": [0, 3, "2", 1.5, True, None],
        "routes": ["ALL", [1], ["a", None], [None], [["a"]], {"a": 1}],
        "full_refresh": [None, "true", 1],
        "emitted_at": [
            "last night",
            "2025-08-01",
            "2025-02-30T10:00:00",
            "2025-08-01T10:00:00 UTC",
            1754042400,
        ],
        "routing_key": [5, "verified.iri"],
    }
    bodies = [
        make_message_body(**{name: value})
        for name, values in invalid_values.items()
        for value in values
    ]
    bodies += [
        make_message_body(without=name)
        for name in ("routing_key", "year", "semester", "emitted_at")
    ]
    assert checked(tables, bodies, "reason", "job_id", "survey_year") == [
        (INVALID_PAYLOAD, "job-1", None)
    ] * len(bodies)
    assert (
        checked(
            tables,
            [make_message_body(job_id=5), make_message_body(without="job_id")],
            "reason",
            "job_id",
        )
        == [(INVALID_PAYLOAD, None)] * 2
    )


def test_accepts_valid_payload_variants(tables):
    bodies = [
        make_message_body(year="2025", routes=None),
        make_message_body(year=2025.0, semester=2.0, routes=[]),
        f" \n{make_message_body(routes=['a', 'a'], full_refresh=True, extra={'YEAR': 'x'}, YEAR=1)}\n",
    ]
    assert checked(
        tables, bodies, "reason", "survey_year", "semester", "routes", "full_refresh"
    ) == [
        (None, 2025, 2, None, False),
        (None, 2025, 2, [], False),
        (None, 2025, 2, ["a", "a"], True),
    ]


def test_emitted_at_is_normalized_to_utc(tables):
    base_time = datetime(2025, 8, 1, 10)
    expected_by_input = {
        "2025-08-01T10:00:00": base_time,
        "2025-08-01T10:00Z": base_time,
        "2025-08-01T17:00:00.123+07:00": base_time + timedelta(milliseconds=123),
        "2025-08-01T06:30:00,000001-0330": base_time + timedelta(microseconds=1),
        "2025-08-02T00:00+14": base_time,
    }
    actual = checked(
        tables,
        [make_message_body(emitted_at=text) for text in expected_by_input],
        "emitted_at",
    )
    assert actual == [(timestamp,) for timestamp in expected_by_input.values()]


def test_invalid_payload_takes_precedence_over_unknown_routing_key(tables):
    deliveries_df = tables(
        "refresh_messages",
        make_delivery(1, "verified.fwd"),
        make_delivery(2, "verified.fwd", semester=3),
    )
    assert collect_tuples(
        messages.validate_deliveries(deliveries_df), "delivery_id", "reason"
    ) == [(1, "unknown_routing_key"), (2, INVALID_PAYLOAD)]


_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
)
_FIELD_NAMES = st.sampled_from(
    [
        "job_id",
        "routing_key",
        "year",
        "semester",
        "routes",
        "full_refresh",
        "emitted_at",
    ]
)
_BODIES = st.text() | st.builds(
    lambda name, value: make_message_body(**{name: value}), _FIELD_NAMES, _JSON_VALUES
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(bodies=st.lists(_BODIES, min_size=60, max_size=60))
def test_validation_handles_arbitrary_bodies(tables, bodies):
    actual = checked(
        tables, bodies, "reason IS NULL", "detail IS NULL", "emitted_at IS NOT NULL"
    )
    assert len(actual) == len(bodies) and all(len(set(row)) == 1 for row in actual)


def test_routing_keys_map_to_refresh_targets(tables):
    deliveries_df = tables(
        "refresh_messages",
        make_delivery(1, "verified.rni", routes=[]),
        make_delivery(2, "verified.iri", routes=["a", "b", "a"]),
        make_delivery(3, "verified.pci"),
        make_delivery(4, "verified.rtc", routes=["a"]),
        make_delivery(5, "verified.rtc", year=None),
    )
    scopes_df = messages.build_refresh_scopes(
        messages.validate_deliveries(deliveries_df), TARGETS_BY_KEY
    )
    actual = collect_tuples(scopes_df.groupBy("delivery_id", "linkid").count())
    assert actual == [
        (1, None, 20),
        (2, "a", 9),
        (2, "b", 9),
        (3, None, 5),
        (4, "a", 1),
    ]


def test_run_results_map_to_outcomes(tables):
    cases = [
        ("verified.rni", None, True, 20, None, ("done", None, None, 20)),
        ("verified.rtc", None, True, 0, None, ("done", None, None, 0)),
        ("verified.rni", None, True, 0, None, ("dead", "empty_selection", None, None)),
        ("verified.rni", None, False, 3, None, ("dead", "refresh_failed", None, None)),
        (
            "verified.rtc",
            None,
            False,
            None,
            "value",
            ("dead", "traffic_calculation_failed", None, None),
        ),
        ("verified.rni", -1, False, None, "value", ("retry", None, 2000, None)),
        ("verified.rtc", 2, False, None, "database", ("retry", None, 8000, None)),
        ("verified.rni", 1, None, None, None, ("retry", None, 4000, None)),
        (
            "verified.rni",
            3,
            False,
            None,
            "connection",
            ("dead", "retry_saturated", None, None),
        ),
    ]
    envelope_columns = ("retry_count", "run_ok", "run_count", "run_error")
    deliveries = [
        make_delivery(i, routing_key, dict(zip(envelope_columns, values)))
        for i, (routing_key, *values, _) in enumerate(cases)
    ]
    outcomes_df = messages.decide_outcomes(
        messages.validate_deliveries(tables("refresh_messages", *deliveries))
    )
    actual = collect_tuples(
        outcomes_df, "delivery_id", "outcome", "reason", "backoff_ms", "handled"
    )
    assert [row[1:] for row in actual] == [case[-1] for case in cases]


def test_outcome_log_deduplicates_deliveries(tables, warehouse):
    assert log_outcomes(tables("refresh_messages", make_delivery(1)), warehouse) == 1
    assert (
        log_outcomes(
            tables("refresh_messages", make_delivery(1), make_delivery(2)),
            warehouse,
            max_retries=0,
        )
        == 1
    )
    assert collect_tuples(
        outcome_log_table(warehouse).read(), "delivery_id", "outcome"
    ) == [(1, "retry"), (2, "dead")]
