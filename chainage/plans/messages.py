"""Processing of survey-verified messages, which trigger a refresh of downstream tables.

A *delivery* is a single receipt of a message: an envelope (``delivery_id``, ``received_at``,
``routing_key``, ``retry_count``) and a JSON ``body``. Except for the summary, audit and triage
functions at the end, all transformations are stateless and support both batch and streaming input.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.clock import parse_iso_time
from chainage.functions.expressions import nested_literal, case_when, aliased_columns
from chainage.functions.json_text import (
    variant_as_double,
    variant_as_type,
    parse_strict_json_object,
)
from chainage.keys import PERIOD_KEY, ROUTE_KEY
from chainage.operators.skew import skew_join
from chainage.session import materialize

INVENTORY_VERIFIED = "verified.rni"
ROUGHNESS_VERIFIED = "verified.iri"
PAVEMENT_VERIFIED = "verified.pci"
COUNTS_VERIFIED = "verified.rtc"
ROUTING_KEYS = (
    INVENTORY_VERIFIED,
    ROUGHNESS_VERIFIED,
    PAVEMENT_VERIFIED,
    COUNTS_VERIFIED,
)

ENVELOPE_COLUMNS = ["delivery_id", "received_at", "routing_key", "retry_count", "body"]
OUTCOME_COLUMNS = [
    "delivery_id",
    "outcome",
    "reason",
    "next_retry",
    "backoff_ms",
    "due_at",
    "handled",
]
DEAD_LETTER_COLUMNS = [
    "delivery_id",
    "job_id",
    "routing_key",
    "retry_count",
    "received_at",
    "reason",
    "detail",
    "body",
]

MAX_RETRIES = 3

# Values of run_error that are retryable even for traffic calculations.
TRANSIENT_ERRORS = ("connection", "database")

# True when an accepted message requests all routes.
REQUESTS_ALL_ROUTES = "(routes IS NULL OR size(routes) = 0)"

_PAYLOAD_FIELDS = (
    "job_id",
    "routing_key",
    "year",
    "semester",
    "routes",
    "full_refresh",
    "emitted_at",
)

# The list may be absent, null or empty. sort_array puts nulls first, so only the first element needs checking.
_ROUTES_ARE_STRINGS = (
    "CASE _routes_type WHEN 'VOID' THEN true WHEN 'ARRAY<VOID>' THEN size(_routes) = 0"
    " WHEN 'ARRAY<STRING>' THEN sort_array(_routes)[0] IS NOT NULL ELSE false END"
)

# Rejection rules as (predicate, reason, detail), in order of precedence.
_INVALID_PAYLOAD = "invalid_payload"
_VALIDATION_RULES = [
    ("_json IS NULL", _INVALID_PAYLOAD, "the body is not a JSON object"),
    ("_job_id IS NULL", _INVALID_PAYLOAD, "job_id is missing or not a string"),
    ("_key IS NULL", _INVALID_PAYLOAD, "routing_key is missing or not a string"),
    (
        "(_year = try_cast(_year AS INT)) IS NOT TRUE",
        _INVALID_PAYLOAD,
        "year is missing or not a whole number",
    ),
    (
        "(_semester IN (1, 2)) IS NOT TRUE",
        _INVALID_PAYLOAD,
        "semester is not the number 1 or 2",
    ),
    (f"NOT {_ROUTES_ARE_STRINGS}", _INVALID_PAYLOAD, "routes is not a list of strings"),
    ("_full_refresh IS NULL", _INVALID_PAYLOAD, "full_refresh is not a boolean"),
    (
        "_emitted_at IS NULL",
        _INVALID_PAYLOAD,
        "emitted_at is not an ISO 8601 date-time",
    ),
    (
        f"(routing_key IN {ROUTING_KEYS}) IS NOT TRUE",
        "unknown_routing_key",
        "nothing serves this routing key",
    ),
    (
        "routing_key <> _key",
        _INVALID_PAYLOAD,
        "the body names another routing key than the envelope",
    ),
]


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse and validate each delivery, adding its request fields or a rejection ``reason`` and ``detail``.

    An accepted delivery has a null ``reason``, plus ``survey_year``, ``semester``, ``routes``,
    ``full_refresh`` and ``emitted_at`` (in UTC). ``job_id`` is also extracted from rejected deliveries
    so that the sender can be notified. Malformed bodies never raise an error.
    """
    payload_fields = aliased_columns(
        _job_id=variant_as_type("_json.job_id", "STRING"),
        _key=variant_as_type("_json.routing_key", "STRING"),
        _year=f"coalesce({variant_as_double('_json.year')}, {_parse_digits_sql(variant_as_type('_json.year', 'STRING'))})",
        _semester=variant_as_double("_json.semester"),
        _routes="try_cast(_json.routes AS ARRAY<STRING>)",
        _routes_type="coalesce(schema_of_variant(_json.routes), 'VOID')",
        _full_refresh=f"IF(_json.full_refresh IS NULL, false, {variant_as_type('_json.full_refresh', 'BOOLEAN')})",
        _emitted=variant_as_type("_json.emitted_at", "STRING"),
    )
    validation_error = case_when(
        (predicate, f"struct('{reason}' AS reason, '{detail}' AS detail)")
        for predicate, reason, detail in _VALIDATION_RULES
    )
    request_fields = {
        "survey_year": "try_cast(_year AS INT)",
        "semester": "try_cast(_semester AS INT)",
        "routes": "_routes",
        "full_refresh": "_full_refresh",
        "emitted_at": "_emitted_at",
    }
    accepted_fields = ", ".join(
        f"IF(_fault IS NULL, {value}, NULL) AS {name}"
        for name, value in request_fields.items()
    )
    # Use a generator to block predicate pushdown. With a plain projection, Catalyst would inline the
    # parsing into every pushed-down predicate and parse each body dozens of times.
    result_expr = f"inline(array(struct(_fault.reason, _fault.detail, _job_id AS job_id, {accepted_fields})))"
    return (
        deliveries.select(
            "*",
            *aliased_columns(_json=parse_strict_json_object("body", _PAYLOAD_FIELDS)),
        )
        .select("*", *payload_fields)
        .select("*", *aliased_columns(_emitted_at=parse_iso_time("_emitted")))
        .select("*", *aliased_columns(_fault=validation_error))
        .selectExpr(*deliveries.columns, result_expr)
    )


def filter_accepted(messages: DataFrame) -> DataFrame:
    """Return the deliveries that passed ``validate_deliveries``."""
    return messages.filter("reason IS NULL")


def explode_route_requests(messages: DataFrame) -> DataFrame:
    """Return one row per accepted delivery and distinct route. A null ``linkid`` means all routes."""
    return (
        filter_accepted(messages)
        .selectExpr("*", "explode_outer(array_distinct(routes)) AS linkid")
        .drop("routes")
    )


def build_refresh_scopes(
    messages: DataFrame, targets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per accepted delivery, target table and route. ``targets`` maps routing keys to tables."""
    return (
        explode_route_requests(messages)
        .withColumn("_targets", nested_literal(targets, "map<string, array<string>>"))
        .selectExpr(
            "delivery_id",
            "explode(_targets[routing_key]) AS target",
            "linkid",
            *PERIOD_KEY,
            "full_refresh",
        )
    )


def decide_outcomes(messages: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Add an ``outcome`` of ``done``, ``retry`` or ``dead`` to each validated delivery.

    The outcome is based on the refresh result: ``run_ok``, ``run_count`` and ``run_error``.
    Failures not known to be permanent are retried with exponential backoff (2, 4, 8... seconds), up to
    ``max_retries`` times. ``reason`` and ``detail`` explain why a delivery was dead-lettered.
    """
    is_traffic = f"routing_key = '{COUNTS_VERIFIED}'"
    succeeded = "(run_ok <=> true AND run_error IS NULL)"
    retries = "greatest(retry_count, 0)"
    dead_letter_rules = [
        ("reason IS NOT NULL", "reason", "detail"),
        (
            f"{is_traffic} AND run_error NOT IN {TRANSIENT_ERRORS}",
            "'traffic_calculation_failed'",
            "'the traffic calculation failed with error: ' || run_error",
        ),
        (
            f"NOT {is_traffic} AND run_ok AND coalesce(run_count, 0) = 0",
            "'empty_selection'",
            "'the refresh found no table to build'",
        ),
        (
            f"NOT {is_traffic} AND NOT run_ok AND run_error IS NULL",
            "'refresh_failed'",
            "'a table could not be built'",
        ),
        (
            f"NOT {succeeded} AND {retries} >= {max_retries:d}",
            "'retry_saturated'",
            f"'still failing after ' || {retries} || ' retries: ' || coalesce(run_error, 'no report')",
        ),
    ]
    classified = messages.select(
        *(name for name in messages.columns if name not in ("reason", "detail")),
        *aliased_columns(
            reason=case_when(
                (predicate, reason) for predicate, reason, _ in dead_letter_rules
            ),
            detail=case_when(
                (predicate, detail) for predicate, _, detail in dead_letter_rules
            ),
        ),
    )
    return (
        classified.select(
            "*",
            *aliased_columns(
                outcome=f"IF(reason IS NULL, IF({succeeded}, 'done', 'retry'), 'dead')"
            ),
        )
        .select(
            "*",
            *aliased_columns(next_retry=f"IF(outcome = 'retry', {retries} + 1, NULL)"),
        )
        .select("*", *aliased_columns(backoff_ms="shiftleft(1000L, next_retry)"))
        .select(
            "*",
            *aliased_columns(
                due_at="received_at + backoff_ms * INTERVAL 1 MILLISECOND",
                handled="IF(outcome = 'done', run_count, NULL)",
            ),
        )
    )


def dead_letters(outcomes: DataFrame) -> DataFrame:
    """Return the dead-lettered deliveries with the columns needed to inspect and replay them."""
    return outcomes.filter("outcome = 'dead'").select(*DEAD_LETTER_COLUMNS)


def get_final_outcomes(attempts: DataFrame) -> DataFrame:
    """Return the number of ``attempts`` and the last ``outcome`` and ``reason`` per delivery in the worker logs.

    Rejected deliveries are logged by every worker but count as zero attempts.
    """
    last_outcome = "max_by(struct(outcome, reason), greatest(retry_count, 0))"
    totals = attempts.groupBy("delivery_id").agg(
        *aliased_columns(attempts="int(count(survey_year))", last=last_outcome)
    )
    return totals.select("delivery_id", "attempts", "last.*")


def count_requested_rows(
    messages: DataFrame, stored_rows: DataFrame, targets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the stored rows in the tables, periods and routes requested by each accepted delivery.

    ``stored_rows`` has the ``target``, period and route of each row; ``targets`` maps routing keys to tables.
    Traffic requests match routes case-insensitively and ignore ``full_refresh``.
    """

    def scope_key_sql(period: str, route: str) -> str:
        normalised_route = (
            f"IF(routing_key = '{COUNTS_VERIFIED}', upper({route}), {route})"
        )
        return f"named_struct('key', routing_key, 'period', {period}, 'route', {normalised_route})"

    row_period = f"array({', '.join(PERIOD_KEY)})"
    keys_by_table = defaultdict(list)
    for routing_key, tables in targets.items():
        for table in tables:
            keys_by_table[table].append(routing_key)
    rollup_scopes = ", ".join(
        [
            scope_key_sql(row_period, "linkid"),
            scope_key_sql(row_period, "NULL"),
            scope_key_sql("NULL", "NULL"),
        ]
    )
    counts = (
        stored_rows.select(
            *ROUTE_KEY,
            F.explode(
                nested_literal(keys_by_table, "map<string, array<string>>")[
                    F.col("target")
                ]
            ),
        )
        .withColumnRenamed("col", "routing_key")
        .selectExpr(f"explode(array_distinct(array({rollup_scopes}))) AS extent")
        .groupBy("extent")
        .count()
    )
    is_full_refresh = f"full_refresh AND routing_key <> '{COUNTS_VERIFIED}'"
    requested_scope = scope_key_sql(
        f"IF({is_full_refresh}, NULL, {row_period})",
        f"IF({is_full_refresh}, NULL, linkid)",
    )
    scopes = (
        explode_route_requests(messages)
        .select("delivery_id", *aliased_columns(extent=requested_scope))
        .distinct()
    )
    joined = skew_join(scopes, counts, ["extent"], "left", spread_by=["delivery_id"])
    return joined.groupBy("delivery_id").agg(
        *aliased_columns(stored_rows="coalesce(sum(count), 0)")
    )


def find_out_of_order_requests(messages: DataFrame) -> DataFrame:
    """Find roughness and pavement requests received before their route's inventory was verified.

    Their marts may be built on stale staging data. ``inventory_at`` is when the inventory message arrived, if ever.
    """
    columns = ["delivery_id", "linkid", "routing_key", *PERIOD_KEY, "received_at"]
    requests = materialize(explode_route_requests(messages).select(*columns))
    first_verified = (
        requests.filter(f"routing_key = '{INVENTORY_VERIFIED}'")
        .groupBy(*ROUTE_KEY)
        .agg(*aliased_columns(_first="min(received_at)"))
    )
    by_route = first_verified.withColumnRenamed("_first", "_by_route")
    by_period = first_verified.filter("linkid IS NULL").selectExpr(
        *PERIOD_KEY, "_first AS _by_period"
    )

    dependent_requests = requests.filter(
        f"routing_key IN {(ROUGHNESS_VERIFIED, PAVEMENT_VERIFIED)}"
    )
    joined = skew_join(
        dependent_requests, by_route, ROUTE_KEY, "left", spread_by=["delivery_id"]
    )
    joined = skew_join(
        joined,
        by_period,
        PERIOD_KEY,
        "left",
        spread_by=["delivery_id"],
        sized_by=dependent_requests,
    )
    return joined.select(
        *columns, *aliased_columns(inventory_at="least(_by_route, _by_period)")
    ).filter("inventory_at IS NULL OR inventory_at > received_at")


def triage_dead_letters(dead_letter_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add an ``open_requests`` count and a recommended ``action`` to the output of ``dead_letters``.

    A route request is open unless ``outcomes`` has a strictly later successful delivery for the same survey
    and period, covering that route or all routes. Only a full refresh satisfies a full refresh request.
    The action is ``repair`` for a rejected message. Otherwise it is ``superseded`` if no request is open,
    ``duplicate`` if a later dead letter has the same routing key and body, and ``resend`` in all other cases.
    """
    failed = materialize(
        validate_deliveries(
            dead_letter_df.withColumnsRenamed(
                {"reason": "_death", "job_id": "_job"}
            ).drop("detail")
        )
    )
    succeeded = validate_deliveries(
        outcomes.filter("outcome = 'done'").select("routing_key", "received_at", "body")
    )
    survey_key = ["routing_key", *PERIOD_KEY]
    latest_success = materialize(
        explode_route_requests(succeeded)
        .groupBy(*survey_key, "linkid")
        .agg(
            *aliased_columns(
                _done="struct(max(received_at) AS any, max(IF(full_refresh, received_at, NULL)) AS full)"
            )
        )
    )
    requests = explode_route_requests(failed).select(
        "delivery_id", *survey_key, "linkid", "full_refresh", "received_at"
    )
    by_route = latest_success.withColumnRenamed("_done", "_route")
    by_period = latest_success.filter("linkid IS NULL").drop("linkid")
    joined = skew_join(
        requests, by_route, [*survey_key, "linkid"], "left", spread_by=["delivery_id"]
    )
    fulfilled_at = "IF(full_refresh, greatest(_route.full, _done.full), greatest(_route.any, _done.any))"
    open_counts = (
        skew_join(
            joined,
            by_period,
            survey_key,
            "left",
            spread_by=["delivery_id"],
            sized_by=requests,
        )
        .groupBy("delivery_id")
        .agg(
            *aliased_columns(
                open_requests=f"count_if(({fulfilled_at} > received_at) IS NOT TRUE)"
            )
        )
    )
    latest_per_payload = (
        failed.groupBy("routing_key", *aliased_columns(_body="sha2(body, 256)"))
        .agg(
            *aliased_columns(
                delivery_id="max(struct(received_at, delivery_id)).delivery_id"
            )
        )
        .selectExpr("delivery_id", "true AS _is_last")
    )
    action_rules = [
        ("reason IS NOT NULL", "'repair'"),
        ("open_requests = 0", "'superseded'"),
        ("_is_last", "'resend'"),
    ]
    action = case_when(action_rules, "'duplicate'")
    return (
        failed.join(open_counts, "delivery_id", "left")
        .join(latest_per_payload, "delivery_id", "left")
        .select(
            *ENVELOPE_COLUMNS,
            "open_requests",
            *aliased_columns(job_id="_job", reason="_death", action=action),
        )
    )


def _parse_digits_sql(text: str) -> str:
    """Return SQL that casts ``text`` to a double if it contains only digits, and is null otherwise."""
    return rf"IF({text} RLIKE r'\A[0-9]+\z', try_cast({text} AS DOUBLE), NULL)"
