"""Independent DuckDB SQL over the raw tables that defines the expected results of the customer queries."""

_ATTRIBUTES = "first_name, last_name, email, city, signup_date, is_active, updated_at"
_SNAPSHOT_TEMPLATE = """(SELECT DISTINCT customer_id, {} FROM customer_snapshots
    WHERE snapshot_date = (SELECT {}(snapshot_date) FROM customer_snapshots))"""
_EARLIEST_SNAPSHOT = _SNAPSHOT_TEMPLATE.format(_ATTRIBUTES, "min")
_LATEST_SNAPSHOT = _SNAPSHOT_TEMPLATE.format(_ATTRIBUTES, "max")
_EVENTS = """(SELECT DISTINCT * FROM customer_change_log
    WHERE change_action = 'INSERT' OR change_action = 'DELETE' AND NOT is_update)"""


def _build_diff_sql(old: str, new: str) -> str:
    return f"""
    SELECT customer_id, change_action, count(*) OVER (PARTITION BY customer_id) = 2 AS is_update, {_ATTRIBUTES}
    FROM (SELECT *, 'DELETE' AS change_action FROM (FROM {old} EXCEPT FROM {new})
          UNION ALL SELECT *, 'INSERT' FROM (FROM {new} EXCEPT FROM {old}))"""


def _build_boundary_image_sql(direction: str, action: str) -> str:
    return f"""(SELECT customer_id, {_ATTRIBUTES}
    FROM (SELECT DISTINCT ON (customer_id) * FROM customer_change_log WHERE change_action IN ('INSERT', 'DELETE')
          ORDER BY commit_seq {direction}, change_action {direction})
    WHERE change_action = '{action}')"""


def _state(condition: str) -> str:
    return f"""(
    WITH decisive AS (SELECT DISTINCT ON (customer_id) * FROM {_EVENTS} WHERE {condition}
                      ORDER BY commit_seq DESC, change_action DESC)
    SELECT customer_id, {_ATTRIBUTES} FROM decisive WHERE change_action = 'INSERT'
    UNION ALL SELECT * FROM {_LATEST_SNAPSHOT} ANTI JOIN decisive USING (customer_id))"""


CUSTOMERS_AFTER_APPEND = f"""
SELECT * FROM {_EARLIEST_SNAPSHOT}
UNION ALL
SELECT * REPLACE (true AS is_active, TIMESTAMP '2026-03-01' AS updated_at)
FROM {_LATEST_SNAPSHOT} ANTI JOIN {_EARLIEST_SNAPSHOT} USING (customer_id)
"""

CUSTOMERS_AFTER_CLEANUP = f"""
SELECT * REPLACE (lower(email) AS email, regexp_replace(city, '^ +| +$', '', 'g') AS city,
    CASE WHEN email <> lower(email) OR city LIKE ' %' OR city LIKE '% ' THEN TIMESTAMP '2026-03-01' ELSE updated_at END
        AS updated_at)
FROM {_LATEST_SNAPSHOT} WHERE is_active IS NOT false
"""

CHANGES_BETWEEN_SNAPSHOTS = _build_diff_sql(_EARLIEST_SNAPSHOT, _LATEST_SNAPSHOT)

NET_CHANGES = _build_diff_sql(
    _build_boundary_image_sql("ASC", "DELETE"),
    _build_boundary_image_sql("DESC", "INSERT"),
)

CUSTOMERS_AFTER_MERGE = f"""
WITH net AS ({NET_CHANGES}), target AS {_EARLIEST_SNAPSHOT}, images AS (FROM net WHERE change_action = 'INSERT')
SELECT *, 'untouched' AS effect FROM target ANTI JOIN net USING (customer_id)
UNION ALL SELECT *, 'insert_ignored' FROM target SEMI JOIN (FROM images WHERE NOT is_update) USING (customer_id)
UNION ALL SELECT customer_id, {_ATTRIBUTES}, 'updated' FROM images SEMI JOIN target USING (customer_id) WHERE is_update
UNION ALL SELECT customer_id, {_ATTRIBUTES}, 'inserted' FROM images ANTI JOIN target USING (customer_id)
"""

REPLICA = f"SELECT * FROM {_state('true')}"

CUSTOMERS_AT_TWO_TIMES = f"""
SELECT 'fixed' AS as_of, * FROM {_state("commit_ts <= TIMESTAMP '2026-03-16'")}
UNION ALL
SELECT 'offset', * FROM {_state("commit_ts + INTERVAL 150 SECOND <= (SELECT max(commit_ts) FROM customer_change_log)")}
"""

CUSTOMER_VERSIONS = f"""
SELECT customer_id, count(*) FILTER (change_action = 'INSERT') OVER timeline::INT AS version_no, {_ATTRIBUTES},
    commit_ts AS valid_from, lead(commit_ts) OVER timeline AS valid_to,
    CASE lead(change_action) OVER timeline WHEN 'INSERT' THEN 'update' WHEN 'DELETE' THEN 'delete' END AS closed_by
FROM (FROM {_EVENTS} UNION ALL BY NAME SELECT *, 'INSERT' AS change_action FROM {_LATEST_SNAPSHOT})
WINDOW timeline AS (PARTITION BY customer_id ORDER BY commit_seq NULLS FIRST, change_action)
QUALIFY change_action = 'INSERT'
"""

CUSTOMER_DIMENSION = """
SELECT customer_id, row_number() OVER (ORDER BY added_on, customer_id) AS customer_sk,
    first_name, last_name, email, city, added_on
FROM (SELECT DISTINCT ON (customer_id) *, min(snapshot_date) OVER (PARTITION BY customer_id) AS added_on
      FROM customer_snapshots WHERE customer_id <> -1 ORDER BY snapshot_date DESC)
UNION ALL VALUES (-1, -1, 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL::DATE)
"""

COLUMN_RULE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{rule}' AS rule, count(*) AS rows_checked,
    count(*) FILTER ({violation_condition}) AS violations FROM customer_change_log"""
    for column, rule, violation_condition in [
        *(
            (column, "not_null", f"{column} IS NULL")
            for column in ("customer_id", "first_name", "last_name")
        ),
        *(
            (column, "max_length_100", f"length({column}) > 100")
            for column in ("first_name", "last_name", "city")
        ),
        ("email", "max_length_255", "length(email) > 255"),
    ]
)
