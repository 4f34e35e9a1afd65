"""DuckDB SQL equivalents of ``wearily.plans.messages``, run on views named after the tables.

DuckDB's JSON parser accepts trailing commas and NaN and keeps the first of any duplicate keys, so
these queries are only equivalent for message bodies that contain none of those.
"""

from wearily.plans.feeds_sql import (
    ACTIVITY_PIVOT,
    METRIC_NAMES,
    parse_number_sql,
    parse_time_sql,
)
from wearily.plans.scores_sql import scoring_ctes

_KEY = "message_id, user_pos"


def _json_string_sql(json_expr: str, path: str) -> str:
    return f"json_extract_string({json_expr}, '{path}')"


def _is_bad_number_sql(text_expr: str) -> str:
    return f"(lower({text_expr}) <> 'nan' AND ({parse_number_sql(text_expr)}) IS NULL)"


def _unnest_sql(array_expr: str, item_alias: str, pos_alias: str) -> str:
    items = f"json_extract({array_expr}, '$[*]')"
    return f"unnest({items}) AS {item_alias}, (generate_subscripts({items}, 1) - 1)::INT AS {pos_alias}"


def _stage_minutes_sql(stage: str) -> str:
    minutes = parse_number_sql(
        _json_string_sql("item", f"$.levels.summary.{stage}.minutes")
    )
    return f"{minutes} AS levels_summary_{stage}_minutes"


def with_messages(messages: str) -> str:
    """Build CTEs that parse and score ``messages``, a table of message_id, received_at and body."""
    return f"""
WITH RECURSIVE {METRIC_NAMES},
bodies AS (SELECT *, TRY_CAST(body AS JSON) AS document FROM {messages}),
arrays AS (FROM bodies WHERE json_type(document) = 'ARRAY'),
payloads AS MATERIALIZED (
    SELECT *,
        CASE WHEN json_type(payload, '$.userid') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN {_json_string_sql("payload", "$.userid")} END AS userid,
        CASE WHEN json_type(payload, '$.user.dateOfBirth') = 'VARCHAR'
            THEN {_json_string_sql("payload", "$.user.dateOfBirth")} END AS date_of_birth,
        {parse_number_sql(_json_string_sql("payload", "$.user.weight"))} AS weight,
        {parse_number_sql(_json_string_sql("payload", "$.user.height"))} AS height
    FROM (SELECT message_id, received_at, {_unnest_sql("document", "payload", "user_pos")}
        FROM arrays)),
feeds AS MATERIALIZED (
    SELECT {_KEY}, userid, feed, json_extract(payload, '/' || feed) AS content,
        CASE WHEN json_type(content) = 'ARRAY' THEN json_array_length(content)::INT END AS size,
        json_type(payload) = 'OBJECT' AS in_object
    FROM payloads, (SELECT feed FROM metric_names UNION ALL VALUES ('heartrate'), ('sleep'))),
items AS MATERIALIZED (
    SELECT {_KEY}, userid, feed, {_unnest_sql("content", "item", "seq")} FROM feeds WHERE size > 0),
samples AS MATERIALIZED (
    SELECT *, {_json_string_sql("item", "$.dateTime")} AS time_text, {parse_time_sql("time_text")} AS ts,
        ts::DATE AS day, {parse_number_sql(_json_string_sql("item", "$.value"))} AS value
    FROM items JOIN metric_names USING (feed)),
value_fields AS MATERIALIZED (
    SELECT *, json_extract_string(item, '/' || value_key) AS value_text,
        {parse_number_sql("value_text")} AS value
    FROM (SELECT * EXCLUDE (value), unnest(json_keys(item)) AS value_key FROM samples)
    WHERE starts_with(value_key, 'value')),
entries AS MATERIALIZED (
    SELECT {_KEY}, seq, json_extract(item, '/activities-heart') AS summaries,
        json_extract(item, '/activities-heart-intraday/dataset') AS dataset,
        {_json_string_sql("summaries", "$[0].dateTime")} AS time_text, ({parse_time_sql("time_text")})::DATE AS day,
        {_json_string_sql("summaries", "$[0].value.restingHeartRate")} AS resting_text,
        json_exists(summaries, '$[0].value.restingHeartRate') AS resting_sent,
        list_count({_json_string_sql("dataset", "$[*].time")}) > 0 AS has_time,
        {_json_string_sql("dataset", "$[*].value")} AS rate_texts,
        [{parse_number_sql("text")} FOR text IN rate_texts] AS rates,
        json_array_length(dataset) > 0 AS has_samples
    FROM items WHERE feed = 'heartrate'),
logs AS MATERIALIZED (
    SELECT {_KEY}, seq, item, {_json_string_sql("item", "$.dateOfSleep")} AS time_text,
        ({parse_time_sql("time_text")})::DATE AS day,
        json_extract(item, '$.isMainSleep')::VARCHAR = 'true' AS is_main
    FROM items WHERE feed = 'sleep'),
faults(message_id, user_pos, severity) AS (
    SELECT {_KEY}, 1 FROM payloads WHERE userid IS NULL
    UNION ALL SELECT {_KEY}, 2 FROM feeds WHERE size IS NULL OR (feed = 'sleep' AND size = 0)
    UNION ALL SELECT {_KEY}, 2 FROM logs GROUP BY {_KEY}
        HAVING count(time_text) = 0 OR count({_json_string_sql("item", "$.levels")}) = 0
    UNION ALL SELECT {_KEY}, 2 FROM value_fields
        ANTI JOIN (FROM samples WHERE time_text IS NOT NULL) USING ({_KEY}, feed)
        WHERE value_text IS NOT NULL
    UNION ALL SELECT {_KEY}, 2 FROM value_fields WHERE value_text IS NOT NULL GROUP BY {_KEY}, feed
        HAVING count(DISTINCT value_key) = 1 AND min(value_key) <> 'value'
    UNION ALL SELECT {_KEY}, 2 FROM entries
        WHERE json_type(summaries) IS DISTINCT FROM 'ARRAY'
            OR json_type(dataset) IS DISTINCT FROM 'ARRAY'
            OR (json_array_length(summaries) > 0 AND time_text IS NULL)
            OR has_time <> (list_count(rate_texts) > 0)
    UNION ALL SELECT {_KEY}, 3 FROM samples WHERE time_text IS NOT NULL AND ts IS NULL
    UNION ALL SELECT {_KEY}, 3 FROM value_fields WHERE {_is_bad_number_sql("value_text")}
    UNION ALL SELECT {_KEY}, 3 FROM entries
        WHERE day IS NULL OR {_is_bad_number_sql("resting_text")}
            OR list_bool_or([{_is_bad_number_sql("text")} FOR text IN rate_texts])
    UNION ALL SELECT {_KEY}, 3 FROM logs GROUP BY {_KEY}
        HAVING count(time_text) > count(day) OR count({_json_string_sql("item", "$.isMainSleep")}) = 0
    UNION ALL SELECT {_KEY}, 3 FROM payloads
        WHERE NOT coalesce(regexp_matches(date_of_birth, '^[0-9]{{4}}'), false)
            OR {_json_string_sql("payload", "$.user.gender")} IS NULL
            OR weight IS NULL OR coalesce(height, 0) = 0),
verdicts AS MATERIALIZED (
    SELECT {_KEY}, received_at, userid,
        coalesce(['invalid', 'missing_data', 'invalid'][min(severity)], 'accepted') AS verdict
    FROM payloads LEFT JOIN faults USING ({_KEY}) GROUP BY {_KEY}, received_at, userid),
accepted AS (SELECT {_KEY}, received_at, userid FROM verdicts WHERE verdict = 'accepted'),
feed_days AS (
    SELECT {_KEY}, metric, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM samples SEMI JOIN accepted USING ({_KEY}) GROUP BY {_KEY}, metric),
series_days AS (
    SELECT {_KEY}, metric, value_key, day, max(value) AS value_max, min(value) AS value_min,
        avg(value) AS value_mean, first(value ORDER BY ts, seq) AS value_first
    FROM value_fields WHERE value IS NOT NULL GROUP BY ALL),
daily AS (
    SELECT *
    FROM (SELECT {_KEY}, day FROM feed_days WHERE metric = 'calories')
    LEFT JOIN (SELECT {_KEY}, day, {ACTIVITY_PIVOT}
        FROM series_days WHERE value_key = 'value' GROUP BY ALL) USING ({_KEY}, day)
    LEFT JOIN (SELECT {_KEY}, day,
            if(resting_sent, {parse_number_sql("resting_text")}, list_min(rates)) AS resting_heart_rate,
            list_min(rates) AS heart_rate_bpm_min, list_max(rates) AS heart_rate_bpm_max,
            list_avg(rates) AS heart_rate_bpm_mean
        FROM entries WHERE has_samples
        QUALIFY row_number() OVER (PARTITION BY {_KEY}, day ORDER BY seq) = 1) USING ({_KEY}, day)
    LEFT JOIN (SELECT {_KEY}, day,
            {parse_number_sql(_json_string_sql("item", "$.minutesAsleep"))} AS minutes_asleep,
            {parse_number_sql(_json_string_sql("item", "$.efficiency"))} AS efficiency,
            {", ".join(map(_stage_minutes_sql, ("deep", "light", "rem", "wake")))}
        FROM logs WHERE is_main
        QUALIFY row_number() OVER (PARTITION BY {_KEY}, day ORDER BY seq) = 1) USING ({_KEY}, day)
    JOIN (SELECT {_KEY}, 2024 - TRY_CAST(date_of_birth[:4] AS INT) AS age,
            if({_json_string_sql("payload", "$.user.gender[0]")} = 'FEMALE', 0, 1) AS gender,
            weight, height, weight / nullif(pow(height / 100, 2), 0) AS bmi
        FROM payloads) USING ({_KEY})),
{scoring_ctes(_KEY)},
results AS (
    SELECT model_name, {_KEY}, received_at, userid,
        if(verdict = 'accepted', coalesce(s.status, 'insufficient_days'), verdict) AS status, fas,
        CASE s.status WHEN 'ok' THEN day END AS latest_day
    FROM (FROM verdicts, model_configs)
    LEFT JOIN (FROM scored WHERE recency = 1) s USING (model_name, {_KEY})),
neural AS (SELECT * EXCLUDE (model_name) FROM results WHERE model_name = 'neural'),
reply_elements AS (
    SELECT message_id, coalesce(user_pos, -1) AS user_pos, userid, fas,
        CASE WHEN user_pos IS NOT NULL THEN coalesce(latest_day || ' 00:00:00', 'nan') END
            AS reply_timestamp
    FROM arrays LEFT JOIN neural USING (message_id))"""


WITH_MESSAGES = with_messages("topic_messages")
WITH_FILES = with_messages(
    "(SELECT file_name AS message_id, NULL::TIMESTAMP AS received_at, body FROM message_files)"
)

PAYLOAD_SIZES = f"""{WITH_MESSAGES}
SELECT {_KEY}, p.userid, date_of_birth, weight, height,
    coalesce(sum(size) FILTER (feed LIKE 'activities-%'), 0)::INT AS n_activity_samples,
    max(size) FILTER (feed = 'heartrate') AS n_heart_entries,
    max(size) FILTER (feed = 'sleep') AS n_sleep_logs
FROM payloads p JOIN feeds USING ({_KEY}) GROUP BY ALL"""

MALFORMED_MESSAGES = rf"""{WITH_MESSAGES}
SELECT message_id, received_at,
    CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN json_valid(body) THEN 'not_array' ELSE 'malformed' END AS reason,
    coalesce(strlen(body), 0) AS n_bytes, body
FROM bodies ANTI JOIN arrays USING (message_id)"""

PAYLOAD_STATUSES = (
    f"{WITH_MESSAGES} SELECT {_KEY}, userid, verdict AS status FROM verdicts"
)

ACTIVITY_SERIES = (
    f"{WITH_MESSAGES} SELECT {_KEY}, metric, seq, userid, ts, value FROM samples"
)

MULTI_VALUE_FEATURES = f"""{WITH_MESSAGES},
series AS (
    FROM (SELECT DISTINCT {_KEY}, metric, is_rate, value_key FROM value_fields)
    QUALIFY count(*) OVER (PARTITION BY {_KEY}, metric) > 1)
SELECT {_KEY}, value_key, metric || '_' || split(value_key, '.')[-1] || suffix AS feature, day,
    CASE suffix WHEN '_max' THEN value_max WHEN '_min' THEN value_min
        WHEN '_mean' THEN value_mean ELSE value_first END AS value
FROM series JOIN feed_days USING ({_KEY}, metric)
JOIN (VALUES (true, '_max'), (true, '_min'), (true, '_mean'), (false, '')) suffixes(is_rate, suffix)
    USING (is_rate)
LEFT JOIN series_days USING ({_KEY}, metric, value_key, day)"""

_KIND = """CASE coalesce(json_type(node), 'NULL') WHEN 'VARCHAR' THEN 'string'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'NULL' THEN 'null' ELSE 'number' END"""

SLEEP_LEVEL_LEAVES = f"""{WITH_MESSAGES},
nodes({_KEY}, log_pos, day, path, node) AS (
    SELECT {_KEY}, seq, day, 'levels', json_extract(item, '$.levels')
    FROM logs SEMI JOIN accepted USING ({_KEY})
    WHERE is_main AND day IS NOT NULL AND json_type(item, '$.levels') = 'OBJECT'
    UNION ALL
    SELECT {_KEY}, log_pos, day, path || '.' || unnest(json_keys(node)),
        unnest(json_extract(node, '$.*'))
    FROM nodes WHERE json_type(node) = 'OBJECT')
SELECT {_KEY}, log_pos, day, path, {_KIND} AS kind,
    CASE kind WHEN 'number' THEN TRY_CAST(node AS DOUBLE) END AS number_value,
    CASE WHEN kind IN ('string', 'boolean') THEN {_json_string_sql("node", "$")} END AS text_value,
    CASE kind WHEN 'array' THEN json_array_length(node)::INT END AS n_items,
    CASE kind WHEN 'array' THEN node::VARCHAR END AS json_value
FROM nodes WHERE kind <> 'object'"""

JSON_FIELD_PROFILE = f"""{WITH_MESSAGES},
nodes({_KEY}, received_at, path, node) AS (
    SELECT {_KEY}, received_at, unnest(json_keys(payload)), unnest(json_extract(payload, '$.*'))
    FROM payloads WHERE json_type(payload) = 'OBJECT'
    UNION ALL
    SELECT {_KEY}, received_at, path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT path, {_KIND} AS kind, count(*) AS n_values, count(DISTINCT ({_KEY})) AS n_payloads,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM nodes GROUP BY ALL"""

PAYLOAD_DAYS = f"""{WITH_MESSAGES}
SELECT * EXCLUDE (received_at) FROM accepted JOIN daily USING ({_KEY})"""

LATEST_DAY_ROWS = f"""{WITH_MESSAGES}
SELECT userid, day, * EXCLUDE (userid, day, received_at) FROM accepted JOIN daily USING ({_KEY})
QUALIFY row_number() OVER (
    PARTITION BY userid, day ORDER BY received_at DESC, message_id DESC, user_pos DESC) = 1"""

REVISED_TOTALS = f"""{WITH_MESSAGES}
SELECT userid, day, metric, count(*) AS n_reports, count(DISTINCT value) AS n_distinct,
    first(value ORDER BY received_at, {_KEY}) AS first_reported,
    last(value ORDER BY received_at, {_KEY}) AS last_reported
FROM (UNPIVOT (FROM accepted JOIN daily USING ({_KEY}))
    ON steps, lightly_active_minutes, moderately_active_minutes, very_active_minutes,
        sedentary_minutes INTO NAME metric VALUE value)
GROUP BY ALL HAVING n_distinct > 1"""

NEURAL_RESULTS = f"{WITH_MESSAGES} SELECT * EXCLUDE (received_at) FROM neural"

CLASSICAL_RESULTS = f"""{WITH_MESSAGES}
SELECT * EXCLUDE (received_at) FROM results
WHERE model_name IN (SELECT model_name FROM model_configs WHERE NOT deep_learning)"""

PAYLOAD_ISSUES = f"""{WITH_MESSAGES},
day_issues({_KEY}, issue, day) AS (
    SELECT {_KEY}, 'resting_imputed', day FROM entries WHERE has_samples AND NOT resting_sent
    UNION ALL SELECT {_KEY}, 'duplicate_heart_day', day FROM entries WHERE has_samples
        GROUP BY {_KEY}, day HAVING count(day) > 1
    UNION ALL SELECT {_KEY}, 'duplicate_main_sleep', day FROM logs WHERE is_main
        GROUP BY {_KEY}, day HAVING count(day) > 1)
SELECT {_KEY}, userid, issue, day::VARCHAR AS subject FROM day_issues JOIN accepted USING ({_KEY})
UNION SELECT {_KEY}, userid, 'missing_feed', feed FROM feeds WHERE in_object AND size IS NULL
UNION SELECT {_KEY}, userid, 'no_series_time', feed
    FROM feeds ANTI JOIN (FROM samples WHERE time_text IS NOT NULL) USING ({_KEY}, feed)
    WHERE size IS NOT NULL AND feed LIKE 'activities-%'
UNION SELECT {_KEY}, userid, 'no_sleep_date', feed
    FROM feeds ANTI JOIN (FROM logs WHERE time_text IS NOT NULL) USING ({_KEY})
    WHERE size IS NOT NULL AND feed = 'sleep'
UNION SELECT {_KEY}, userid, 'skipped', status FROM neural WHERE status <> 'ok'"""

REJECTION_STREAKS = f"""{WITH_MESSAGES},
ordered AS (
    SELECT *, max(received_at) FILTER (status = 'ok') OVER (PARTITION BY userid) AS last_ok_at,
        count(*) FILTER (status = 'ok') OVER (
            PARTITION BY userid ORDER BY received_at DESC, message_id DESC, user_pos DESC) AS n_ok
    FROM neural WHERE userid IS NOT NULL)
SELECT userid, count(*) AS n_rejected, min(received_at) AS rejected_since,
    last(status ORDER BY received_at, {_KEY}) AS last_status, last_ok_at
FROM ordered WHERE n_ok = 0 GROUP BY ALL HAVING n_rejected > 1"""

LISTED_FEATURE_RESULTS = f"""{WITH_MESSAGES},
candidates(feature) AS (
    VALUES ('minutesAsleep'), ('timeInBed'), ('levels.summary.deep.count'),
        ('levels.summary.restless.minutes'), ('distance_km_mean'),
        ('moderately_active_minutes_tracker')),
named_keys AS (
    SELECT {_KEY}, metric, is_rate, value_key,
        metric || '_' || split(value_key, '.')[-1] || if(is_rate, '_mean', '') AS feature,
        min([seq, list_position(json_keys(item), value_key)]) AS first_seen
    FROM value_fields GROUP BY {_KEY}, metric, is_rate, value_key
    QUALIFY count(*) OVER (PARTITION BY {_KEY}, metric) > 1
        AND first_seen = max(first_seen) OVER (PARTITION BY {_KEY}, feature)),
listed AS (
    SELECT feature, {_KEY}, day, {parse_number_sql("json_extract_string(item, '$.' || feature)")} AS value
    FROM candidates, (FROM logs WHERE is_main
        QUALIFY row_number() OVER (PARTITION BY {_KEY}, day ORDER BY seq) = 1)
    UNION ALL
    SELECT feature, {_KEY}, day, if(is_rate, value_mean, value_first)
    FROM named_keys JOIN series_days USING ({_KEY}, metric, value_key)),
histories AS (
    SELECT feature, {_KEY}, count(*) AS n_days, list(day ORDER BY day)[-3:] AS days,
        flatten(list([value, steps, bmi] ORDER BY day)[-3:]) AS inputs
    FROM listed JOIN daily USING ({_KEY}, day) SEMI JOIN accepted USING ({_KEY})
    WHERE value + steps + bmi IS NOT NULL GROUP BY feature, {_KEY}),
linear AS (
    SELECT weights, bias, list(scale_mul ORDER BY feature_pos) AS factors,
        list(scale_add ORDER BY feature_pos) AS shifts
    FROM model_units JOIN model_features USING (model_name)
    WHERE model_name = 'linear' GROUP BY ALL)
SELECT feature, {_KEY}, userid,
    CASE verdict WHEN 'accepted' THEN coalesce(n_days, 0)::INT END AS n_complete,
    CASE WHEN verdict <> 'accepted' THEN verdict WHEN n_complete < 3 THEN 'insufficient_days'
        WHEN days[3] - days[1] > 10 THEN 'stale_window' ELSE 'ok' END AS status,
    CASE status WHEN 'ok' THEN bias + list_sum([weights[i + 1]
        * (inputs[i + 1] * factors[i % 3 + 1] + shifts[i % 3 + 1]) FOR i IN range(9)]) END AS fas,
    CASE status WHEN 'ok' THEN days[3] END AS latest_day
FROM (FROM verdicts, candidates, linear) LEFT JOIN histories USING (feature, {_KEY})"""

ERASURE_COUNTS = f"""
WITH records(table_name, userid, received_at) AS (
    FROM ({WITH_MESSAGES} SELECT 'topic_messages', userid, received_at FROM payloads)
    UNION ALL FROM ({WITH_FILES} SELECT 'message_files', userid, received_at FROM payloads)
    UNION ALL SELECT 'activity_samples', userid, received_at FROM activity_samples
    UNION ALL SELECT 'heart_days', userid, received_at FROM heart_days
    UNION ALL SELECT 'sleep_logs', userid, received_at FROM sleep_logs
    UNION ALL SELECT 'wearer_profiles', userid, received_at FROM wearer_profiles
    UNION ALL SELECT 'fatigue_surveys', userid, NULL FROM fatigue_surveys)
SELECT table_name, userid, max(max(received_at)) OVER (PARTITION BY userid) AS last_contact,
    count(*) AS n_before, if(last_contact < TIMESTAMP '2024-03-25', 0, n_before) AS n_after
FROM records WHERE userid IS NOT NULL GROUP BY table_name, userid"""
