"""DuckDB SQL equivalents of ``wearily.plans.streams``, run on views named after the tables."""

from wearily.plans.feeds_sql import WITH_FEEDS, parse_number_sql
from wearily.plans.messages_sql import WITH_MESSAGES

RELAYED_MESSAGES = "SELECT message_id, received_at, body FROM topic_messages"

REPLY_ELEMENTS = f"{WITH_MESSAGES} FROM reply_elements"

ROLLOVER_RESULTS = f"""{WITH_MESSAGES}
SELECT message_id, user_pos, model_name, userid, status, fas, latest_day
FROM results WHERE model_name = if(received_at < TIMESTAMP '2024-03-15', 'linear', 'neural')"""

ARCHIVE_DIGESTS = """
SELECT message_id, received_at::DATE AS received_day, strlen(body) AS n_bytes,
    sha256(body) AS body_sha256
FROM topic_messages"""

LATEST_SCORES = f"""{WITH_MESSAGES}
FROM (SELECT userid, count(*) AS n_payloads,
        last(status ORDER BY received_at, message_id, user_pos) AS last_status
    FROM neural WHERE userid IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT userid, fas, latest_day, message_id FROM neural WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY userid
        ORDER BY latest_day DESC, received_at DESC, message_id DESC, user_pos DESC) = 1)
    USING (userid)"""

DAILY_OUTCOME_COUNTS = f"""{WITH_MESSAGES}
SELECT b.received_at::DATE AS received_day,
    coalesce(status, if(json_type(document) = 'ARRAY', 'empty_array', 'no_array')) AS outcome,
    count(DISTINCT message_id) AS n_messages, count(user_pos) AS n_payloads
FROM bodies b LEFT JOIN neural USING (message_id) GROUP BY ALL"""

DAILY_ACTIVITY = f"""{WITH_FEEDS}
SELECT userid, metric, day, n_values, value_max, value_min, value_mean, value_first
FROM series_days"""

HEART_AND_SLEEP = f"""{WITH_FEEDS}
SELECT userid, day, entry_id, resting_heart_rate, heart_rate_bpm_mean, log_id, minutes_asleep,
    levels_summary_deep_minutes
FROM heart FULL JOIN sleep USING (userid, day)"""

INACTIVITY_GAPS = """
SELECT userid, received_at AS silent_since,
    lead(received_at) OVER (PARTITION BY userid ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT userid, received_at FROM activity_samples)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 72 HOUR"""

HANDOVER_OUTCOMES = f"""{WITH_MESSAGES},
placed AS (
    SELECT message_id, ((message_id % 3 + 3) % 3)::INT AS partition_no,
        received_at < [TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-15'][partition_no + 1] AS is_old,
        coalesce(message_id <= max(message_id) FILTER (is_old) OVER (PARTITION BY partition_no),
            false) AS is_handled
    FROM topic_messages)
SELECT p.message_id, partition_no,
    CASE WHEN is_handled THEN 'handled_before' WHEN count(user_pos) > 0 THEN 'answered'
        ELSE 'set_aside' END AS outcome,
    least(count(user_pos), 1)::INT AS n_replies,
    (count(*) FILTER (user_pos >= 0))::INT AS n_results, avg(fas) AS fas_mean
FROM placed p LEFT JOIN reply_elements r ON r.message_id = p.message_id AND NOT is_handled
GROUP BY p.message_id, partition_no, is_handled"""

LANDED_TOTALS = f"""{WITH_MESSAGES},
records(message_id, user_pos, feed, day, value) AS (
    SELECT message_id, user_pos, feed, day, value FROM samples
    UNION ALL SELECT message_id, user_pos, 'heartrate', day,
        list_sum([rate FOR rate IN rates IF rate = TRY_CAST(rate AS INT)]) FROM entries
    UNION ALL SELECT message_id, user_pos, 'sleep', day,
        CASE WHEN asleep = TRY_CAST(asleep AS INT) THEN asleep END
        FROM (SELECT *, {parse_number_sql("(item ->> 'minutesAsleep')")} AS asleep FROM logs)
    UNION ALL SELECT message_id, user_pos, 'user', received_at::DATE, weight FROM payloads)
SELECT userid, feed, day, count(*) AS n_records, received_at, sum(value) AS value_sum
FROM records JOIN accepted USING (message_id, user_pos) WHERE day IS NOT NULL
GROUP BY userid, feed, day, received_at, message_id, user_pos
QUALIFY row_number() OVER (PARTITION BY userid, feed, day
    ORDER BY received_at DESC, message_id DESC, user_pos DESC) = 1"""
