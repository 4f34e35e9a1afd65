"""DuckDB reference queries for ``wearily.plans.feeds``, over views named after the tables."""

_CLOCK = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIME = rf"(19|20|21)\d\d-\d\d-\d\d([ T]{_CLOCK}(\.\d\d\d)?)?"
_NUMBER = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def parse_time_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp, yielding NULL if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{_TIME}') THEN TRY_CAST({expr} AS TIMESTAMP) END"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite double, yielding NULL if it is invalid."""
    number = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    is_valid = f"regexp_full_match({expr}, '{_NUMBER}') AND isfinite({number})"
    return f"CASE WHEN {is_valid} THEN {number} END"


METRIC_NAMES = """
metric_names(feed, metric, is_rate) AS (VALUES
    ('activities-calories', 'calories', true),
    ('activities-distance', 'distance', true),
    ('activities-steps', 'steps', false),
    ('activities-minutesLightlyActive', 'lightly_active_minutes', false),
    ('activities-minutesFairlyActive', 'moderately_active_minutes', false),
    ('activities-minutesVeryActive', 'very_active_minutes', false),
    ('activities-minutesSedentary', 'sedentary_minutes', false))"""

ACTIVITY_PIVOT = """
    max(value_max) FILTER (metric = 'calories') AS calories_max,
    max(value_min) FILTER (metric = 'calories') AS calories_min,
    max(value_mean) FILTER (metric = 'calories') AS calories_mean,
    max(value_max) FILTER (metric = 'distance') AS distance_max,
    max(value_min) FILTER (metric = 'distance') AS distance_min,
    max(value_mean) FILTER (metric = 'distance') AS distance_mean,
    max(value_first) FILTER (metric = 'steps') AS steps,
    max(value_first) FILTER (metric = 'lightly_active_minutes') AS lightly_active_minutes,
    max(value_first) FILTER (metric = 'moderately_active_minutes') AS moderately_active_minutes,
    max(value_first) FILTER (metric = 'very_active_minutes') AS very_active_minutes,
    max(value_first) FILTER (metric = 'sedentary_minutes') AS sedentary_minutes"""

WITH_FEEDS = f"""
WITH RECURSIVE {METRIC_NAMES},
samples AS (
    SELECT *, {parse_time_sql("date_time")} AS ts, {parse_number_sql("reading")} AS value, ts::DATE AS day
    FROM (SELECT DISTINCT * FROM activity_samples) JOIN metric_names USING (feed)),
series_days AS (
    SELECT userid, metric, is_rate, day, count(*) AS n_samples, count(value) AS n_values,
        max(value) AS value_max, min(value) AS value_min, avg(value) AS value_mean,
        sum(value) AS value_sum,
        first(value ORDER BY ts, sample_id) FILTER (value IS NOT NULL) AS value_first,
        first(sample_id ORDER BY ts, sample_id) FILTER (value IS NOT NULL) AS first_id,
        min(received_at) AS first_arrival, max(received_at) AS last_arrival
    FROM samples WHERE day IS NOT NULL GROUP BY ALL),
entries AS (
    SELECT *, ({parse_time_sql("date_time")})::DATE AS day, [sample.bpm FOR sample IN dataset] AS rates
    FROM (SELECT DISTINCT * FROM heart_days) WHERE day IS NOT NULL AND len(dataset) > 0),
heart_samples AS (
    SELECT entry_id, (pos - 1)::INT AS seq, userid, day,
        CASE WHEN regexp_full_match(item.clock, '{_CLOCK}')
            THEN day + TRY_CAST(item.clock AS TIME) END AS ts,
        item.bpm AS bpm
    FROM (SELECT entry_id, userid, day, unnest(dataset) AS item,
        generate_subscripts(dataset, 1) AS pos FROM entries)),
entry_stats AS (
    SELECT userid, day, entry_id, count(*) OVER (PARTITION BY userid, day) AS n_entries,
        list_min(rates)::DOUBLE AS heart_rate_bpm_min,
        list_max(rates)::DOUBLE AS heart_rate_bpm_max,
        list_avg(rates) AS heart_rate_bpm_mean,
        coalesce(e.resting_heart_rate, list_min(rates))::DOUBLE AS resting_heart_rate,
        e.resting_heart_rate IS NULL AS resting_imputed
    FROM entries e),
heart AS (
    FROM entry_stats QUALIFY row_number() OVER (PARTITION BY userid, day ORDER BY entry_id) = 1),
main_logs AS (
    SELECT *, ({parse_time_sql("date_of_sleep")})::DATE AS day
    FROM (SELECT DISTINCT * FROM sleep_logs) WHERE is_main_sleep AND day IS NOT NULL),
sleep AS (
    SELECT userid, day, log_id, count(*) OVER (PARTITION BY userid, day) AS n_main_logs,
        minutes_asleep, efficiency,
        levels.summary.deep.episodes AS levels_summary_deep_episodes,
        levels.summary.deep.minutes AS levels_summary_deep_minutes,
        levels.summary.light.episodes AS levels_summary_light_episodes,
        levels.summary.light.minutes AS levels_summary_light_minutes,
        levels.summary.rem.episodes AS levels_summary_rem_episodes,
        levels.summary.rem.minutes AS levels_summary_rem_minutes,
        levels.summary.wake.episodes AS levels_summary_wake_episodes,
        levels.summary.wake.minutes AS levels_summary_wake_minutes,
        levels.stages AS levels_stages
    FROM main_logs QUALIFY row_number() OVER (PARTITION BY userid, day ORDER BY log_id) = 1),
latest_profiles AS (
    FROM wearer_profiles
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY received_at DESC, profile_id DESC) = 1),
profiles AS (
    SELECT userid, profile_id,
        CASE WHEN regexp_matches(date_of_birth, '^[0-9]{{4}}')
            THEN 2024 - TRY_CAST(date_of_birth[:4] AS INT) END AS age,
        CASE WHEN p.gender IS NULL THEN NULL
            WHEN json_extract_string(TRY_CAST(p.gender AS JSON), '$[0]') = 'FEMALE' THEN 0
            ELSE 1 END AS gender,
        weight, height, weight / nullif(pow(height / 100, 2), 0) AS bmi
    FROM latest_profiles p),
calendars AS (
    SELECT userid, min(day) AS first_day, max(day) AS last_day
    FROM series_days WHERE metric = 'calories' GROUP BY ALL),
daily AS (
    SELECT *
    FROM (SELECT userid, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
        FROM calendars)
    LEFT JOIN (SELECT userid, day, {ACTIVITY_PIVOT} FROM series_days GROUP BY ALL)
        USING (userid, day)
    LEFT JOIN (SELECT userid, day, resting_heart_rate, COLUMNS('^heart_rate_bpm') FROM heart)
        USING (userid, day)
    LEFT JOIN (SELECT userid, day, COLUMNS('minutes|efficiency')::DOUBLE FROM sleep)
        USING (userid, day)
    LEFT JOIN (SELECT * EXCLUDE (profile_id) FROM profiles) USING (userid))"""

TYPED_SAMPLES = f"""{WITH_FEEDS}
SELECT sample_id, userid, metric, ts, value,
    CASE WHEN date_time IS NULL THEN 'no_time'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN reading IS NULL OR lower(reading) = 'nan' THEN 'no_value'
        WHEN value IS NULL THEN 'bad_number'
        ELSE 'none' END AS problem
FROM samples"""

DAILY_RATE_STATS = f"""{WITH_FEEDS}
SELECT userid, metric, day, n_values, value_max, value_min, value_mean
FROM series_days WHERE is_rate"""

DAILY_FIRST_VALUES = f"""{WITH_FEEDS}
SELECT userid, metric, day, value_first AS value, first_id AS sample_id
FROM series_days WHERE NOT is_rate"""

DAILY_SUMS = f"""{WITH_FEEDS}
SELECT userid, metric, day, n_values, value_sum FROM series_days WHERE NOT is_rate"""

DENSE_SERIES = f"""{WITH_FEEDS}
SELECT userid, metric, day, coalesce(n_samples, 0) AS n_samples,
    CASE WHEN is_rate THEN value_mean ELSE value_first END AS value
FROM (SELECT userid, metric,
        unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM series_days GROUP BY userid, metric)
LEFT JOIN series_days USING (userid, metric, day)"""

REFRESHED_RATE_STATS = f"""{WITH_FEEDS}
SELECT userid, metric, day, n_values, value_max, value_min, value_mean,
    CASE WHEN last_arrival < TIMESTAMP '2024-03-15' THEN 'kept'
        WHEN first_arrival >= TIMESTAMP '2024-03-15' THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM series_days WHERE is_rate"""

HEART_SAMPLES = f"{WITH_FEEDS} FROM heart_samples"

DAILY_HEART_STATS = f"{WITH_FEEDS} FROM heart"

RESTING_RATES = f"""{WITH_FEEDS}
SELECT userid, day, entry_id, resting_heart_rate, resting_imputed FROM entry_stats"""

MAIN_SLEEPS = f"{WITH_FEEDS} FROM sleep"

CURRENT_PROFILES = f"{WITH_FEEDS} FROM profiles"

AGES = f"""{WITH_FEEDS}
SELECT userid, date_of_birth, age FROM profiles JOIN latest_profiles USING (userid)"""

GENDER_CODES = f"""{WITH_FEEDS}
SELECT userid, sent.gender AS gender_text, coded.gender,
    CASE WHEN sent.gender IN ('FEMALE', '"FEMALE"') THEN 0 ELSE coded.gender END
        AS gender_with_plain_words
FROM profiles coded JOIN latest_profiles sent USING (userid)"""

BODY_MASS_INDEXES = f"{WITH_FEEDS} SELECT userid, weight, height, bmi FROM profiles"

ALIGNED_DAYS = (
    f"{WITH_FEEDS} SELECT * EXCLUDE (age, gender, weight, height, bmi) FROM daily"
)

PROFILE_DAYS = (
    f"{WITH_FEEDS} SELECT userid, day, age, gender, weight, height, bmi FROM daily"
)

DAILY_FEATURES = f"{WITH_FEEDS} FROM daily"
