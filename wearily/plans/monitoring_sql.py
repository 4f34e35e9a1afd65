"""DuckDB SQL equivalents of the exact queries in ``wearily.plans.monitoring``, plus reference
values for validating its approximate queries."""

from wearily.catalog import DEFAULT_OPTIONS
from wearily.plans.feeds_sql import DAILY_FEATURES, WITH_FEEDS
from wearily.plans.messages_sql import LATEST_DAY_ROWS
from wearily.plans.scores_sql import WITH_SCORES

_AGE_BAND = "coalesce((floor(age / 10) * 10)::INT::VARCHAR, 'unknown')"

WEAR_GAPS = f"""{WITH_FEEDS},
worn AS (
    SELECT userid, day, day - (row_number() OVER (PARTITION BY userid ORDER BY day))::INT AS run
    FROM series_days WHERE metric = 'calories' AND n_values > 0),
runs AS (
    SELECT userid, min(day) AS run_start, count(*)::INT AS worn_days_after,
        lag(max(day)) OVER (PARTITION BY userid ORDER BY run) + 1 AS gap_start
    FROM worn GROUP BY userid, run)
SELECT userid, gap_start, run_start - 1 AS gap_end, (run_start - gap_start)::INT AS gap_days,
    worn_days_after
FROM runs WHERE gap_start IS NOT NULL"""

DAYS_OUTSIDE_CALENDAR = f"""{WITH_FEEDS},
source_days AS (
    SELECT userid, metric AS source, day FROM series_days WHERE metric <> 'calories'
    UNION ALL SELECT userid, 'heartrate', day FROM heart
    UNION ALL SELECT userid, 'sleep', day FROM sleep)
SELECT userid, source, count(*) AS n_days, count(lost) AS n_lost, min(lost) AS first_lost,
    max(lost) AS last_lost
FROM (SELECT *, if(day BETWEEN first_day AND last_day, NULL, day) AS lost
    FROM source_days LEFT JOIN calendars USING (userid))
GROUP BY ALL HAVING n_lost > 0"""

MISSING_FEATURES = f"""{WITH_SCORES},
grid AS (
    SELECT model_name, feature, userid, day, value IS NULL AS missing,
        count(*) FILTER (value IS NULL) OVER (PARTITION BY model_name, userid, day) AS n_nulls,
        count(value) OVER (PARTITION BY model_name, feature, userid) = 0 AS never
    FROM (SELECT model_name, feature, userid, day FROM model_features, daily)
    LEFT JOIN cells USING (model_name, feature, userid, day))
SELECT model_name, feature, count(day) AS n_days, count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (missing AND n_nulls = 1) AS n_sole_blocker,
    count(DISTINCT userid) FILTER (never) AS n_users_never
FROM model_features LEFT JOIN grid USING (model_name, feature) GROUP BY ALL"""

WINDOW_SWEEP = f"""{WITH_SCORES},
histories AS (
    FROM wearers LEFT JOIN (
        SELECT userid, list(day ORDER BY day DESC) AS days
        FROM complete WHERE model_name = 'neural' GROUP BY ALL) USING (userid))
SELECT window_size, max_data_staleness,
    count(*) FILTER (days[1] - days[window_size] <= max_data_staleness) AS n_ok,
    count(*) FILTER (days[1] - days[window_size] > max_data_staleness) AS n_stale,
    count(userid) FILTER (days[window_size] IS NULL) AS n_insufficient
FROM (FROM unnest([3, 5, 7, 10, 14]) sizes(window_size),
    unnest([7, 10, 14, 21]) limits(max_data_staleness))
LEFT JOIN histories ON true GROUP BY ALL"""

MODEL_AGREEMENT = f"""{WITH_SCORES},
pairs AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.fas AS fas_a, b.fas AS fas_b,
        a.fas IS NOT NULL AND b.fas IS NOT NULL AS shared
    FROM outcomes a JOIN outcomes b ON a.userid = b.userid AND a.model_name < b.model_name)
SELECT model_a, model_b, count(*) FILTER (shared) AS n_both,
    count(fas_a) - n_both AS n_only_a, count(fas_b) - n_both AS n_only_b,
    avg(fas_a) FILTER (shared) AS mean_a, avg(fas_b) FILTER (shared) AS mean_b,
    avg(abs(fas_a - fas_b)) AS mean_abs_diff,
    nullif(corr(fas_a, fas_b), 'nan'::DOUBLE) AS correlation
FROM (SELECT a.model_name AS model_a, b.model_name AS model_b
    FROM model_configs a JOIN model_configs b ON a.model_name < b.model_name)
LEFT JOIN pairs USING (model_a, model_b) GROUP BY model_a, model_b"""

COHORT_SUMMARY = f"""{WITH_SCORES},
members AS (
    SELECT {_AGE_BAND} AS band, coalesce(gender::VARCHAR, 'unknown') AS code, fas
    FROM outcomes LEFT JOIN profiles USING (userid) WHERE model_name = 'neural')
SELECT coalesce(band, 'all') AS age_band, coalesce(code, 'all') AS gender, count(*) AS n_users,
    count(fas) AS n_scored, avg(fas) AS fas_mean, median(fas) AS fas_median
FROM members GROUP BY CUBE (band, code) HAVING n_users > 0"""

WEEKLY_TREND = f"""{WITH_SCORES},
weeks AS (
    SELECT userid, date_trunc('week', day)::DATE AS week_start, count(*) AS n_scores,
        avg(fas) AS fas_mean, max(fas) AS fas_max
    FROM scored WHERE model_name = 'neural' AND status = 'ok' GROUP BY ALL)
SELECT this.*, earlier.fas_mean AS previous_mean
FROM weeks this LEFT JOIN weeks earlier
    ON earlier.userid = this.userid AND earlier.week_start = this.week_start - 7"""

HIGH_SCORE_STREAKS = f"""{WITH_SCORES},
scored_days AS (SELECT userid, day, fas FROM scored WHERE model_name = 'neural' AND status = 'ok'),
high AS (
    SELECT *, day - (row_number() OVER (PARTITION BY userid ORDER BY day))::INT AS run
    FROM scored_days WHERE fas >= 22),
spells AS (
    SELECT userid, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days,
        avg(fas) AS fas_mean, max(fas) AS fas_max
    FROM high GROUP BY userid, run HAVING n_days >= 3)
SELECT spells.*, CASE WHEN min(day) = last_day + 1 THEN 'recovered'
    WHEN count(day) > 0 THEN 'interrupted' ELSE 'open' END AS ending
FROM spells LEFT JOIN scored_days later ON later.userid = spells.userid AND day > last_day
GROUP BY spells.userid, first_day, last_day, n_days, fas_mean, fas_max"""


def _unpivot_features_sql(daily_sql: str, value_alias: str) -> str:
    feature_cols = "COLUMNS(* EXCLUDE (userid, day))"
    cast_sql = f"SELECT userid, day, {feature_cols}::DOUBLE FROM ({daily_sql})"
    return f"(UNPIVOT ({cast_sql}) ON {feature_cols} INTO NAME feature VALUE {value_alias})"


DELIVERY_AGREEMENT = f"""
WITH pairs AS (
    SELECT *, sent + landed IS NOT NULL AS in_both,
        CASE WHEN abs(sent - landed) > 1e-6 THEN abs(sent - landed) END AS distance
    FROM {_unpivot_features_sql(LATEST_DAY_ROWS, "sent")}
    FULL JOIN {_unpivot_features_sql(DAILY_FEATURES, "landed")} USING (userid, day, feature))
SELECT feature, count(*) FILTER (in_both) AS n_both, count(sent) - n_both AS n_only_messages,
    count(landed) - n_both AS n_only_feeds, count(distance) AS n_differ,
    avg(sent) FILTER (in_both) AS mean_messages, avg(landed) FILTER (in_both) AS mean_feeds,
    avg(distance) AS mean_abs_diff, max(distance) AS max_abs_diff
FROM (SELECT unnest({[feature.name for feature in DEFAULT_OPTIONS.features()]}) AS feature)
LEFT JOIN pairs USING (feature) GROUP BY feature"""

NEURAL_FEATURE_VALUES = f"""{WITH_SCORES}
SELECT userid, day, feature, feature_pos, value, scaled_value
FROM cells SEMI JOIN complete USING (model_name, userid, day) WHERE model_name = 'neural'"""

WEEKLY_DRIFT = f"""
SELECT date_trunc('week', day)::DATE AS week_start, feature, count(*) AS n_days,
    avg(scaled_value) AS scaled_mean, sqrt(avg(scaled_value * scaled_value)) AS scaled_rms,
    count(*) FILTER (abs(scaled_value) > 3) AS n_outside
FROM ({NEURAL_FEATURE_VALUES}) GROUP BY ALL"""

EXACT_ACTIVE_WEARERS = f"""{WITH_FEEDS},
active AS (SELECT metric, day, userid FROM series_days WHERE n_values > 0)
SELECT d.metric, d.day, count(*) FILTER (a.day = d.day) AS wearers,
    count(DISTINCT userid) AS wearers_10d
FROM (SELECT DISTINCT metric, day FROM active) d
JOIN active a ON a.metric = d.metric AND a.day BETWEEN d.day - 9 AND d.day GROUP BY ALL"""

ALL_ARRIVAL_DELAYS = f"""{WITH_FEEDS}
SELECT metric, date_trunc('week', received_at)::DATE AS week_start,
    list(floor((epoch_us(received_at) - epoch_us(ts)) / 1e6)::BIGINT) AS delays
FROM samples WHERE ts IS NOT NULL GROUP BY ALL"""

ALL_HEART_RATES = f"""{WITH_FEEDS}
SELECT {_AGE_BAND} AS age_band, hour(ts) AS hour_of_day, list(bpm) AS rates
FROM heart_samples LEFT JOIN profiles USING (userid)
WHERE ts IS NOT NULL AND bpm IS NOT NULL GROUP BY ALL"""
