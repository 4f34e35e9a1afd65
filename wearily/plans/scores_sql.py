"""DuckDB SQL equivalents of ``wearily.plans.scores``, run on views named after the tables."""

from wearily.plans.feeds_sql import WITH_FEEDS

_FEED_TABLES = ("activity_samples", "heart_days", "sleep_logs", "wearer_profiles")


def scoring_ctes(key: str) -> str:
    """Build the CTEs that score every window of a ``daily`` table keyed by ``key`` and day."""
    return f"""
cells AS (
    SELECT *, value * scale_mul + scale_add AS scaled_value
    FROM (UNPIVOT (SELECT {key}, day, COLUMNS(* EXCLUDE ({key}, day))::DOUBLE FROM daily)
        ON COLUMNS(* EXCLUDE ({key}, day)) INTO NAME feature VALUE value)
    JOIN model_features USING (feature)),
complete AS (
    SELECT model_name, {key}, day, list(value ORDER BY feature_pos) AS features,
        list(scaled_value ORDER BY feature_pos) AS scaled
    FROM cells
    JOIN (SELECT model_name, count(*) AS width FROM model_features GROUP BY ALL) USING (model_name)
    GROUP BY model_name, {key}, day, width HAVING count(*) = width),
so_far AS (
    SELECT *, (count(*) OVER whole - row_number() OVER in_order + 1)::INT AS recency,
        greatest(row_number() OVER in_order - window_size, 0) + 1 AS start,
        list(day) OVER in_order AS all_days, list(scaled) OVER in_order AS all_scaled
    FROM complete JOIN model_configs USING (model_name)
    WINDOW whole AS (PARTITION BY model_name, {key}), in_order AS (whole ORDER BY day)),
windows AS MATERIALIZED (
    SELECT row_number() OVER () AS window_id, model_name, {key}, day, recency,
        len(all_days[start:])::INT AS n_days, all_days[start] AS oldest_day,
        flatten(all_scaled[start:]) AS vector,
        CASE WHEN n_days < window_size THEN 'insufficient_days'
            WHEN day - oldest_day > max_data_staleness THEN 'stale_window'
            ELSE 'ok' END AS status
    FROM so_far),
{network_cte("layers", "(FROM windows WHERE status = 'ok')", "window_id")},
descents(window_id, model_name, tree_no, node_no) AS (
    SELECT window_id, model_name, tree_no, node_no
    FROM windows JOIN model_nodes USING (model_name) WHERE status = 'ok' AND node_no = 0
    UNION ALL
    SELECT window_id, model_name, tree_no,
        CASE WHEN vector[input_pos + 1] <= threshold THEN left_node ELSE right_node END
    FROM descents JOIN model_nodes USING (model_name, tree_no, node_no)
    JOIN windows USING (window_id, model_name) WHERE leaf_value IS NULL),
outputs AS (
    SELECT window_id, arg_max(units[1], layer_no) AS fas, NULL::DOUBLE AS tree_min,
        NULL::DOUBLE AS tree_max
    FROM layers WHERE layer_no > 0 GROUP BY window_id
    UNION ALL
    SELECT window_id, avg(leaf_value), min(leaf_value), max(leaf_value)
    FROM descents JOIN model_nodes USING (model_name, tree_no, node_no) GROUP BY window_id),
scored AS (FROM windows LEFT JOIN outputs USING (window_id))"""


def network_cte(cte_name: str, vectors: str, key: str) -> str:
    """Build a recursive CTE that computes each layer's activations (``units``) for ``vectors``."""
    return f"""
{cte_name}({key}, model_name, layer_no, units) AS (
    SELECT {key}, model_name, 0, vector FROM {vectors}
    UNION ALL
    SELECT {key}, model_name, layer_no + 1,
        list(greatest(bias + list_inner_product(weights, units),
            CASE activation WHEN 'relu' THEN 0 END) ORDER BY unit_no)
    FROM {cte_name} JOIN model_units USING (model_name, layer_no)
    GROUP BY {key}, model_name, layer_no)"""


WITH_SCORES = f"""{WITH_FEEDS}, {scoring_ctes("userid")},
arrivals AS ({" UNION ".join(f"SELECT userid, received_at FROM {t}" for t in _FEED_TABLES)}),
wearers AS (SELECT DISTINCT userid FROM arrivals),
outcomes AS (
    SELECT model_name, userid, coalesce(s.status, 'insufficient_days') AS status, fas, tree_min,
        tree_max, CASE s.status WHEN 'ok' THEN day END AS latest_day,
        coalesce(n_days, 0) AS n_days, oldest_day, day, vector, deep_learning
    FROM (FROM wearers, model_configs)
    LEFT JOIN (FROM scored WHERE recency = 1) s USING (model_name, userid))"""

_NEURAL_FEATURES = """calories_mean, calories_max, steps, lightly_active_minutes,
    very_active_minutes, sedentary_minutes, resting_heart_rate, heart_rate_bpm_mean,
    minutes_asleep, levels_summary_deep_minutes, age, gender, bmi"""

SELECTED_FEATURES = f"{WITH_FEEDS} SELECT userid, day, {_NEURAL_FEATURES} FROM daily"

COMPLETE_DAYS = f"FROM ({SELECTED_FEATURES}) WHERE COLUMNS(*) IS NOT NULL"

SCALED_DAYS = f"{WITH_SCORES} SELECT model_name, userid, day, scaled FROM complete"

LATEST_DAYS = f"""{WITH_SCORES}
SELECT model_name, userid, day, recency, features FROM so_far WHERE recency <= window_size"""

WINDOW_STATUSES = f"""{WITH_SCORES}
SELECT model_name, userid, n_days, oldest_day, day AS latest_day,
    (day - oldest_day)::INT AS span_days, status
FROM outcomes"""

INPUT_VECTORS = f"""{WITH_SCORES}
SELECT model_name, userid, oldest_day, latest_day, vector FROM outcomes WHERE status = 'ok'"""

CURRENT_NEURAL_SCORES = f"""{WITH_SCORES}
SELECT userid, status, fas, latest_day FROM outcomes WHERE model_name = 'neural'"""

CURRENT_LINEAR_SCORES = f"""{WITH_SCORES}
SELECT userid, status, fas, latest_day FROM outcomes
WHERE model_name = 'linear' AND userid IN (SELECT userid FROM activity_samples)"""

CURRENT_FOREST_SCORES = f"""{WITH_SCORES}
SELECT userid, status, fas, tree_min, tree_max, latest_day
FROM outcomes WHERE model_name = 'forest'"""

DEEP_LEARNING_SCORES = f"""{WITH_SCORES}
SELECT model_name, userid, fas, latest_day FROM outcomes WHERE status = 'ok' AND deep_learning"""

CLASSICAL_SCORES = f"""{WITH_SCORES}
SELECT model_name, userid, fas, latest_day
FROM outcomes WHERE status = 'ok' AND NOT deep_learning"""

ALL_OUTCOMES = (
    f"{WITH_SCORES} SELECT model_name, userid, status, fas, latest_day FROM outcomes"
)

DAILY_SCORES = f"""{WITH_SCORES}
SELECT userid, day, oldest_day, status, fas FROM scored WHERE model_name = 'neural'"""


def _scores_as_of_sql(cutoff: str) -> str:
    ctes = (
        f"{t} AS (FROM main.{t} WHERE received_at < DATE '{cutoff}')"
        for t in _FEED_TABLES
    )
    return f"""(WITH {", ".join(ctes)}
        SELECT DATE '{cutoff}' AS cutoff, * FROM ({CURRENT_NEURAL_SCORES}))"""


SCORES_AT_CUTOFFS = " UNION ALL ".join(
    map(_scores_as_of_sql, ("2024-02-26", "2024-03-11", "2024-03-25", "2024-04-08"))
)

SCORES_WITH_LOADS = f"""{WITH_SCORES},
loads AS (
    SELECT userid,
        1 + (received_at >= DATE '2024-03-11')::INT + (received_at >= DATE '2024-04-09')::INT AS n
    FROM arrivals)
SELECT userid, status, fas, latest_day, min(n) AS first_load, max(n) AS last_load
FROM outcomes JOIN loads USING (userid) WHERE model_name = 'neural' GROUP BY ALL"""

FEATURE_EFFECTS = f"""{WITH_SCORES},
variants AS (
    SELECT model_name, userid, feature, fas,
        list_transform(o.vector, lambda x, i: if((i - 1) % 13 = feature_pos, 0, x)) AS vector
    FROM outcomes o JOIN model_features USING (model_name)
    WHERE model_name = 'neural' AND status = 'ok'),
{network_cte("variant_layers", "variants", "userid, feature")}
SELECT userid, feature, feature_mean, fas, fas_without
FROM variants
JOIN (SELECT userid, feature, arg_max(units[1], layer_no) AS fas_without
    FROM variant_layers GROUP BY ALL) USING (userid, feature)
JOIN (SELECT model_name, userid, feature, avg(value) AS feature_mean
    FROM cells JOIN so_far USING (model_name, userid, day) WHERE recency <= window_size
    GROUP BY ALL) USING (model_name, userid, feature)"""
