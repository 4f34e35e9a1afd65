"""DuckDB SQL equivalents of ``wearily.plans.training``, where expressible in SQL, and queries
for the data used to evaluate the fitted models."""

from wearily.plans.monitoring_sql import NEURAL_FEATURE_VALUES
from wearily.plans.scores_sql import WITH_SCORES

_WITH_EXAMPLES = f"""{WITH_SCORES},
answers AS (
    SELECT DISTINCT survey_id, userid, survey_date AS day, fas AS label FROM fatigue_surveys
    WHERE userid IS NOT NULL AND survey_date IS NOT NULL AND fas BETWEEN 10 AND 50),
examples AS (FROM answers JOIN scored USING (userid, day) WHERE status = 'ok')"""

MOMENT_SCALERS = f"""
SELECT method, feature, count(*) AS n_days,
    if(method = 'standard', avg(value), min(value)) AS center,
    CASE WHEN min(value) = max(value) THEN 1 WHEN method = 'standard' THEN stddev_pop(value)
        ELSE max(value) - min(value) END AS spread,
    1 / spread AS scale_mul, -center / spread AS scale_add
FROM ({NEURAL_FEATURE_VALUES}), unnest(['standard', 'min_max']) methods(method)
GROUP BY method, feature"""

MODEL_ERRORS = f"""{_WITH_EXAMPLES}
SELECT model_name, (SELECT count(*) FROM answers) AS n_surveys, count(fas) AS n_scored,
    avg(label) AS mean_label, avg(fas) AS mean_score, avg(abs(fas - label)) AS mae,
    sqrt(avg(pow(fas - label, 2))) AS rmse
FROM model_configs LEFT JOIN examples USING (model_name) GROUP BY model_name"""

NEURAL_EXAMPLES = f"""{_WITH_EXAMPLES}
SELECT survey_id, userid, day, label, fas, vector FROM examples WHERE model_name = 'neural'
ORDER BY survey_id"""

HABIT_POINTS = f"""
SELECT userid, n_days, list(mean_value ORDER BY feature_pos) AS point
FROM (SELECT userid, feature_pos, count(*) AS n_days, avg(scaled_value) AS mean_value
    FROM ({NEURAL_FEATURE_VALUES}) WHERE feature NOT IN ('age', 'gender', 'bmi') GROUP BY ALL)
WHERE n_days >= 7 GROUP BY ALL"""
