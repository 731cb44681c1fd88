"""DuckDB reference SQL for the credit queries."""

CURRENT_CREDIT_SCORES = """
SELECT customer_id, credit_score, score_date, risk_category
FROM credit_scores
WHERE bureau_name = 'Equifax' AND score_type = 'Current' AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY score_date DESC NULLS LAST, credit_score NULLS LAST, risk_category NULLS LAST
) = 1
"""

CREDIT_SCORE_BANDING = """
WITH bands(band, lowest, highest) AS (
    VALUES ('VERY_LOW', 800, 900), ('LOW', 750, 799), ('MEDIUM', 650, 749),
           ('MEDIUM_HIGH', 600, 649), ('HIGH', 550, 599), ('VERY_HIGH', 300, 549)
)
SELECT bureau_name, risk_category AS sent_category, coalesce(band, 'UNKNOWN') AS banded_category,
       count(*) AS record_count, min(credit_score) AS min_score, max(credit_score) AS max_score,
       risk_category IS NOT DISTINCT FROM coalesce(band, 'UNKNOWN') AS agrees
FROM credit_scores LEFT JOIN bands ON credit_score BETWEEN lowest AND highest
GROUP BY bureau_name, risk_category, band
"""

CREDIT_INSIGHTS = """
WITH latest AS (FROM credit_scores WHERE score_type = 'Current'),
categories AS (SELECT risk_category, count(*) AS n FROM latest WHERE risk_category IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM credit_scores) AS total_records,
       (SELECT count(DISTINCT customer_id) FROM credit_scores) AS unique_customers,
       array(SELECT DISTINCT bureau_name FROM credit_scores WHERE bureau_name IS NOT NULL ORDER BY 1)
           AS bureaus_covered,
       (SELECT min(score_date) FROM credit_scores) AS earliest_date,
       (SELECT max(score_date) FROM credit_scores) AS latest_date,
       avg(credit_score) AS score_mean, median(credit_score::DOUBLE) AS score_median,
       stddev_samp(credit_score) AS score_std, min(credit_score) AS score_min, max(credit_score) AS score_max,
       array(SELECT risk_category FROM categories ORDER BY risk_category) AS risk_categories,
       array(SELECT n FROM categories ORDER BY risk_category) AS risk_category_counts
FROM latest
"""

CREDIT_EVENT_IMPACT = """
WITH reported AS (
    SELECT customer_id, event_type, event_date, min(impact_score) AS reported_impact
    FROM credit_events
    WHERE customer_id IS NOT NULL AND event_type IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT customer_id, score_date, min(credit_score) AS score
    FROM credit_scores
    WHERE bureau_name = 'Equifax' AND credit_score BETWEEN 300 AND 900
    GROUP BY ALL
)
SELECT customer_id, event_type, event_date, reported_impact,
       max(score_date) FILTER (score_date < event_date) AS date_before,
       arg_max(score, score_date) FILTER (score_date < event_date) AS score_before,
       min(score_date) FILTER (score_date >= event_date) AS date_after,
       arg_min(score, score_date) FILTER (score_date >= event_date) AS score_after,
       score_after - score_before AS score_change
FROM reported LEFT JOIN history USING (customer_id)
GROUP BY customer_id, event_type, event_date, reported_impact
"""
