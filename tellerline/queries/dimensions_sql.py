"""DuckDB reference SQL for the static dimension queries."""

# Lookup tables of merchant categories and channels with their surrogate keys.
MERCHANT_LIST = """
SELECT * REPLACE (merchant_key::BIGINT AS merchant_key) FROM (VALUES
    (1, 'Grocery', 'Retail', 'Essential', false),
    (2, 'Gas', 'Automotive', 'Essential', false),
    (3, 'Restaurant', 'Food Service', 'Discretionary', false),
    (4, 'Retail', 'Shopping', 'Discretionary', false),
    (5, 'Healthcare', 'Medical', 'Essential', false),
    (6, 'Entertainment', 'Leisure', 'Discretionary', false),
    (7, 'ATM', 'Banking', 'Service', false),
    (8, 'Online', 'E-commerce', 'Mixed', false),
    (9, 'Transfer', 'Banking', 'Service', false),
    (10, 'Payment', 'Financial', 'Service', false),
    (11, 'Cash Advance', 'Financial', 'Credit', true),
    (12, 'Gaming', 'Entertainment', 'High Risk', true),
    (13, 'Crypto', 'Financial', 'High Risk', true)
) merchants(merchant_key, merchant_category, category_group, category_type, is_high_risk)
"""
CHANNEL_LIST = """
SELECT * REPLACE (channel_key::BIGINT AS channel_key) FROM (VALUES
    (1, 'ATM', 'Physical', true, false, '24/7'),
    (2, 'Online', 'Digital', true, false, '24/7'),
    (3, 'Mobile', 'Digital', true, false, '24/7'),
    (4, 'Branch', 'Physical', false, true, 'Business Hours'),
    (5, 'Phone', 'Voice', false, true, 'Extended Hours'),
    (6, 'Call Center', 'Voice', false, true, '24/7')
) channels(channel_key, channel_name, channel_type, is_self_service, is_assisted, availability_hours)
"""

DATE_DIMENSION = """
WITH holidays(month_day, holiday) AS (
    VALUES ('01-01', 'New Year''s Day'), ('07-01', 'Canada Day'), ('12-25', 'Christmas Day'), ('12-26', 'Boxing Day')
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date_actual, day(d)::INT AS day_of_month,
       dayofweek(d)::INT AS day_of_week, strftime(d, '%a') AS day_of_week_name, dayofyear(d)::INT AS day_of_year,
       week(d)::INT AS week_of_year, d - isodow(d)::INT + 1 AS week_start_date, week_start_date + 6 AS week_end_date,
       month(d)::INT AS month_number, strftime(d, '%b') AS month_name, strftime(d, '%Y-%m') AS month_year,
       d - day_of_month + 1 AS first_day_of_month, last_day(d) AS last_day_of_month,
       quarter(d)::INT AS quarter_number, 'Q' || quarter(d) AS quarter_name,
       year(d) || '-' || quarter_name AS quarter_year,
       make_date(year(d), 3 * quarter(d) - 2, 1) AS first_day_of_quarter,
       last_day(make_date(year(d), 3 * quarter(d), 1)) AS last_day_of_quarter, year(d)::INT AS year_number,
       make_date(year(d), 1, 1) AS first_day_of_year, make_date(year(d), 12, 31) AS last_day_of_year,
       isodow(d) > 5 AS is_weekend, holiday IS NOT NULL AS is_holiday,
       NOT (is_weekend OR is_holiday) AS is_business_day, holiday AS holiday_name,
       if(month_number >= 4, year_number + 1, year_number) AS fiscal_year,
       if(month_number >= 4, quarter_number - 1, 4) AS fiscal_quarter,
       if(month_number >= 4, month_number - 3, month_number + 9) AS fiscal_month,
       (SELECT count(*) FROM bank_transactions WHERE transaction_date::DATE = d) AS transaction_count
FROM (SELECT range::DATE AS d FROM range(DATE '2019-01-01', DATE '2030-01-01', INTERVAL 1 DAY))
LEFT JOIN holidays ON month_day = strftime(d, '%m-%d')
"""

TIME_OF_DAY_DIMENSION = """
SELECT slot::INT AS time_key, hour(t)::INT AS hour_24, strftime(t, '%I')::INT AS hour_12,
       minute(t)::INT AS minute, strftime(t, '%p') AS am_pm,
       CASE WHEN hour_24 BETWEEN 6 AND 11 THEN 'Morning' WHEN hour_24 BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN hour_24 BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS time_period,
       if(hour_24 BETWEEN 9 AND 17, 'Business Hours', 'After Hours') AS business_hours,
       (SELECT count(*) FROM bank_transactions WHERE time_bucket(INTERVAL 15 MINUTE, transaction_date)::TIME = t::TIME)
           AS transaction_count
FROM (SELECT range AS slot, TIMESTAMP '2000-01-01' + range * INTERVAL 15 MINUTE AS t FROM range(96))
"""

MERCHANT_DIMENSION = f"""
SELECT *,
       (SELECT count(*) FROM bank_transactions t WHERE t.merchant_category = m.merchant_category) AS transaction_count
FROM ({MERCHANT_LIST}) m
"""

CHANNEL_DIMENSION = f"""
SELECT *, (SELECT count(*) FROM bank_transactions WHERE channel = channel_name) AS transaction_count
FROM ({CHANNEL_LIST})
"""
