-- What does a trip bring in, on average, in each month?
-- Run with: spark-sql --database gold -f monthly_amount.sql
SELECT pickup_month, avg_total_amount, total_trips
FROM monthly_amount
ORDER BY pickup_month
