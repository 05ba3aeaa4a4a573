-- How many passengers ride in a cab, on average, at each hour of the day in the report month?
-- Run with: spark-sql --database gold -f hourly_passengers.sql
SELECT pickup_hour, avg_passenger_count, valid_passenger_records
FROM hourly_passengers
ORDER BY pickup_hour
