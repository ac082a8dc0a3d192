-- Date parts and calendar flags of timestamp.
hour(timestamp)::INT AS hour_of_day,
(dayofweek(timestamp) + 1)::INT AS day_of_week,
day(timestamp)::INT AS day_of_month,
month(timestamp)::INT AS month,
(isodow(timestamp) >= 6)::INT AS is_weekend,
(hour(timestamp) <= 5)::INT AS is_night,
(day(timestamp) <= 7)::INT AS is_salary_week
