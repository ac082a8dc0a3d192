-- What each distinct probability flags, for every population in "cases".
SELECT *,
    row_number() OVER from_top AS point_no,
    (sum(fraud) OVER from_top)::BIGINT AS caught,
    (sum(legitimate) OVER from_top)::BIGINT AS false_alarms,
    nullif(sum(fraud) OVER (PARTITION BY population), 0) AS all_fraud,
    nullif(sum(legitimate) OVER (PARTITION BY population), 0) AS all_legitimate
FROM (
    SELECT population, probability,
        count(*) FILTER (is_fraud) AS fraud, count(*) FILTER (NOT is_fraud) AS legitimate
    FROM cases
    GROUP BY population, probability
)
WINDOW from_top AS (PARTITION BY population ORDER BY probability DESC)
