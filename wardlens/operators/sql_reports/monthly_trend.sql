-- Utilization and spend per month of service.
-- Means divide exact decimal sums: avg() would work in doubles and misplace ties.
WITH months AS (
  SELECT trunc(service_date, 'month') AS service_month,
         count(*) AS total_claims,
         count(DISTINCT member_id) AS unique_members,
         cast(sum(length_of_stay) AS DECIMAL(19)) / count(length_of_stay) AS stay,
         cast(sum(readmitted_30d) * 100 AS DECIMAL(19)) / count(readmitted_30d) AS readmitted,
         sum(paid_amount) AS paid
  FROM claims
  GROUP BY ALL
)
SELECT service_month,
       total_claims,
       unique_members,
       double(round(stay, 2)) AS avg_length_of_stay,
       double(round(readmitted, 2)) AS readmission_rate_pct,
       double(paid) AS total_paid_amount
FROM months
ORDER BY service_month NULLS LAST
