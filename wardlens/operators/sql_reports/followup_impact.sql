-- Readmissions and stay with and without a follow-up within seven days of discharge.
WITH flags AS (
  SELECT followup_within_7d,
         count(*) AS claims,
         cast(sum(readmitted_30d) * 100 AS DECIMAL(19)) / count(readmitted_30d) AS readmitted,
         cast(sum(length_of_stay) AS DECIMAL(19)) / count(length_of_stay) AS stay
  FROM claims
  GROUP BY ALL
)
SELECT followup_within_7d,
       claims,
       double(round(readmitted, 2)) AS readmission_rate_pct,
       double(round(stay, 2)) AS avg_length_of_stay
FROM flags
ORDER BY followup_within_7d DESC NULLS FIRST
