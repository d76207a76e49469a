-- Providers with at least 30 claims, lowest readmission rate first.
WITH providers AS (
  SELECT provider_id,
         provider_name,
         provider_specialty,
         count(*) AS claim_count,
         sum(paid_amount) / count(paid_amount) AS paid,
         cast(sum(length_of_stay) AS DECIMAL(19)) / count(length_of_stay) AS stay,
         cast(sum(followup_within_7d) * 100 AS DECIMAL(19)) / count(followup_within_7d) AS followed,
         cast(sum(readmitted_30d) * 100 AS DECIMAL(19)) / count(readmitted_30d) AS readmitted
  FROM claims
  GROUP BY ALL
)
SELECT provider_id,
       provider_name,
       provider_specialty,
       claim_count,
       double(round(paid, 2)) AS avg_paid_amount,
       double(round(stay, 2)) AS avg_length_of_stay,
       double(round(followed, 2)) AS followup_rate_pct,
       double(round(readmitted, 2)) AS readmission_rate_pct
FROM providers
WHERE claim_count >= 30
ORDER BY readmission_rate_pct NULLS LAST, avg_paid_amount DESC NULLS FIRST,
         provider_id, provider_name, provider_specialty
