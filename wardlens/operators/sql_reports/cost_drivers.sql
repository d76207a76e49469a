-- Spend and readmissions per diagnosis group, costliest first.
WITH diagnoses AS (
  SELECT diagnosis_group,
         count(*) AS claim_count,
         sum(paid_amount) AS paid,
         count(paid_amount) AS payments,
         cast(sum(readmitted_30d) * 100 AS DECIMAL(19)) / count(readmitted_30d) AS readmitted
  FROM claims
  GROUP BY ALL
)
SELECT diagnosis_group,
       claim_count,
       double(paid) AS total_paid_amount,
       double(round(paid / payments, 2)) AS avg_paid_amount,
       double(round(readmitted, 2)) AS readmission_rate_pct
FROM diagnoses
ORDER BY paid DESC NULLS FIRST, diagnosis_group NULLS LAST
