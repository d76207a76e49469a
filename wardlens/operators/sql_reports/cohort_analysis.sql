-- Cost and readmissions per plan, region and chronic burden, costliest first.
-- Both tables are reduced to members before the join, so neither a member with very many claims
-- nor one that is listed very often unbalances it. Each listing of a member counts their spend.
WITH claimants AS (
  SELECT member_id,
         sum(paid_amount) AS paid,
         cast(sum(readmitted_30d) * 100 AS DECIMAL(18)) / count(readmitted_30d) AS readmitted
  FROM claims
  GROUP BY ALL
),
enrolled AS (
  SELECT member_id,
         plan_type,
         region,
         CASE WHEN chronic_conditions_count <= 1 THEN '0-1'
              WHEN chronic_conditions_count <= 3 THEN '2-3'
              ELSE '4+' END AS chronic_band,
         count(*) AS listings
  FROM members
  GROUP BY ALL
),
cohorts AS (
  SELECT plan_type,
         region,
         chronic_band,
         count(*) AS members,
         cast(sum(paid * listings) AS DECIMAL(22, 2)) AS paid,
         count(paid) AS payers,
         cast(sum(readmitted) AS DECIMAL(36, 20)) / count(readmitted) AS readmitted
  FROM enrolled JOIN claimants USING (member_id)
  GROUP BY ALL
)
SELECT plan_type,
       region,
       chronic_band,
       members,
       double(paid) AS cohort_total_paid,
       double(round(paid / payers, 2)) AS avg_paid_per_member,
       -- Rates such as 100/3 are held to 20 places; rounding to 18 first restores exact ties.
       double(round(round(readmitted, 18), 2)) AS avg_readmission_rate_pct
FROM cohorts
ORDER BY paid DESC NULLS FIRST, plan_type, region, chronic_band
