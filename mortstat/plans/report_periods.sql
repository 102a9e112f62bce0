-- Checked reporting periods of the report requests.
WITH p AS (
  SELECT request_id, requested_at, start_text, finish_text,
    CASE WHEN regexp_full_match(start_text, '\d{2}[.-]\d{2}[.-]20\d{2}')
         THEN CAST(try_strptime(replace(start_text, '-', '.'), '%d.%m.%Y') AS DATE) END AS sp,
    CASE WHEN regexp_full_match(finish_text, '\d{2}[.-]\d{2}[.-]20\d{2}')
         THEN CAST(try_strptime(replace(finish_text, '-', '.'), '%d.%m.%Y') AS DATE) END AS fp
  FROM report_requests
)
SELECT request_id,
  coalesce(sp, CAST(date_trunc('year', requested_at) AS DATE)) AS start_date,
  coalesce(fp, CAST(date_trunc('month', requested_at) - INTERVAL 1 DAY AS DATE)) AS finish_date,
  sp IS NOT NULL AS start_overridden, fp IS NOT NULL AS finish_overridden,
  coalesce(start_text <> '', false) AND sp IS NULL AS start_rejected,
  coalesce(finish_text <> '', false) AND fp IS NULL AS finish_rejected,
  coalesce(sp, CAST(date_trunc('year', requested_at) AS DATE)) > coalesce(fp, CAST(date_trunc('month', requested_at) - INTERVAL 1 DAY AS DATE)) AS empty_period
FROM p
