-- Completed years at death per certificate: year difference, less one before the birthday.
ages AS (
  SELECT c.*,
    CAST(year(died_at) - year(born_at)
      - CASE WHEN month(died_at) < month(born_at) OR (month(died_at) = month(born_at) AND day(died_at) < day(born_at)) THEN 1 ELSE 0 END AS INTEGER) AS full_years
  FROM certificates c
)
