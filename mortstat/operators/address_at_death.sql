-- Registered (short) and actual (full) address valid on the day of death, one row per certificate.
SELECT c.cert_id,
  nullif((SELECT a.short_text FROM addresses a
           WHERE a.person_id = c.person_id AND a.is_actual = 0 AND c.died_at IS NOT NULL
             AND (a.begin_at IS NULL OR CAST(a.begin_at AS DATE) <= CAST(c.died_at AS DATE))
             AND (a.end_at IS NULL OR CAST(a.end_at AS DATE) >= CAST(c.died_at AS DATE))
           ORDER BY a.begin_at DESC NULLS LAST, a.short_text DESC NULLS LAST LIMIT 1), '') AS registered_address,
  nullif((SELECT a.full_text FROM addresses a
           WHERE a.person_id = c.person_id AND a.is_actual = 1 AND c.died_at IS NOT NULL
             AND (a.begin_at IS NULL OR CAST(a.begin_at AS DATE) <= CAST(c.died_at AS DATE))
             AND (a.end_at IS NULL OR CAST(a.end_at AS DATE) >= CAST(c.died_at AS DATE))
           ORDER BY a.begin_at DESC NULLS LAST, a.full_text DESC NULLS LAST LIMIT 1), '') AS actual_address,
  (SELECT count(*) FROM addresses a
    WHERE a.person_id = c.person_id AND a.is_actual = 0 AND c.died_at IS NOT NULL
      AND (a.begin_at IS NULL OR CAST(a.begin_at AS DATE) <= CAST(c.died_at AS DATE))
      AND (a.end_at IS NULL OR CAST(a.end_at AS DATE) >= CAST(c.died_at AS DATE))) AS n_registered_valid,
  (SELECT count(*) FROM addresses a
    WHERE a.person_id = c.person_id AND a.is_actual = 1 AND c.died_at IS NOT NULL
      AND (a.begin_at IS NULL OR CAST(a.begin_at AS DATE) <= CAST(c.died_at AS DATE))
      AND (a.end_at IS NULL OR CAST(a.end_at AS DATE) >= CAST(c.died_at AS DATE))) AS n_actual_valid
FROM certificates c
