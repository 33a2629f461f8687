WITH known AS (
  SELECT DISTINCT contract_id AS known_id FROM prior_report WHERE contract_id IS NOT NULL
), typed AS (
  SELECT contract_id AS typed_id, upper(trim(contract_id, ' ')) AS cleaned, count(*) AS entries
  FROM (SELECT contract_id FROM manual_overrides UNION ALL SELECT contract_id FROM cih_removals)
  WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT known_id FROM known)
  GROUP BY ALL
), nearest AS (
  SELECT *, levenshtein(cleaned, known_id) AS distance
  FROM typed LEFT JOIN known ON cleaned <> '' AND levenshtein(cleaned, known_id) <= 1
  QUALIFY distance IS NOT DISTINCT FROM min(distance) OVER (PARTITION BY typed_id)
)
SELECT typed_id, entries,
  CASE WHEN cleaned = '' THEN 'blank' WHEN distance = 0 THEN 'case_or_space'
    WHEN distance = 1 THEN 'typo' ELSE 'unknown' END AS diagnosis,
  count(known_id) AS candidates, min(known_id) AS suggested_id
FROM nearest
GROUP BY ALL
