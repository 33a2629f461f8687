WITH events AS (
  SELECT run_date, contract_id, amount, posted_at, lower(event_type) = 'reversal' AS is_reversal,
    coalesce(contract_id IS NOT NULL AND posted_at IS NOT NULL AND amount <> 0, false) AS can_pair
  FROM (SELECT DISTINCT * FROM hybrid_events)
  WHERE lower(event_type) = 'reversal' OR lower(event_type) = 'transaction' AND amount > 0),
piled AS (
  SELECT *, sum(if(is_reversal, -1, 1)) OVER so_far + is_reversal::INT AS height,
    bool_or(NOT is_reversal) OVER so_far AS has_candidate
  FROM events WHERE can_pair OR is_reversal
  WINDOW so_far AS (PARTITION BY run_date, contract_id, abs(amount), can_pair
    ORDER BY posted_at, is_reversal, amount ROWS UNBOUNDED PRECEDING))
SELECT run_date, contract_id, amount, posted_at AS reversed_at,
  lag(posted_at) OVER (PARTITION BY run_date, contract_id, abs(amount), can_pair, height
    ORDER BY posted_at, is_reversal) AS receipt_at,
  CASE WHEN receipt_at IS NOT NULL THEN 'matched'
    WHEN has_candidate THEN 'already_reversed' ELSE 'no_receipt' END AS verdict
FROM piled QUALIFY is_reversal
