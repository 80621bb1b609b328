SELECT customer_key, renewal_in_subsequent_season, loaded_at
FROM guest_demographics
WHERE renewal_in_subsequent_season IS NOT NULL
  AND lower(trim(renewal_in_subsequent_season))
      NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
