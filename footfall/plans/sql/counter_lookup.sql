SELECT request_id, row_key, counter_name, coalesce(s.total, 0) AS total, s.total IS NOT NULL AS is_stored
FROM counter_requests LEFT JOIN stored_counters AS s USING (row_key, counter_name)
