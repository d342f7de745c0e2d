-- Distinct requests per log and hour of arrival, and the delays of an hour or more.
SELECT log, CAST(logged_at AS DATE) AS log_date, CAST(hour(logged_at) AS INTEGER) AS log_hour,
  count(*) AS requests,
  count(*) FILTER (WHERE delay >= 3600) AS late_requests,
  avg(delay) FILTER (WHERE delay >= 3600) AS mean_delay_seconds,
  max(delay) FILTER (WHERE delay >= 3600) AS max_delay_seconds
FROM (
  SELECT log, logged_at, date_diff('microsecond', requested_at, logged_at) / 1e6 AS delay
  FROM (
    SELECT DISTINCT 'similarity_requests' AS log, request_id, requested_at, logged_at FROM similarity_requests
    UNION ALL
    SELECT DISTINCT 'search_requests' AS log, request_id, requested_at, logged_at FROM search_requests
  )
)
GROUP BY ALL
