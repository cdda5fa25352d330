"""DuckDB SQL equivalents of the monitoring streams' final results."""

from voucherflow.plans.shared_sql import REPLIES, TICKETS

STREAM_REPLY_HEALTH = f"""
WITH {REPLIES}
SELECT to_timestamp((epoch_us(received_at) // 900000000 - back) * 900) AS window_start,
       channel, operation, count(*) AS n_replies, count(*) FILTER (succeeded) AS n_succeeded,
       count(*) FILTER (NOT succeeded) AS n_failed, count(*) - count(succeeded) AS n_unreadable
FROM (SELECT *, unnest(range(4)) AS back FROM replies) GROUP BY ALL"""

STREAM_REQUEST_BURSTS = """
WITH pauses AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
        PARTITION BY ruc ORDER BY received_at) AS pause
    FROM (SELECT DISTINCT * FROM requests WHERE ruc IS NOT NULL)
)
SELECT ruc, min(received_at) AS burst_start, max(received_at) AS burst_end,
       count(*) AS n_requests, count(DISTINCT nombre) AS n_names,
       count(*) FILTER (endpoint IN ('void', 'void_portal')) AS n_voids
FROM (
    SELECT *, sum(if(pause > 300000000, 1, 0)) OVER (PARTITION BY ruc ORDER BY received_at) AS burst
    FROM pauses
)
GROUP BY ruc, burst"""

STREAM_OVERDUE_TICKETS = f"""
WITH {TICKETS}
SELECT t.*, count(*) FILTER (NOT succeeded) AS n_failed_polls
FROM tickets t LEFT JOIN replies p ON p.ruc = t.ruc AND p.channel = t.channel
    AND p.n_ticket = t.n_ticket AND operation = 'getStatus'
    AND epoch_us(received_at) - epoch_us(issued_at) BETWEEN 0 AND 3600000000
GROUP BY ALL HAVING count(*) FILTER (succeeded) = 0"""
