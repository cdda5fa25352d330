"""DuckDB reference queries for the reply reports."""

from voucherflow.plans.shared_sql import REPLIES, TICKETS

PARSE_OSE_REPLIES = f"""
WITH {REPLIES}
SELECT response_id, complete, fault, message, ose_ticket AS reply_ticket, cdr_b64
FROM replies WHERE channel = 'ose'"""

DECODE_ACKNOWLEDGEMENTS = f"""
WITH {REPLIES}
SELECT response_id, status, octet_length(bytes) AS n_bytes, sha256(bytes) AS sha256
FROM (
    SELECT response_id,
           CASE WHEN packed = '' THEN 'empty' WHEN is_base64 THEN 'ok' ELSE 'bad_base64' END status,
           from_base64(if(status = 'ok', packed, NULL)) AS bytes
    FROM replies
    WHERE channel = 'ose' AND operation IN ('sendBill', 'getStatus') AND cdr_b64 IS NOT NULL
)"""

LATEST_REPLIES = f"""
WITH {REPLIES}
SELECT calls.*, response_id, received_at AS decided_at, succeeded
FROM (
    SELECT ruc, channel, operation, subject, count(*) AS n_replies,
           count(*) FILTER (NOT succeeded) AS n_failed,
           count(*) - count(succeeded) AS n_unreadable, min(received_at) AS first_at
    FROM replies WHERE subject IS NOT NULL GROUP BY ALL
) calls LEFT JOIN latest USING (ruc, channel, operation, subject)"""

TICKET_TURNAROUND = f"""
WITH {TICKETS},
waits AS (
    SELECT channel, make_timestamp(epoch_us(issued_at) - 5 * 3600000000)::DATE AS ticket_date, (
        SELECT (epoch_us(min(received_at)) - epoch_us(issued_at)) // 1000000 FROM replies p
        WHERE p.ruc = t.ruc AND p.channel = t.channel AND p.n_ticket = t.n_ticket
          AND operation = 'getStatus' AND succeeded AND received_at >= issued_at
    ) AS wait
    FROM tickets t
)
SELECT channel, ticket_date, n_tickets, n_confirmed,
       ascending[(50 * n_confirmed + 99) // 100] AS median_seconds,
       ascending[(95 * n_confirmed + 99) // 100] AS p95_seconds,
       ascending[n_confirmed] AS max_seconds
FROM (
    SELECT channel, ticket_date, count(*) AS n_tickets, count(wait) AS n_confirmed,
           list(wait ORDER BY wait NULLS LAST) AS ascending
    FROM waits GROUP BY ALL
)"""

SERVICE_OUTAGES = f"""
WITH {REPLIES},
hourly AS (SELECT *, epoch_us(received_at) // 3600000000 AS hour_no FROM replies),
down AS (
    SELECT channel, hour_no FROM hourly GROUP BY ALL
    HAVING count(*) >= 3 AND count(*) FILTER (succeeded) * 2 < count(*)
),
outages AS (
    SELECT channel, min(hour_no) AS first_hour, max(hour_no) AS last_hour
    FROM (SELECT *, hour_no - rank() OVER (PARTITION BY channel ORDER BY hour_no) AS run FROM down)
    GROUP BY channel, run
)
SELECT channel, to_timestamp(first_hour * 3600) AS outage_start,
       to_timestamp((last_hour + 1) * 3600) AS outage_end, count(*) AS n_replies,
       count(*) FILTER (succeeded IS NOT TRUE) AS n_bad,
       count(DISTINCT ruc) FILTER (succeeded IS NOT TRUE) AS n_issuers
FROM outages JOIN hourly USING (channel)
WHERE hour_no BETWEEN first_hour AND last_hour GROUP BY ALL"""
