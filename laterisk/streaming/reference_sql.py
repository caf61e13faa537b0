"""DuckDB statements of what the streaming queries return once the whole table has streamed:
the same result computed in one batch."""

from laterisk.plans.scoring import SCORED_CTES
from laterisk.sources.schemas import PAYLOAD_COLUMNS

STREAM_STATUS_COUNTS_SQL = f"""
WITH {SCORED_CTES},
alll AS (SELECT l.upload_id, l.line_no, l.received_at, l.reason IS NULL AS ok, s.pred_delayed
         FROM parsed l LEFT JOIN scored s USING (upload_id, line_no))
SELECT date_trunc('hour', received_at) AS window_start, date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
  count(*) AS lines, count(*) FILTER (WHERE ok) AS scored, count(*) FILTER (WHERE pred_delayed = 1) AS predicted_delays
FROM alll GROUP BY 1, 2
"""

STREAM_ROUTE_RISK_SQL = f"""
WITH {SCORED_CTES}
SELECT origin_city, destination_city, count(*) AS lines, avg(pred_prob) AS mean_prob,
  count(*) FILTER (WHERE round_even(pred_prob * 100, 1) > 80) AS critical
FROM scored WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL GROUP BY 1, 2
"""

STREAM_UPLOAD_DEDUP_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (upload_id, line_no) * FROM shipment_uploads ORDER BY upload_id, line_no),
w AS (SELECT *, lag(received_at) OVER (PARTITION BY {', '.join(PAYLOAD_COLUMNS)} ORDER BY received_at, upload_id, line_no) AS prev FROM lines)
SELECT upload_id, line_no, received_at, shipment_id FROM w WHERE prev IS NULL OR prev < received_at - INTERVAL 48 HOUR
"""
