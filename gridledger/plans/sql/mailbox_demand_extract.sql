WITH attachments AS (
  SELECT m.message_id, m.received_at, a.name, a.content_base64
  FROM mail_messages m, unnest(m.attachments) AS u(a)
  WHERE m.sender = 'dispatch-reports@marketops.example' AND a.name = 'raw_dispatch_intervals.csv'
), split_lines AS (
  SELECT message_id, received_at,
         string_split(decode(from_base64(content_base64)), chr(10)) AS lines
  FROM attachments
), numbered AS (
  SELECT message_id, received_at, CAST(i - 1 AS INTEGER) AS line_number,
         regexp_replace(lines[i], '\r$', '') AS line
  FROM split_lines, range(1, len(lines) + 1) AS r(i)
), mail_rows AS (
  SELECT message_id, line_number,
         CAST(CAST(received_at AT TIME ZONE 'UTC' AS DATE) - INTERVAL 1 DAY AS DATE) AS trading_day,
         received_at,
         nullif(string_split(line, ',')[1], '') AS interval_datetime,
         nullif(string_split(line, ',')[2], '') AS region_id,
         TRY_CAST(nullif(string_split(line, ',')[3], '') AS DOUBLE) AS rrp,
         TRY_CAST(nullif(string_split(line, ',')[4], '') AS DOUBLE) AS total_demand_mw,
         TRY_CAST(nullif(string_split(line, ',')[5], '') AS DOUBLE) AS scheduled_generation_mw
  FROM numbered WHERE line_number > 0 AND line <> ''
)
SELECT message_id, line_number, trading_day, interval_datetime, region_id, rrp,
       total_demand_mw, scheduled_generation_mw
FROM mail_rows
