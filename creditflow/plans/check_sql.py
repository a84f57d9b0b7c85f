"""Independent DuckDB statements that state what each batch job returns.

They run over the same stored tables registered as views under their table
names and serve as test oracles for the Spark jobs: each constant is a full
statement, built from shared CTEs for decoding and validation.
"""

from __future__ import annotations

# Each message once, decoded, typed and judged; ``orders`` keeps valid notifications.
_BASE = r"""
WITH msg AS (
  SELECT DISTINCT ON (topic, msg_partition, msg_offset)
         topic, msg_partition, msg_offset, msg_ts, value
  FROM recharge_messages
),
dec AS (
  SELECT *,
    coalesce(
      regexp_full_match(value, '[ \t\n\x0B\f\r]*\{[\s\S]*\}[ \t\n\x0B\f\r]*')
      AND NOT regexp_matches(value, '[:\[,][ \t\n\r]*-?(NaN|Infinity)')
      AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END,
      false) AS is_object
  FROM msg
),
fld AS (
  SELECT *,
    CASE WHEN is_object THEN json_extract_string(value, '$.serviceName') END AS service_name,
    CASE WHEN is_object THEN json_extract_string(value, '$.orderId') END AS order_id,
    CASE WHEN is_object THEN json_extract_string(value, '$.bussinessRst') END AS result_code,
    CASE WHEN is_object THEN json_extract_string(value, '$.chargefee') END AS charge_fee,
    CASE WHEN is_object THEN json_extract_string(value, '$.interFacRst') END AS interface_code,
    CASE WHEN is_object THEN json_extract_string(value, '$.requestId') END AS request_id,
    CASE WHEN is_object THEN json_extract_string(value, '$.receiveNotifyTime') END AS notify_time,
    CASE WHEN is_object THEN json_extract_string(value, '$.provinceCode') END AS province_code
  FROM dec
),
typ AS (
  SELECT *,
    coalesce(lower(service_name) = 'rechargenotifyreq', false) AS is_notif,
    CASE WHEN regexp_full_match(
           regexp_replace(charge_fee, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
           '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(charge_fee, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')
                       AS DECIMAL(18,2)) END AS fee,
    CASE WHEN regexp_matches(request_id, '^[0-9]{17}')
         THEN try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g') END AS request_ts,
    CASE WHEN regexp_matches(notify_time, '^[0-9]{17}')
         THEN try_strptime(substr(notify_time, 1, 17), '%Y%m%d%H%M%S%g') END AS notify_ts
  FROM fld
),
judged AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'malformed_json'
         WHEN service_name IS NULL OR (is_notif AND (order_id IS NULL OR result_code IS NULL
              OR charge_fee IS NULL OR interface_code IS NULL OR request_id IS NULL
              OR notify_time IS NULL OR province_code IS NULL)) THEN 'missing_field'
         WHEN is_notif AND fee IS NULL THEN 'bad_fee'
         WHEN is_notif AND (request_ts IS NULL OR notify_ts IS NULL) THEN 'bad_timestamp'
    END AS reason
  FROM typ
),
orders AS (
  SELECT topic, msg_partition, msg_offset, msg_ts, value, order_id, province_code, result_code,
         result_code = '0000' AS is_success, fee,
         CASE WHEN result_code = '0000' THEN fee ELSE CAST(0 AS DECIMAL(18,2)) END AS success_fee,
         request_ts, notify_ts,
         (epoch_ms(notify_ts) - epoch_ms(request_ts)) // 1000 AS latency_s,
         substr(request_id, 1, 8) AS day, substr(request_id, 1, 10) AS hour,
         substr(request_id, 1, 12) AS minute
  FROM judged WHERE is_notif AND reason IS NULL
),
dict_entries AS (
  SELECT line_no, t[1] AS province_code, t[2] AS province
  FROM (SELECT CAST(line_no AS INTEGER) AS line_no,
               string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''),
                                  '[ \t\n\x0B\f\r]') AS t
        FROM province_lines)
  WHERE len(t) >= 2
),
dict AS (
  SELECT province_code, arg_max(province, line_no) AS province, max(line_no) AS line_no
  FROM dict_entries GROUP BY province_code
),
named AS (
  SELECT o.*, coalesce(d.province, '未知') AS province
  FROM orders o LEFT JOIN dict d ON o.province_code = d.province_code
),
pdo AS (
  SELECT province, day, count(*) AS orders, count(*) FILTER (WHERE is_success) AS success_orders
  FROM named GROUP BY province, day
),
offsets_typed AS (
  SELECT DISTINCT group_id,
         regexp_extract(tp_key, '^(.*)-([0-9]+)$', 1) AS topic,
         CAST(regexp_extract(tp_key, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS msg_partition,
         CAST(next_offset AS BIGINT) AS next_offset
  FROM saved_offsets
  WHERE regexp_matches(tp_key, '^(.*)-([0-9]+)$') AND regexp_full_match(next_offset, '[0-9]+')
),
sales AS (
  SELECT line_no, line, t, len(t) AS n,
         CASE WHEN len(t) >= 5 AND regexp_full_match(
                regexp_replace(t[5], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(t[5], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')
                            AS DECIMAL(38,2)) END AS amount
  FROM (SELECT line_no, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS t
        FROM goods_lines)
),
goods AS (
  SELECT t[3] AS goods, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
  FROM sales WHERE n >= 5 AND amount IS NOT NULL GROUP BY t[3]
),
minutes AS (
  SELECT minute, count(*) AS orders, count(*) FILTER (WHERE is_success) AS success_orders,
         count(*) FILTER (WHERE NOT is_success) AS failed_orders,
         sum(success_fee) AS success_amount, sum(latency_s) AS latency_s
  FROM orders GROUP BY minute
),
counters AS (
  SELECT 'up_orders' AS metric, substr(minute, 1, 8) AS bucket, CAST(sum(orders) AS DECIMAL(38,2)) AS value FROM minutes GROUP BY 2
  UNION ALL SELECT 's_orders', substr(minute, 1, 8), CAST(sum(success_orders) AS DECIMAL(38,2)) FROM minutes GROUP BY 2
  UNION ALL SELECT 'moneys', substr(minute, 1, 8), CAST(sum(success_amount) AS DECIMAL(38,2)) FROM minutes GROUP BY 2
  UNION ALL SELECT 'up_times', substr(minute, 1, 8), CAST(sum(latency_s) AS DECIMAL(38,2)) FROM minutes GROUP BY 2
  UNION ALL SELECT 'up_mint_orders', minute, CAST(orders AS DECIMAL(38,2)) FROM minutes
  UNION ALL SELECT 'up_f_h_orders', substr(minute, 1, 10), CAST(sum(failed_orders) AS DECIMAL(38,2))
            FROM minutes GROUP BY 2 HAVING sum(failed_orders) > 0
),
store AS (
  SELECT DISTINCT ON (store_key, field) store_key, field, value,
    CASE WHEN regexp_full_match(regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)
    END AS num
  FROM counter_state
)
"""

MESSAGE_DECODE_SQL = _BASE + """
SELECT topic, msg_partition, msg_offset, msg_ts, is_object, service_name, order_id, result_code,
       charge_fee, interface_code, request_id, notify_time, province_code
FROM fld
"""

RECHARGE_ORDERS_SQL = _BASE + """
SELECT topic, msg_partition, msg_offset, order_id, province_code, result_code, is_success, fee,
       success_fee, request_ts, notify_ts, latency_s, day, hour, minute
FROM orders
"""

ORDER_REJECTS_SQL = _BASE + """
SELECT topic, msg_partition, msg_offset, msg_ts, value, reason FROM judged WHERE reason IS NOT NULL
"""

ORDER_LATENCY_SQL = _BASE + """
SELECT topic, msg_partition, msg_offset, order_id, latency_s FROM orders
"""

ORDERS_WITH_PROVINCE_SQL = _BASE + """
SELECT topic, msg_partition, msg_offset, order_id, province_code, province FROM named
"""

PROVINCE_DICTIONARY_SQL = _BASE + """
SELECT province_code, province, line_no FROM dict
"""

DICTIONARY_CONFLICTS_SQL = _BASE + """
SELECT province_code, count(*) AS lines, count(DISTINCT province) AS distinct_names,
       arg_max(province, line_no) AS winning_name
FROM dict_entries GROUP BY province_code HAVING count(*) >= 2
"""

DAILY_KPIS_SQL = _BASE + """
SELECT day, count(*) AS orders, count(*) FILTER (WHERE is_success) AS success_orders,
       CAST(sum(success_fee) AS DECIMAL(38,2)) AS success_amount,
       CAST(sum(latency_s) AS BIGINT) AS total_latency_s
FROM orders GROUP BY day
"""

ORDERS_PER_MINUTE_SQL = _BASE + """
SELECT minute, count(*) AS orders FROM orders GROUP BY minute
"""

FAILURES_PER_HOUR_SQL = _BASE + """
SELECT hour, count(*) AS failed_orders FROM orders WHERE NOT is_success GROUP BY hour
"""

HOURLY_REVENUE_SQL = _BASE + """
SELECT hour, count(*) AS success_orders, CAST(sum(fee) AS DECIMAL(38,2)) AS success_amount
FROM orders WHERE is_success GROUP BY hour
"""

HOURLY_SUCCESS_RATE_SQL = _BASE + """
SELECT hour, count(*) AS orders, count(*) FILTER (WHERE is_success) AS success_orders,
       count(*) FILTER (WHERE NOT is_success) AS failed_orders,
       CAST(count(*) FILTER (WHERE is_success) AS DOUBLE) / count(*) AS success_rate
FROM orders GROUP BY hour
"""

PEAK_MINUTE_PER_DAY_SQL = _BASE + """
SELECT day, minute, orders FROM (
  SELECT substr(minute, 1, 8) AS day, minute, count(*) AS orders,
         row_number() OVER (PARTITION BY substr(minute, 1, 8) ORDER BY count(*) DESC, minute) AS rn
  FROM orders GROUP BY minute)
WHERE rn = 1
"""

AVERAGE_LATENCY_PER_DAY_SQL = _BASE + """
SELECT day, count(*) AS orders, CAST(sum(latency_s) AS BIGINT) AS total_latency_s,
       CAST(sum(latency_s) AS DOUBLE) / count(*) AS avg_latency_s
FROM orders GROUP BY day
"""

FAILURE_CODES_PER_DAY_SQL = _BASE + """
SELECT day, result_code, count(*) AS failed_orders FROM orders WHERE NOT is_success
GROUP BY day, result_code
"""

LATE_ARRIVAL_REPORT_SQL = _BASE + """
SELECT day, count(*) AS orders,
       count(*) FILTER (WHERE epoch_ms(msg_ts) - epoch_ms(request_ts) > 3600000) AS late_orders,
       max(epoch_ms(msg_ts) - epoch_ms(request_ts)) // 1000 AS max_delay_s
FROM orders GROUP BY day
"""

PROVINCE_DAILY_ORDERS_SQL = _BASE + """
SELECT province, day, orders, success_orders, CAST(success_orders AS DOUBLE) / orders AS success_rate
FROM pdo
"""

PROVINCE_SUCCESS_PERCENTAGE_SQL = _BASE + """
SELECT province, day, orders, success_orders,
       CAST(CAST((2000 * success_orders + orders) // (2 * orders) AS DECIMAL(20,0)) / 10
            AS DECIMAL(4,1)) AS success_pct
FROM pdo
"""

PROVINCE_TOP10_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, day, province) AS INTEGER) AS rank,
       province, day, orders, CAST(success_orders AS DOUBLE) / orders AS success_rate
FROM pdo ORDER BY orders DESC, day, province LIMIT 10
"""

PROVINCE_TOP10_PER_DAY_SQL = _BASE + """
SELECT day, rank, province, orders, success_rate FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY orders DESC, province) AS INTEGER) AS rank,
         province, orders, CAST(success_orders AS DOUBLE) / orders AS success_rate
  FROM pdo)
WHERE rank <= 10
"""

PROVINCE_TOP10_OVERALL_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, province) AS INTEGER) AS rank,
       province, orders, success_orders, CAST(success_orders AS DOUBLE) / orders AS success_rate
FROM (SELECT province, count(*) AS orders, count(*) FILTER (WHERE is_success) AS success_orders
      FROM named GROUP BY province)
ORDER BY orders DESC, province LIMIT 10
"""

DAILY_KPIS_BY_PROVINCE_SQL = _BASE + """
SELECT province, day, count(*) AS orders, count(*) FILTER (WHERE is_success) AS success_orders,
       CAST(sum(success_fee) AS DECIMAL(38,2)) AS success_amount,
       CAST(sum(latency_s) AS BIGINT) AS total_latency_s
FROM named GROUP BY province, day
"""

FAILURES_PER_HOUR_PROVINCE_SQL = _BASE + """
SELECT province, hour, count(*) AS failed_orders FROM named WHERE NOT is_success
GROUP BY province, hour
"""

HOURLY_REVENUE_BY_PROVINCE_SQL = _BASE + """
SELECT province, hour, count(*) AS success_orders, CAST(sum(fee) AS DECIMAL(38,2)) AS success_amount
FROM named WHERE is_success GROUP BY province, hour
"""

UNKNOWN_PROVINCE_CODES_SQL = _BASE + """
SELECT province_code, count(*) AS orders FROM orders
WHERE province_code NOT IN (SELECT province_code FROM dict)
GROUP BY province_code
"""

SERVICE_DAILY_COUNTS_SQL = _BASE + """
SELECT CAST(timezone('UTC', msg_ts) AS DATE) AS day, service_name, count(*) AS messages
FROM fld GROUP BY 1, 2
"""

MESSAGE_FIELD_INVENTORY_SQL = _BASE + """
, fields AS (
  SELECT service_name, is_object, value,
         unnest(CASE WHEN is_object AND len(json_keys(value)) > 0 THEN list_distinct(json_keys(value)) ELSE [NULL] END) AS field
  FROM fld
)
SELECT service_name, field,
       CASE WHEN NOT is_object THEN 'not_object' WHEN field IS NULL THEN 'no_fields'
            ELSE CASE json_type(value, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                   WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END
       END AS json_type, count(*) AS messages
FROM fields GROUP BY ALL
"""

PROVINCE_SILENCES_SQL = _BASE + """
, span AS (SELECT min(request_ts) AS first, max(request_ts) AS last FROM named HAVING count(*) > 0),
names AS (SELECT province FROM dict UNION SELECT province FROM named),
times AS (
  SELECT province, request_ts AS t FROM named
  UNION SELECT province, first FROM names, span
  UNION SELECT province, last FROM names, span
),
gaps AS (SELECT province, t AS silent_from, lead(t) OVER (PARTITION BY province ORDER BY t) AS silent_to FROM times)
SELECT g.province, silent_from, silent_to, (epoch_ms(silent_to) - epoch_ms(silent_from)) // 1000 AS silent_s,
       count(n.request_ts) AS network_orders
FROM (SELECT * FROM gaps WHERE epoch_ms(silent_to) - epoch_ms(silent_from) > 3600000) g
LEFT JOIN named n ON n.request_ts > silent_from AND n.request_ts < silent_to
GROUP BY ALL
"""

DUPLICATE_ORDERS_SQL = _BASE + """
SELECT order_id, count(*) AS messages, count(DISTINCT value) AS distinct_values
FROM orders GROUP BY order_id HAVING count(*) >= 2
"""

REJECT_REASON_COUNTS_SQL = _BASE + """
SELECT reason, count(*) AS messages FROM judged WHERE reason IS NOT NULL GROUP BY reason
"""

SQL_PROVINCE_COUNT_SQL = _BASE + r"""
SELECT count(*) AS records FROM fld
WHERE is_object AND service_name = 'reChargeNotifyReq'
  AND regexp_full_match(province_code, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*')
  AND TRY_CAST(regexp_replace(province_code, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')
               AS DECIMAL(38,0)) = 431
"""

SQL_SERVICE_COUNTS_SQL = _BASE + """
SELECT service_name, count(*) AS records FROM fld GROUP BY service_name
"""

SAVED_OFFSET_READ_SQL = _BASE + """
SELECT group_id, topic, msg_partition, next_offset FROM offsets_typed
"""

OFFSET_PROGRESS_SQL = _BASE + """
SELECT topic, msg_partition, max(msg_offset) + 1 AS next_offset,
       topic || '-' || CAST(msg_partition AS VARCHAR) AS tp_key
FROM recharge_messages GROUP BY topic, msg_partition
"""

CONSUMER_LAG_SQL = _BASE + """
SELECT g.group_id, b.topic, b.msg_partition, b.end_offset, o.next_offset AS committed_offset,
       b.end_offset - coalesce(o.next_offset, b.start_offset) AS lag
FROM (SELECT DISTINCT group_id FROM saved_offsets) g
CROSS JOIN (SELECT topic, msg_partition, min(msg_offset) AS start_offset,
                   max(msg_offset) + 1 AS end_offset
            FROM recharge_messages GROUP BY topic, msg_partition) b
LEFT JOIN offsets_typed o
  ON o.group_id = g.group_id AND o.topic = b.topic AND o.msg_partition = b.msg_partition
"""

GOODS_REVENUE_SQL = _BASE + """
SELECT goods, amount FROM goods
"""

GOODS_LINE_REJECTS_SQL = _BASE + """
SELECT CAST(line_no AS BIGINT) AS line_no, line,
       CASE WHEN n < 5 THEN 'missing_field' ELSE 'bad_amount' END AS reason
FROM sales WHERE n < 5 OR amount IS NULL
"""

COUNTER_TABLE_SQL = _BASE + """
SELECT metric, bucket, value FROM counters
"""

COUNTER_MERGE_SQL = _BASE + """
SELECT coalesce(s.store_key, c.metric) AS metric, coalesce(s.field, c.bucket) AS bucket,
       CASE WHEN s.store_key IS NOT NULL AND s.num IS NULL THEN NULL
            ELSE coalesce(s.num, 0) + coalesce(CAST(c.value AS DOUBLE), 0) END AS value
FROM (SELECT * FROM store WHERE field IS NOT NULL AND store_key IN
        ('up_orders', 's_orders', 'moneys', 'up_times', 'up_mint_orders', 'up_f_h_orders')) s
FULL OUTER JOIN counters c ON s.store_key = c.metric AND s.field = c.bucket
"""

GOODS_REVENUE_COUNTERS_SQL = _BASE + """
SELECT coalesce(s.store_key, g.goods) AS store_key,
       CASE WHEN s.store_key IS NOT NULL AND s.num IS NULL THEN NULL
            ELSE coalesce(s.num, 0) + coalesce(CAST(g.amount AS DOUBLE), 0) END AS value
FROM (SELECT * FROM store WHERE field IS NULL) s
FULL OUTER JOIN goods g ON s.store_key = g.goods
"""

PROVINCE_ORDER_DELTAS_SQL = _BASE + """
SELECT CAST(floor(epoch_ms(msg_ts) / 10000) AS BIGINT) AS batch_id, province, day,
       count(*) AS orders, count(*) FILTER (WHERE is_success) AS success_orders
FROM named GROUP BY 1, 2, 3
"""

HOURLY_MONEY_DELTAS_SQL = _BASE + """
SELECT CAST(floor(epoch_ms(msg_ts) / 10000) AS BIGINT) AS batch_id, hour,
       count(*) AS success_orders, CAST(sum(fee) AS DECIMAL(38,2)) AS success_amount
FROM orders WHERE is_success GROUP BY 1, 2
"""

DELTA_COMPACTION_SQL = _BASE + """
SELECT province, day, orders, success_orders FROM pdo
"""

PROVINCE_HOURLY_FAILURE_RATE_SQL = _BASE + """
SELECT province, hour, count(*) AS orders, count(*) FILTER (WHERE NOT is_success) AS failed_orders,
       CAST(count(*) FILTER (WHERE NOT is_success) AS DOUBLE) / count(*) AS failure_rate
FROM named GROUP BY province, hour
"""

REJECT_SAMPLES_SQL = _BASE + """
SELECT reason, sample, topic, msg_partition, msg_offset, msg_ts, value FROM (
  SELECT reason, CAST(row_number() OVER (PARTITION BY reason ORDER BY topic, msg_partition, msg_offset)
                      AS INTEGER) AS sample,
         topic, msg_partition, msg_offset, msg_ts, value
  FROM judged WHERE reason IS NOT NULL)
WHERE sample <= 5
"""

STREAM_START_POSITIONS_SQL = _BASE + """
, positions AS (
  SELECT group_id, msg_partition, min(next_offset) AS next_offset
  FROM offsets_typed WHERE topic = 'topup-notify' GROUP BY ALL
)
SELECT g.group_id, m.msg_partition, CAST(coalesce(any_value(p.next_offset), -2) AS BIGINT) AS start_offset,
       count(*) FILTER (WHERE m.msg_offset >= coalesce(p.next_offset, -2)) AS messages
FROM (SELECT DISTINCT group_id FROM saved_offsets) g
CROSS JOIN (SELECT * FROM msg WHERE topic = 'topup-notify') m
LEFT JOIN positions p ON p.group_id = g.group_id AND p.msg_partition = m.msg_partition
GROUP BY g.group_id, m.msg_partition
"""

ORDER_TABLE_UPSERT_SQL = _BASE + """
SELECT order_id, notifications, province, result_code, is_success, fee, request_ts, notify_ts, day
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS notifications, row_number() OVER (PARTITION BY order_id
        ORDER BY notify_ts DESC, msg_ts DESC, topic DESC, msg_partition DESC, msg_offset DESC) AS n
      FROM named)
WHERE n = 1
"""

COUNTER_STORE_HISTORY_SQL = _BASE + """
, dated AS (SELECT *, strftime(timezone('UTC', msg_ts), '%Y%m%d') AS log_name FROM orders),
added AS (
  SELECT log_name, 'up_orders' AS store_key, day AS field, CAST(count(*) AS DECIMAL(38,2)) AS added FROM dated GROUP BY ALL
  UNION ALL SELECT log_name, 's_orders', day, count(*) FILTER (WHERE is_success) FROM dated GROUP BY ALL
  UNION ALL SELECT log_name, 'moneys', day, sum(success_fee) FROM dated GROUP BY ALL
  UNION ALL SELECT log_name, 'up_times', day, sum(latency_s) FROM dated GROUP BY ALL
  UNION ALL SELECT log_name, 'up_mint_orders', minute, count(*) FROM dated GROUP BY ALL
  UNION ALL SELECT log_name, 'up_f_h_orders', hour, count(*) FROM dated WHERE NOT is_success GROUP BY ALL
  UNION ALL SELECT 'goods', goods, NULL, amount FROM goods
),
running AS (
  SELECT *, sum(added) OVER (PARTITION BY store_key, field ORDER BY log_name) AS total FROM added WHERE added <> 0
)
SELECT r.log_name, r.store_key, r.field,
       CASE WHEN s.store_key IS NULL THEN 0 ELSE s.num END + CAST(r.total - r.added AS DOUBLE) AS old_value,
       CAST(r.added AS DECIMAL(38,2)) AS added,
       CASE WHEN s.store_key IS NULL THEN 0 ELSE s.num END + CAST(r.total AS DOUBLE) AS new_value
FROM running r LEFT JOIN store s ON r.store_key = s.store_key AND r.field IS NOT DISTINCT FROM s.field
"""

# Daily totals over the messages a restart from group metrics-g1's saved positions consumes.
RESUMED_DAILY_KPIS_SQL = _BASE + """
SELECT day, count(*) AS orders, count(*) FILTER (WHERE is_success) AS success_orders,
       CAST(sum(success_fee) AS DECIMAL(38,2)) AS success_amount,
       CAST(sum(latency_s) AS BIGINT) AS total_latency_s
FROM orders o
LEFT JOIN (SELECT msg_partition, next_offset FROM offsets_typed
           WHERE group_id = 'metrics-g1' AND topic = 'topup-notify') p
  ON o.msg_partition = p.msg_partition
WHERE o.topic = 'topup-notify' AND (p.next_offset IS NULL OR o.msg_offset >= p.next_offset)
GROUP BY day
"""

# Every message value once, with no key.
REPLAYED_VALUES_SQL = _BASE + """
SELECT value, CAST(NULL AS VARCHAR) AS msg_key FROM msg
"""

# Statement per job name, for the test suite.
BY_JOB = {
    "message_decode": MESSAGE_DECODE_SQL,
    "recharge_orders": RECHARGE_ORDERS_SQL,
    "order_rejects": ORDER_REJECTS_SQL,
    "order_latency": ORDER_LATENCY_SQL,
    "orders_with_province": ORDERS_WITH_PROVINCE_SQL,
    "province_dictionary_load": PROVINCE_DICTIONARY_SQL,
    "dictionary_conflicts": DICTIONARY_CONFLICTS_SQL,
    "daily_kpis": DAILY_KPIS_SQL,
    "orders_per_minute": ORDERS_PER_MINUTE_SQL,
    "failures_per_hour": FAILURES_PER_HOUR_SQL,
    "hourly_revenue": HOURLY_REVENUE_SQL,
    "hourly_success_rate": HOURLY_SUCCESS_RATE_SQL,
    "peak_minute_per_day": PEAK_MINUTE_PER_DAY_SQL,
    "average_latency_per_day": AVERAGE_LATENCY_PER_DAY_SQL,
    "failure_codes_per_day": FAILURE_CODES_PER_DAY_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "province_daily_orders": PROVINCE_DAILY_ORDERS_SQL,
    "province_success_percentage": PROVINCE_SUCCESS_PERCENTAGE_SQL,
    "province_top10": PROVINCE_TOP10_SQL,
    "province_top10_per_day": PROVINCE_TOP10_PER_DAY_SQL,
    "province_top10_overall": PROVINCE_TOP10_OVERALL_SQL,
    "daily_kpis_by_province": DAILY_KPIS_BY_PROVINCE_SQL,
    "failures_per_hour_province": FAILURES_PER_HOUR_PROVINCE_SQL,
    "hourly_revenue_by_province": HOURLY_REVENUE_BY_PROVINCE_SQL,
    "unknown_province_codes": UNKNOWN_PROVINCE_CODES_SQL,
    "service_daily_counts": SERVICE_DAILY_COUNTS_SQL,
    "duplicate_orders": DUPLICATE_ORDERS_SQL,
    "province_silences": PROVINCE_SILENCES_SQL,
    "message_field_inventory": MESSAGE_FIELD_INVENTORY_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "sql_province_count": SQL_PROVINCE_COUNT_SQL,
    "sql_service_counts": SQL_SERVICE_COUNTS_SQL,
    "saved_offset_read": SAVED_OFFSET_READ_SQL,
    "offset_progress": OFFSET_PROGRESS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "goods_revenue": GOODS_REVENUE_SQL,
    "goods_line_rejects": GOODS_LINE_REJECTS_SQL,
    "counter_table": COUNTER_TABLE_SQL,
    "counter_merge": COUNTER_MERGE_SQL,
    "goods_revenue_counters": GOODS_REVENUE_COUNTERS_SQL,
    "province_hourly_failure_rate": PROVINCE_HOURLY_FAILURE_RATE_SQL,
    "reject_samples": REJECT_SAMPLES_SQL,
    "province_order_deltas": PROVINCE_ORDER_DELTAS_SQL,
    "hourly_money_deltas": HOURLY_MONEY_DELTAS_SQL,
    "top10_snapshot": PROVINCE_TOP10_SQL,
    "delta_compaction": DELTA_COMPACTION_SQL,
    "metrics_backfill": COUNTER_TABLE_SQL,
    "stream_start_positions": STREAM_START_POSITIONS_SQL,
    "order_table_upsert": ORDER_TABLE_UPSERT_SQL,
    "counter_store_history": COUNTER_STORE_HISTORY_SQL,
}
