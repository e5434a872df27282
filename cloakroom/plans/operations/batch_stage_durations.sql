WITH stages AS (
    SELECT start_ts::DATE AS start_date,
           unnest(['keys', 'lookup', 'join', 'filter', 'assign',
                   'registry_write', 'new_write', 'known_write', 'finish']) AS stage,
           unnest([start_ts, keys_ts, lookup_ts, join_ts, filter_ts,
                   assign_ts, registry_write_ts, new_write_ts, known_write_ts]) AS began,
           unnest([keys_ts, lookup_ts, join_ts, filter_ts, assign_ts,
                   registry_write_ts, new_write_ts, known_write_ts, finish_ts]) AS ended
    FROM (SELECT DISTINCT * FROM batch_log)
), sorted AS (
    SELECT start_date, stage, list_sort(list(epoch_us(ended) - epoch_us(began))) AS micros
    FROM stages
    WHERE began IS NOT NULL AND ended IS NOT NULL
    GROUP BY start_date, stage
)
SELECT start_date, stage,
       len(micros) AS n_attempts,
       list_sum(micros)::BIGINT AS total_us,
       micros[(50 * len(micros) + 99) // 100] AS p50_us,
       micros[(95 * len(micros) + 99) // 100] AS p95_us,
       micros[-1] AS max_us
FROM sorted
