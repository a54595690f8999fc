WITH latest AS (
    SELECT
        msg_key AS client, (body ->> 'group') || '.' || (body ->> 'name') AS metric,
        try_cast((body -> 'value')::VARCHAR AS DOUBLE) AS value, record_ts AS sampled_at
    FROM {{topic_bodies}}
    WHERE topic = 'producer-metrics' AND client IS NOT NULL AND metric IS NOT NULL
        AND isfinite(value) AND value <> 0
        AND (body ->> 'name') IN (
            'record-queue-time-avg', 'record-send-rate', 'records-per-request-avg',
            'request-size-max', 'network-io-rate', 'network-io-total', 'incoming-byte-rate',
            'batch-size-avg', 'requests-in-flight', 'request-rate', 'response-rate',
            'request-latency-avg', 'request-latency-max'
        )
    QUALIFY row_number() OVER (
        PARTITION BY client, metric ORDER BY record_ts DESC, partition_no DESC, offset_no DESC
    ) = 1
)
SELECT *, row_number() OVER (PARTITION BY client ORDER BY metric)::INT AS sort_no FROM latest
