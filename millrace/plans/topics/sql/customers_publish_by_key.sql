WITH keys AS (
    SELECT
        *,
        if(regexp_full_match(msg_key, '[+-]?[0-9]+'), try_cast(msg_key AS INT), NULL) AS number,
        [unicode(c)::BIGINT FOR c IN regexp_extract_all(msg_key, '(?s).')] AS points,
        flatten([
            if(p < 65536, [p], [55296 + (p - 65536) // 1024, 56320 + p % 1024]) FOR p IN points
        ]) AS units,
        list_reduce(units, lambda h, unit: (h * 31 + unit) % 4294967296, 0::BIGINT) AS unsigned
    FROM topic_log
    WHERE topic = 'customers'
)
SELECT
    partition_no, offset_no, msg_key,
    ((coalesce(number, xor(unsigned, 2147483648) - 2147483648) % 12 + 12) % 12)::INT
        AS target_partition
FROM keys
