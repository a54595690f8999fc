WITH distinct_changes AS (
    FROM {{row_changes}}
    QUALIFY row_number() OVER (
        PARTITION BY table_name, row_id, file, pos ORDER BY partition_no DESC, offset_no DESC
    ) = 1
)
SELECT
    table_name, row_id, count(*) FILTER (op <> 'd') OVER history AS version_no, title, likes,
    changed_ms AS valid_from_ms, lead(changed_ms) OVER history AS valid_to_ms,
    lead(op) OVER history IS NULL AS is_current
FROM distinct_changes
WINDOW history AS (PARTITION BY table_name, row_id ORDER BY file, pos)
QUALIFY op <> 'd'
