SELECT table_name, row_id, title, likes, changed_ms
FROM {{row_changes}}
QUALIFY op <> 'd' AND row_number() OVER (
    PARTITION BY table_name, row_id ORDER BY file DESC, pos DESC, partition_no DESC, offset_no DESC
) = 1
