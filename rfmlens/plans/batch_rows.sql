-- Batch rows: segment present and not the text NULL.
batch_rows AS (
    SELECT * FROM cast_rows WHERE segment IS NOT NULL AND segment <> 'NULL'
)
