-- The cells of the columns that come from the sender.
SELECT * FROM ${bronze_cells} WHERE column_name NOT IN ('row_id', 'file_id', 'ingested_at')
