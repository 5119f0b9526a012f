-- Ids carried by two or more rows, and NULL ids (DuckDB).
SELECT id, COUNT(*) AS row_count FROM readings GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
