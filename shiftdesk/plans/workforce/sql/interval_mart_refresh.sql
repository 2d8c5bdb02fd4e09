-- uses: interval_mart_backfill
SELECT * FROM interval_mart_backfill WHERE date BETWEEN '2025-01-29' AND '2025-01-31'
