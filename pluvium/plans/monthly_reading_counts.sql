-- monthly_reading_counts: DuckDB SQL over the input tables, stating what the job of the same name returns.
SELECT upper(nfc_normalize(trim(municipio))) AS city, month, count(*) AS rows FROM gauge_readings GROUP BY 1, 2
