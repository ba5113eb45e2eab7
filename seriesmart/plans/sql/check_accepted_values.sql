-- Fact indicator labels outside the accepted list, with their row counts.
SELECT r.indicator AS value, count(*) AS occurrences
FROM series_history h JOIN series_registry r ON h.series_id = r.series_id
WHERE r.indicator IS NOT NULL AND r.indicator NOT IN ('Selic', 'Dolar', 'IPCA')
GROUP BY 1
