-- The lower median of each cell's power, performance and area.
SELECT
    cell_name,
    count(*) AS records,
    quantile_disc(value, 0.5) FILTER (metric = 'heater_power_mw') AS power,
    quantile_disc(value, 0.5) FILTER (metric = 'cutoff_ghz') AS performance,
    quantile_disc(value, 0.5) FILTER (metric = 'footprint_kum2') AS area
FROM dataset_records
WHERE metric IN ('heater_power_mw', 'cutoff_ghz', 'footprint_kum2')
GROUP BY cell_name
