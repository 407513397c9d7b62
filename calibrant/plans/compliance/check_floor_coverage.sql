-- uses: accepted_certificates
WITH usable AS (
    SELECT * FROM ambiental_u WHERE valid_from <= valid_to
), daily AS (
    SELECT covered, count(valid_from) AS periods
    FROM (SELECT CAST(unnest(generate_series(min(valid_from), max(valid_to), INTERVAL 1 DAY)) AS DATE) AS covered FROM usable)
    LEFT JOIN usable ON covered BETWEEN valid_from AND valid_to
    GROUP BY covered
), stretches AS (
    SELECT min(covered) AS from_day, max(covered) AS to_day, periods
    FROM (SELECT *, covered - CAST(row_number() OVER (PARTITION BY periods ORDER BY covered) AS INTEGER) AS run FROM daily)
    WHERE periods <> 1
    GROUP BY periods, run
)
SELECT stretches.*, if(periods = 0, 'gap', 'overlap') AS problem, count(pdf_filename) AS certificates
FROM stretches
LEFT JOIN accepted_certificates ON calibration_date BETWEEN from_day AND to_day
GROUP BY ALL
