SELECT
    max(lower_limit) FILTER (magnitude = 'temperature') AS temperature_lower,
    max(upper_limit) FILTER (magnitude = 'temperature') AS temperature_upper,
    max(lower_limit) FILTER (magnitude = 'humidity') AS humidity_lower,
    max(upper_limit) FILTER (magnitude = 'humidity') AS humidity_upper
FROM ambiental_limits
WHERE procedure_version = 'v00'
