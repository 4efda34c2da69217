-- Weather with non-finite readings as null.
SELECT
    id,
    datetime,
    conditions,
    if(isfinite(temperature_c), temperature_c, NULL) AS temperature_c,
    if(isfinite(perceived_temperature_c), perceived_temperature_c, NULL) AS perceived_temperature_c,
    if(isfinite(humidity), humidity, NULL) AS humidity,
    if(isfinite(windspeed_kmh), windspeed_kmh, NULL) AS windspeed_kmh
FROM weather
