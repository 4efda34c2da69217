-- The good lines of the weather exports.
-- uses: placed_weather_lines
SELECT * EXCLUDE place FROM placed_weather_lines
