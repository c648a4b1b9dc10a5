-- Airline lookup as loaded back from CSV (DuckDB).
SELECT dim_pos, iata_code, name, icao_code FROM airlines
