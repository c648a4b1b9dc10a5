-- Airport lookup as loaded back from CSV (DuckDB).
SELECT dim_pos, iata_code, name, country_code FROM airports
