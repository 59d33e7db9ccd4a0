SELECT fuel_type,
       CASE WHEN fuel_type IN ('WIND', 'SOLAR_UTILITY', 'HYDRO') THEN 'RENEWABLES' ELSE fuel_type END AS fuel_type_category
FROM (SELECT DISTINCT fuel_type FROM unit_dispatch_raw) f
