SELECT ev_type, CAST(count(*) AS BIGINT) AS occurrences FROM bronze
WHERE ev_type IS NOT NULL AND ev_type NOT IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)')
GROUP BY ALL
