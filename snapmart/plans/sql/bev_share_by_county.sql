SELECT state, county,
  CAST(count(*) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') AS BIGINT) AS bev,
  CAST(count(*) FILTER (WHERE ev_type = 'Plug-in Hybrid Electric Vehicle (PHEV)') AS BIGINT) AS phev,
  CAST(count(*) AS BIGINT) AS total,
  count(*) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') / count(*) AS bev_share
FROM star GROUP BY ALL
