SELECT cafv_type, ev_type, CAST(sum(registration_count) AS BIGINT) AS registrations,
       sum(registration_count) / (SELECT sum(registration_count) FROM star) AS share
FROM star GROUP BY ALL
