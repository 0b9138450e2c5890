-- The first word of each advert's address and the street type that it spells.
SELECT advert_id,
       nullif(lower(regexp_extract(address, '[^\t-\r\x{85}\pZ]+')), '') AS token,
       CASE WHEN token IN ('c/', 'c', 'c.', 'calle') THEN 'CALLE'
            WHEN token IN ('av', 'av.', 'av/', 'avda', 'avda.', 'avenida') THEN 'AVENIDA'
            WHEN token IN ('paseo', 'pso', 'pso.') THEN 'PASEO'
            WHEN token IN ('plaza', 'pza', 'pza.') THEN 'PLAZA'
            WHEN token IN ('vía', 'via') THEN 'VÍA'
            WHEN token IN ('callejon', 'callejón') THEN 'CALLEJÓN'
            WHEN token = 'camino' THEN 'CAMINO'
            WHEN token IN ('carretera', 'ctra', 'ctra.') THEN 'CARRETERA'
            WHEN token = 'pasaje' THEN 'PASAJE' END AS street_type
FROM property_adverts
QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY seen_at DESC) = 1
