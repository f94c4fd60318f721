WITH grammar AS (
    SELECT '(?:|""|X|"X")' AS optional,
           replace(optional, 'X', '-?[0-9]+(?:\.0)?') AS i,
           replace(optional, 'X', '-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?') AS d,
           replace(optional, 'X', '\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?') AS t,
           '(?:"(?:[^"]|"")*"|[^",]*)' AS s,
           [i, s, i, i, i, i, i, i, i, d, t, t, d, i, i, d, d, d, d, d, i, i, i, d, d, d] AS kinds
), split AS (
    SELECT line_id,
           [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM scoring_lines, grammar
    WHERE regexp_full_match(line, array_to_string(kinds, ','))
), typed AS (
    SELECT line_id,
           f,
           try_cast(f[1] AS BIGINT) AS restaurant_id,
           f[2] AS fantasy_name,
           try_cast(f[3] AS INT) AS has_club,
           try_cast(f[4] AS INT) AS has_ifood,
           try_cast(f[5] AS INT) AS is_multistore_related,
           try_cast(f[6] AS INT) AS has_fiscal,
           try_cast(f[7] AS INT) AS only_delivery,
           try_cast(f[8] AS INT) AS has_stone,
           try_cast(f[9] AS BIGINT) AS sessions_count,
           try_cast(f[10] AS DOUBLE) AS mrr,
           try_cast(f[11] AS TIMESTAMP) AS created_at,
           try_cast(f[12] AS TIMESTAMP) AS deleted_at,
           try_cast(f[13] AS DOUBLE) AS survival_days,
           try_cast(f[14] AS INT) AS is_deleted,
           try_cast(f[15] AS BIGINT) AS total_users,
           try_cast(f[16] AS DOUBLE) AS soma_ult_sem,
           try_cast(f[17] AS DOUBLE) AS soma_sem_anterior,
           try_cast(f[18] AS DOUBLE) AS soma_2_sem_anteriores,
           try_cast(f[19] AS DOUBLE) AS variance_x,
           try_cast(f[20] AS DOUBLE) AS std_dev_x,
           try_cast(f[21] AS BIGINT) AS comandas_ult_sem,
           try_cast(f[22] AS BIGINT) AS comandas_sem_anterior,
           try_cast(f[23] AS BIGINT) AS comandas_2_sem_anteriores,
           try_cast(f[24] AS DOUBLE) AS variance_y,
           try_cast(f[25] AS DOUBLE) AS std_dev_y,
           try_cast(f[26] AS DOUBLE) AS average_table_session
    FROM split
)
SELECT * EXCLUDE (f)
FROM typed
WHERE restaurant_id IS NOT NULL
  AND list_count(f) = list_count(list_value(unpack(COLUMNS(* EXCLUDE (line_id, f))::VARCHAR)))
  AND coalesce(least(created_at, deleted_at) >= TIMESTAMP '0001-01-01', true)
  AND NOT list_has_any(
      [mrr, survival_days, soma_ult_sem, soma_sem_anterior, soma_2_sem_anteriores, variance_x,
       std_dev_x, variance_y, std_dev_y, average_table_session],
      ['inf', '-inf']::DOUBLE[])
