-- uses: paid_session_ages
SELECT restaurant_id,
       count(*) FILTER (age BETWEEN to_days(0) AND to_days(7)) AS comandas_ult_sem,
       count(*) FILTER (age BETWEEN to_days(7) AND to_days(14)) AS comandas_sem_anterior,
       count(*) FILTER (age BETWEEN to_days(14) AND to_days(21)) AS comandas_2_sem_anteriores,
       list_var_pop([comandas_ult_sem, comandas_sem_anterior, comandas_2_sem_anteriores])
           AS variance_y,
       sqrt(variance_y) AS std_dev_y
FROM paid_session_ages
GROUP BY restaurant_id
