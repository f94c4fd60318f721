-- uses: paid_session_ages
SELECT restaurant_id,
       coalesce(sum(price) FILTER (age BETWEEN to_days(0) AND to_days(7)), 0)::DOUBLE
           AS soma_ult_sem,
       coalesce(sum(price) FILTER (age BETWEEN to_days(7) AND to_days(14)), 0)::DOUBLE
           AS soma_sem_anterior,
       coalesce(sum(price) FILTER (age BETWEEN to_days(14) AND to_days(21)), 0)::DOUBLE
           AS soma_2_sem_anteriores,
       list_var_pop([soma_ult_sem, soma_sem_anterior, soma_2_sem_anteriores]) AS variance_x,
       sqrt(variance_x) AS std_dev_x
FROM paid_session_ages
GROUP BY restaurant_id
