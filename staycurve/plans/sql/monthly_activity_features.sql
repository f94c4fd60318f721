-- uses: paid_session_ages
SELECT restaurant_id,
       coalesce(sum(price) FILTER (age BETWEEN to_days(0) AND to_days(30)), 0)::DOUBLE
           AS revenue_1,
       coalesce(sum(price) FILTER (age BETWEEN to_days(30) AND to_days(60)), 0)::DOUBLE
           AS revenue_2,
       coalesce(sum(price) FILTER (age BETWEEN to_days(60) AND to_days(90)), 0)::DOUBLE
           AS revenue_3,
       list_var_pop([revenue_1, revenue_2, revenue_3]) AS revenue_variance,
       sqrt(revenue_variance) AS revenue_std_dev,
       count(*) FILTER (age BETWEEN to_days(0) AND to_days(30)) AS sessions_1,
       count(*) FILTER (age BETWEEN to_days(30) AND to_days(60)) AS sessions_2,
       count(*) FILTER (age BETWEEN to_days(60) AND to_days(90)) AS sessions_3,
       list_var_pop([sessions_1, sessions_2, sessions_3]) AS sessions_variance,
       sqrt(sessions_variance) AS sessions_std_dev
FROM paid_session_ages
GROUP BY restaurant_id
