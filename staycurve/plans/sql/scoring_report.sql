-- uses: scoring_file_ingest
SELECT line_id,
       restaurant_id,
       fantasy_name,
       if(has_club = 1, 'Sim', 'Não') AS club,
       if(has_ifood = 1, 'Sim', 'Não') AS ifood,
       if(is_multistore_related = 1, 'Sim', 'Não') AS multistore,
       if(only_delivery = 1, 'Sim', 'Não') AS delivery_only,
       if(has_fiscal = 1, 'Sim', 'Não') AS fiscal,
       sessions_count,
       'R$' || printf('%.2f', mrr) AS mrr_text,
       survival_days,
       if(is_deleted = 1, 'Sim', 'Não') AS deleted,
       total_users,
       'R$ ' || printf('%.2f', average_table_session) AS ticket_text
FROM scoring_file_ingest
