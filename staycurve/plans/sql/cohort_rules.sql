-- The flag values that each arm asks for; null means any.
SELECT *
FROM (VALUES ('club', 'club', true, 1, NULL, NULL, NULL),
             ('club', 'no_club', false, 0, NULL, NULL, NULL),
             ('ifood', 'ifood', true, NULL, 1, NULL, NULL),
             ('ifood', 'no_ifood', false, NULL, 0, NULL, NULL),
             ('club_multistore', 'club_multistore', true, 1, NULL, 1, NULL),
             ('club_multistore', 'no_club_no_multistore', false, 0, NULL, 0, NULL),
             ('delivery_ifood', 'delivery_ifood', true, NULL, 1, NULL, 1),
             ('delivery_ifood', 'delivery_no_ifood', false, NULL, 0, NULL, 1)
     ) arms(comparison, cohort, in_a, club, ifood, multistore, delivery)
