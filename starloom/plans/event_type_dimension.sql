-- The 23 routed event names with their fixed ids.
SELECT CAST(id AS INTEGER) AS event_type_id, name AS event_name, CAST(NULL AS VARCHAR) AS event_type
FROM (VALUES (1, 'iap_show'), (2, 'iap_click'), (3, 'iap_purchase'), (4, 'ad_load'), (5, 'ad_show'),
             (6, 'level_play'), (7, 'level_end'), (8, 'level_second_chance'), (9, 'resource_sink'),
             (10, 'resource_earn'), (11, 'session_start'), (12, 'player_change'), (13, 'screen_play'),
             (14, 'screen_end'), (15, 'behavior'), (16, 'first_open'), (17, 'movie_info'), (18, 'api_call'),
             (19, 'init_movie'), (20, 'movie_click'), (21, 'login'), (22, 'purchase_fail_report'),
             (23, 'feedback')) t(id, name)
