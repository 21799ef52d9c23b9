-- Key, not-null, length and date rule violations of stored users and the currency list.
WITH u AS (SELECT * FROM known_users),
     du AS (SELECT app_name, user_uuid FROM u GROUP BY ALL HAVING count(*) > 1),
     c AS (SELECT * FROM currency_list),
     dc AS (SELECT upper(trim(currency_code)) AS code FROM c WHERE currency_code IS NOT NULL
            GROUP BY ALL HAVING count(*) > 1)
SELECT 'known_users' AS table_name, CAST(user_key AS VARCHAR) AS row_ref, 'duplicate_key' AS rule, 'user_uuid' AS column_name
FROM u WHERE EXISTS (SELECT 1 FROM du WHERE du.app_name IS NOT DISTINCT FROM u.app_name
                                        AND du.user_uuid IS NOT DISTINCT FROM u.user_uuid)
UNION SELECT 'known_users', CAST(user_key AS VARCHAR), 'not_null', 'user_uuid' FROM u WHERE user_uuid IS NULL
UNION SELECT 'known_users', CAST(user_key AS VARCHAR), 'too_long', 'user_uuid' FROM u WHERE length(user_uuid) > 50
UNION SELECT 'known_users', CAST(user_key AS VARCHAR), 'too_long', 'device_info' FROM u WHERE length(device_info) > 100
UNION SELECT 'known_users', CAST(user_key AS VARCHAR), 'too_long', 'platform' FROM u WHERE length(platform) > 100
UNION SELECT 'known_users', CAST(user_key AS VARCHAR), 'too_long', 'country_code' FROM u WHERE length(country_code) > 50
UNION SELECT 'known_users', CAST(user_key AS VARCHAR), 'too_long', 'country_city' FROM u WHERE length(country_city) > 50
UNION SELECT 'known_users', CAST(user_key AS VARCHAR), 'bad_date', 'registration_date_id' FROM u
      WHERE registration_date_id IS NULL
         OR (registration_date_id <> 19700101
             AND (length(CAST(registration_date_id AS VARCHAR)) <> 8
                  OR try_strptime(CAST(registration_date_id AS VARCHAR), '%Y%m%d') IS NULL))
UNION SELECT 'currency_list', currency_code, 'duplicate_key', 'currency_code' FROM c
      WHERE upper(trim(currency_code)) IN (SELECT code FROM dc)
UNION SELECT 'currency_list', currency_code, 'too_long', 'currency_code' FROM c WHERE length(currency_code) > 50
UNION SELECT 'currency_list', currency_code, 'too_long', 'currency_name' FROM c WHERE length(currency_name) > 100
UNION SELECT 'currency_list', currency_code, 'not_null', 'currency_name' FROM c WHERE currency_name IS NULL
