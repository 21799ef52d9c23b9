-- The two platforms whose ids the platform key rule uses.
SELECT CAST(id AS INTEGER) AS platform_id, name AS platform_name, 'mobile' AS platform_type
FROM (VALUES (1, 'ios'), (2, 'android')) t(id, name)
