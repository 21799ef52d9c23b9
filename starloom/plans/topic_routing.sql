-- Environment, namespace, raw table and record count of every topic seen.
SELECT topic,
       CASE WHEN list_contains(string_split(topic, '.'), 'test') THEN 'stag' ELSE 'prod' END AS env,
       CASE WHEN starts_with(topic, 'topic_game.com.')
            THEN 'game_' || replace(substr(topic, 16), '.', '_') || '_schema' END AS namespace,
       CASE WHEN starts_with(topic, 'topic_game.com.')
            THEN 'com_' || replace(substr(topic, 16), '.', '_') END AS raw_table,
       count(*)::BIGINT AS records
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM app_events)
GROUP BY topic
